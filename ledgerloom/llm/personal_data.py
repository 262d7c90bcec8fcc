"""Finds and masks personal data in texts by anchor expansion.

One Aho-Corasick pass finds the characters and cues that personal data cannot
lack: at-signs, digits, plus signs, address schemes and words that announce an
account or a secret. A small parser then expands each anchor to the
boundaries of its item and validates it. Texts without anchors cost one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "api_key", "secret", "token")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[ \t]*(?:number|no\.?|nr\.?)?[ \t]*[:=#]?[ \t]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
SECRET = re.compile(r"[ \t]*[:=][ \t]*[\"']?([^\s\"']{6,})")
KEY = re.compile(r"[A-Za-z0-9]{16,}")


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "+": "phone", "://": "login"} | dict.fromkeys(DIGITS, "digits")
    for cues, kind in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        anchors |= {form: kind for cue in cues for form in (cue, cue.title(), cue.upper())}
    anchors |= dict.fromkeys(KEY_PREFIXES, "key")
    automaton = ahocorasick.Automaton()
    for text, kind in anchors.items():
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each item, by kind and then by start. Items of
    one kind never overlap; the leftmost wins."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended, valid or not

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            found[kind].append((start, end))

    digits_end = 0  # of the run of digits seen last
    for last, (anchor, size) in automaton.iter(text):
        at = last - size + 1
        if anchor == "digits":
            if at < digits_end:
                continue
            digits_end = at + 1
            while text[digits_end : digits_end + 1] in DIGITS:
                digits_end += 1
            start = max(at, after["ip"])
            if start < digits_end and (m := IP.match(text, start)):
                take("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            start = max(at, after["card"])
            if start < digits_end and (m := CARD.match(text, start)):
                number = m[0].replace(" ", "").replace("-", "")
                take("card", *m.span(), 13 <= len(number) <= 19 and luhn(number))
        elif anchor == "email":
            start, first = at, after["email"]
            while start > first and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "phone":
            if at >= after["phone"] and (m := PHONE.match(text, at)):
                take("phone", *m.span(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif anchor == "key":
            if at >= after["secret"] and not text[at - 1 : at].isalnum() and (m := KEY.match(text, last + 1)):
                take("secret", at, m.end())
        else:
            pattern = {"account": ACCOUNT, "login": LOGIN, "secret": SECRET}[anchor]
            if at >= after[anchor] and (m := pattern.match(text, at if anchor == "login" else last + 1)):
                take(anchor, *m.span(1), anchor != "account" or m[1][0] in DIGITS or iban(m[1]))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data in the text, in code points.

    A null text is taken as empty and has no spans; repeated rows each give a
    row. Other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for part in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "", automaton)] for t in part.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask(text: str | None, automaton: ahocorasick.Automaton) -> str | None:
    """The text with each item replaced by its kind, such as ``<EMAIL>``."""
    spans = sorted((start, end, kind) for kind, start, end in find_spans(text or "", automaton))
    if not spans:
        return text
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all other columns and
    all rows stay, a null text stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for part in slices(batches):
            masked = pa.array([mask(t, automaton) for t in part.column("text").to_pylist()], pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", masked)

    return docs.mapInArrow(run, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
