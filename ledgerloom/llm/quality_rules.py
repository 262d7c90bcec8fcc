"""Filters texts by a short-circuit cascade of quality rules.

Each rule looks at one measure of the text. On a sample the rules' cost and
the share of texts each rejects are estimated; rules then run in order of
rejections per cost, and a text that one rule rejects meets no later rule.
The verdict does not depend on the order, only the time does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import ngrams, owners, slices, split_words, sums

SAMPLE_ROWS = 500
WINDOW = 5
SYMBOLS = b"#*$%&|<>"


class Measures:
    """Measures of some texts, each computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts, "")
        self.words = split_words(self.texts)
        self.n_words = np.diff(self.words.offsets)
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = getattr(self, name)()
        return self._known[name]

    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        return sums(pc.utf8_length(self.words.vocabulary).to_numpy(zero_copy_only=False)[self.words.codes], self.words.offsets)

    def _marked_bytes(self, marks: bytes) -> np.ndarray:
        table = np.zeros(256, np.uint8)
        table[list(marks)] = 1
        flat = pa.concat_arrays([self.texts])
        ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset : flat.offset + len(flat) + 1]
        data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        return sums(table[data], ends - ends[0])

    def n_symbols(self) -> np.ndarray:
        return self._marked_bytes(SYMBOLS)

    def n_exclamations(self) -> np.ndarray:
        return self._marked_bytes(b"!?")

    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        lines = pc.split_pattern(self.texts, "\n")
        coded = lines.flatten().dictionary_encode()
        codes, offsets = coded.indices.to_numpy().astype(np.int64), lines.offsets.to_numpy()
        full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
        again = pd.Series(owners(offsets) * len(full) + codes).duplicated().to_numpy()
        return sums(again & full[codes], offsets)

    def n_repeat_words(self) -> np.ndarray:
        """Words in runs of five words that the text holds twice or more."""
        codes, _, offsets = self.words
        text = owners(offsets)
        runs = ngrams(codes.astype(np.uint64), WINDOW)
        inside = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
        keyed = ngrams(np.concatenate((runs[inside], text[inside].astype(np.uint64))), 1)
        keyed = keyed[: len(inside)] + keyed[len(inside) :] * np.uint64(31)
        starts = inside[pd.Series(keyed).duplicated(keep=False).to_numpy()]
        change = np.bincount(starts, minlength=len(codes) + WINDOW) - np.bincount(starts + WINDOW, minlength=len(codes) + WINDOW)
        return sums(np.cumsum(change)[: len(codes)] > 0, offsets)

    def n_shouted_words(self) -> np.ndarray:
        """Words of several letters, all of them capitals."""
        upper = pc.and_(pc.utf8_is_upper(self.words.vocabulary), pc.greater(pc.utf8_length(self.words.vocabulary), 1))
        return sums(upper.to_numpy(zero_copy_only=False)[self.words.codes], self.words.offsets)


class Rule(NamedTuple):
    """Rejects texts for which ``rejects`` is true."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Rules that every text must pass whatever the other rules say.
BASE_RULES = (
    Rule("short", lambda m: m.n_words < 10),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m.n_words),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m.n_words),
    Rule("exclamations", lambda m: 4 * m["n_exclamations"] > m.n_words),
    Rule("shouting", lambda m: 2 * m["n_shouted_words"] > m.n_words),
    Rule("repeated lines", lambda m: 2 * m["n_dup_lines"] > pc.count_substring(m.texts, "\n").to_numpy() + 1),
    Rule("word length", lambda m: (m["word_chars"] < 2 * m.n_words) | (m["word_chars"] > 20 * m.n_words)),
)


def rejected(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Runs the cascade: each rule sees only texts that all before it kept."""
    out, left = np.zeros(len(texts), bool), np.arange(len(texts))
    measures = Measures(texts)
    for rule in rules:
        if not len(left):
            break
        bad = rule.rejects(measures)
        if bad.any():
            out[left[bad]] = True
            left = left[~bad]
            measures = Measures(texts.take(pa.array(left)))
    return out


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> tuple[Rule, ...]:
    """The rules by falling rejections per second, as measured in one task on
    a sample of at most ``sample_rows`` texts; only the order depends on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, hits = np.full(len(rules), 1e-9), np.zeros(len(rules))
        for part in slices(batches):
            for i, rule in enumerate(rules):
                measures, begin = Measures(part.column("text")), time.perf_counter()
                hits[i] += rule.rejects(measures).sum()
                cost[i] += time.perf_counter() - begin
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(hits / cost)], ["rule", "rate"])

    sample = docs.select("text").sample(0.1, seed).limit(sample_rows).coalesce(1)
    rates = {r.rule: r.rate for r in sample.mapInArrow(run, "rule int, rate double").collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates.get(i, 0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ``n_words``, the named ``measures`` and ``kept``: whether the
    text passes all rules.

    A null text has no words, so the rule on short texts rejects it. Repeated
    rows each give a row; other columns are ignored.
    """
    rules = ordered_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Measures(part.column("text"))
            columns = [part.column("doc_id"), found.n_words, *(found[m] for m in measures), ~rejected(part.column("text"), rules)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_words", *measures, "kept"])

    counts = "".join(f"{m} long, " for m in ("n_words", *measures))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {counts}kept boolean")
