"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a window are first cut into full windows. What remains
is packed by best-fit decreasing: pieces go from long to short into the open
window that they fill most tightly, which a segment tree indexed by remaining
capacity finds in a few steps. Pieces are dealt to independent shards of
bounded size, so the work spreads over the cluster whatever the corpus size.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.text import slices, split_words

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 1_000_000
CACHED_WORDS = 400_000


def _merge_ranks(path: str) -> tuple[dict[bytes, int], np.ndarray]:
    """A word-level BPE vocabulary file as byte ranks, and the id of each rank.

    The mark for a word's end becomes a zero byte after its last letter; that
    step and then the file's merges, in their order, are the ranks.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    end = "</w>"
    names = [c + end for c, b in letters.items() if b] + list(letters)
    names += ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ranks, ids = {}, []
    for name in names:
        token = bytes(letters[c] for c in name.removesuffix(end)) + b"\0" * name.endswith(end)
        if token not in ranks:
            ranks[token] = len(ids)
            ids.append(model["vocab"][name])
    return ranks, np.array(ids, np.int32)


class WordTokenizer:
    """Token ids of whole texts, computed once per distinct word.

    For lower-casing word-level BPE files, whose words never join across white
    space and which separate letters from punctuation. Latin words take the
    fast byte-pair encoder, everything else the file's own tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ranks, self.rank_ids = _merge_ranks(path)
        self.ends_word = np.array([token.endswith(b"\0") for token in ranks])
        self.latin = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("i", [0])

    def learn(self, words: list[str]) -> None:
        """Appends the ids of new words, Latin ones first."""
        latin, other = [], []
        for word in words:
            lower = word.lower()
            (latin if lower.isalpha() and max(lower) < "\u0250" else other).append(word)
        ranks = self.latin.encode_to_numpy("\0 ".join([*latin, ""]).lower(), disallowed_special=())
        ids = self.rank_ids[ranks]
        lengths = np.diff(np.flatnonzero(self.ends_word[ranks]), prepend=-1)
        if other:
            rest = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
            lengths = np.append(lengths, np.bincount(np.array(rest.word_ids, np.int64), minlength=len(other)))
            ids = np.append(ids, np.array(rest.ids, np.int32))
        self.known.update(zip(latin + other, count(len(self.known))))
        self.ends.frombytes((self.ends[-1] + np.cumsum(lengths)).astype(np.int32).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin and end."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"(\pL)([.,;:!?])", r"\1 \2")
        codes, vocabulary, offsets = split_words(apart)
        special = pc.match_substring(vocabulary, "<|")
        lower = pc.if_else(special, vocabulary, pc.ascii_lower(vocabulary)).dictionary_encode()
        words = lower.dictionary.to_pylist()
        if len(self.known) + len(words) > CACHED_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[lower.indices.to_numpy()]
        table = pa.ListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))
        taken = table.take(pa.array(place)).take(pa.array(codes))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[offsets]


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(path: str, window: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, WordTokenizer(path))
        for part in slices(batches):
            ids, cuts = tokenizer.encode(part.column("text"))
            rows = []
            for doc_id, begin, end in zip(part.column("doc_id").to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                own = np.append(ids[begin:end], end_id).astype("<u4")
                for start in range(0, len(own), window):
                    piece = own[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(own), piece if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows))[:5], repeat(pa.int64()))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                flat = np.concatenate([r[5] for r in rows]).astype(np.int32)
                ends = np.concatenate(([0], np.cumsum([r[2] for r in rows]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; no piece may be longer
    than ``window``."""
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)  # how many open windows have a remaining capacity in each subtree
    open_windows: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(capacity: int, change: int) -> None:
        node = capacity + leaves
        while node:
            tree[node] += change
            node >>= 1

    def tightest(need: int) -> int:
        """The smallest remaining capacity of at least ``need``, or 0."""
        node = need + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node == 1:
                return 0
            node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = tightest(need)
        if room:
            at = open_windows[room].pop()
            count(room, -1)
        else:
            at, room, used = used, window, used + 1
        sequence[i], offset[i] = at, window - room
        if room > need:
            open_windows[room - need].append(at)
            count(room - need, 1)
    return sequence, offset


def pack(
    docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS, keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document
    (``start``, ``length``) and in its training sequence (``sequence_id``,
    ``offset``), with its token ``ids`` if ``keep_ids``.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Every id lies in exactly one piece. ``docs`` needs ``doc_id`` and
    ``text``, other columns are ignored; repeated rows are packed each. An
    empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    pieces = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(path, window, end_id, keep_ids), schema), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(tokens / shard_tokens))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), window)
        placed = rows.append_column("sequence_id", pa.array(rows["shard"].to_numpy() * (1 << 32) + sequence))
        return placed.append_column("offset", pa.array(offset)).drop_columns("shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(fill, f"{schema}, sequence_id long, offset long")


def training_sequences(packed: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves, padded with ``pad_id`` to the window
    (a sequence whose length is a power of two stays as it is)."""
    joined = packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids")
    )
    n = F.size("ids")
    padding = F.when(n.bitwiseAND(n - 1) == 0, 0).otherwise(window - n)
    return joined.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), padding)).alias("ids"))
