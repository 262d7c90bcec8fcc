"""Writes token ids to compact binary files and reads them back.

A file is a run of segments, each followed by ``SYNC``. A segment holds whole
documents: their doc_ids and lengths, an index of block starts, and the blocks.
Each block of ``BLOCK`` ids is coded by patched frame of reference: the smallest
id is subtracted, what is left is packed at a width that fits nine tenths of the
block, and the ids that need more bits stand in an exception list. The index
lets a reader unpack any range of ids without the blocks before it.

Spark's text source does the file work, with ``SYNC`` as line separator, so
files lie on any file system it knows and large ones are read in splits.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices

END_ID = 0
BLOCK = 512
PACKED_SHARE = 0.9
CACHED_CHUNKS = 600_000
#: Ends a segment. Chance makes these bytes in no realistic amount of data, and a checksum guards each segment.
SYNC = bytes.fromhex("f3a1c8d2067e95b41fd9e07a3c5b8864")
HEAD = np.dtype([("checksum", "<u4"), ("part", "<u4"), ("before", "<i8"), ("documents", "<i8"), ("ids", "<i8")])
INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<i8")])
#: White space besides space, tab and line breaks, which a tokenizer may join with neighbouring spaces.
RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: Byte-level files write each byte as a letter: printable ones as they are, the others as the letters from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


# ------------------------------------------------------------------ blocks

def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The index and the bytes of the blocks of ``ids`` (below 2**32)."""
    size = -(-len(ids) // BLOCK)
    blocks = np.append(ids, np.repeat(ids[-1:], size * BLOCK - len(ids))).astype(np.uint32).reshape(size, BLOCK)
    index = np.zeros(size, INDEX)
    index["least"] = blocks.min(axis=1, initial=2**32 - 1)
    left = blocks - index["least"][:, None]
    bits = np.frexp(left.astype(float))[1]
    fitting = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    index["width"] = np.partition(bits, fitting, axis=1)[:, fitting]
    beyond = bits > index["width"][:, None]
    index["exceptions"] = beyond.sum(axis=1)
    packed: list[bytes] = [b""] * size
    for width in np.unique(index["width"]).tolist():
        rows = np.flatnonzero(index["width"] == width)
        single = np.unpackbits(left[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")
        for row, data in zip(rows.tolist(), np.packbits(single[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")):
            packed[row] = data.tobytes()
    place = np.nonzero(beyond)[1]
    patches = np.zeros(len(place), EXCEPTION)
    patches["place"], patches["value"] = place, left[beyond]
    ends = np.cumsum(index["exceptions"], dtype=np.int64)
    parts = [p + patches[end - n : end].tobytes() for p, end, n in zip(packed, ends.tolist(), index["exceptions"].tolist())]
    index["start"] = np.cumsum([0, *map(len, parts)])[:-1]
    return index, b"".join(parts)


def unpack_blocks(index: np.ndarray, data: memoryview, begin: int, end: int) -> np.ndarray:
    """The ids from ``begin`` to ``end``; only the blocks that hold them are read."""
    first, last = begin // BLOCK, -(-end // BLOCK)
    index = index[first:last]
    blocks = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]).tolist():
        rows = np.flatnonzero(index["width"] == width)
        size = width * BLOCK // 8
        packed = np.frombuffer(b"".join(data[s : s + size] for s in index["start"][rows].tolist()), np.uint8)
        single = np.zeros((len(rows), BLOCK, 32), np.uint8)
        single[:, :, :width] = np.unpackbits(packed, bitorder="little").reshape(len(rows), BLOCK, width)
        blocks[rows] = np.packbits(single, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row in np.flatnonzero(index["exceptions"]).tolist():
        at = int(index["start"][row]) + int(index["width"][row]) * BLOCK // 8
        patches = np.frombuffer(data, EXCEPTION, int(index["exceptions"][row]), at)
        blocks[row, patches["place"]] = patches["value"]
    return (blocks + index["least"][:, None]).ravel()[begin - first * BLOCK : end - first * BLOCK]


class Segment(NamedTuple):
    """Whole documents of one file, in order; ``before`` counts the ids of the
    file's earlier segments, ``part`` tells the file's place among all files."""

    part: int
    before: int
    documents: np.ndarray
    index: np.ndarray
    blocks: memoryview

    def ids(self, begin: int, end: int) -> np.ndarray:
        return unpack_blocks(self.index, self.blocks, begin, end)


def write_segment(part: int, before: int, documents: np.ndarray, ids: np.ndarray) -> bytes:
    index, blocks = pack_blocks(ids)
    head = np.array([(0, part, before, len(documents), len(ids))], HEAD)
    rest = head.tobytes()[4:] + documents.tobytes() + index.tobytes() + blocks
    return zlib.crc32(rest).to_bytes(4, "little") + rest


def read_segment(data: bytes) -> Segment:
    """Fails if the segment was damaged."""
    if len(data) < HEAD.itemsize or zlib.crc32(memoryview(data)[4:]) != int.from_bytes(data[:4], "little"):
        raise ValueError("damaged segment of token ids")
    head = np.frombuffer(data, HEAD, 1)[0]
    documents = np.frombuffer(data, DOCUMENT, int(head["documents"]), HEAD.itemsize)
    at = HEAD.itemsize + documents.nbytes
    index = np.frombuffer(data, INDEX, -(-int(head["ids"]) // BLOCK), at)
    return Segment(int(head["part"]), int(head["before"]), documents, index, memoryview(data)[at + index.nbytes :])


# ------------------------------------------------------------------ token ids

class ChunkTokenizer:
    """Token ids of whole texts by a byte-level BPE file, computed once per
    distinct chunk. Texts are cut before white space and behind plain letters,
    where no token of such files goes on. Plain words, most of all chunks, go
    straight to the file's model."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([RARE_SPACE, *special])  # texts that cannot be cut
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if c.removeprefix(" ").isalpha() and max(c) < "\u0250"]
        other = sorted(set(chunks).difference(plain))
        own = [[token.id for token in self.model.tokenize(c.encode().decode("latin-1").translate(BYTE_LETTERS))] for c in plain]
        rest = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
        lengths = np.append([len(ids) for ids in own], np.bincount(np.array(rest.word_ids, np.int64), minlength=len(other))).astype(np.int64)
        self.known.update(zip(plain + other, count(len(self.known))))
        self.ends.frombytes((self.ends[-1] + np.cumsum(lengths)).tobytes())
        self.ids.extend(chain(chain.from_iterable(own), rest.ids))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        rare = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        common = pa.concat_arrays([texts.filter(pa.array(~rare))])
        offsets = np.frombuffer(common.buffers()[1], np.int32)[common.offset : common.offset + len(common) + 1]
        data = np.frombuffer(common.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (space[1:] & ~space[:-1]) | (letter[:-1] & ~letter[1:] & (data[1:] < 128))
        begins[offsets] = True
        begins[: offsets[0]] = False
        cuts = np.flatnonzero(begins).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        words = chunks.dictionary.to_pylist()
        if len(self.known) + len(words) > CACHED_CHUNKS:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        table = pa.LargeListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))
        taken = table.take(pa.array(place)).take(chunks.indices)
        ids, borders = taken.flatten().to_numpy(), taken.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        own = iter([ids[i:j] for i, j in zip(borders[:-1].tolist(), borders[1:].tolist())])
        return [np.array(self.tokenizer.encode(t.as_py(), add_special_tokens=False).ids, np.int32) if r else next(own) for t, r in zip(texts, rare.tolist())]


_tokenizers: dict[str, ChunkTokenizer] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Writes the token ids of all texts into a new folder ``path``.

    Documents are in ascending order of doc_id over all files, null ids first,
    rows with equal ids in no set order. Each document's ids end with ``end_id``;
    a null or empty text is that id alone. Other columns are ignored. An empty
    table gives files without documents. ``path``/ids has the ids, ``path``/starts
    how many ids lie before each file.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_path) or _tokenizers.setdefault(tokenizer_path, ChunkTokenizer(tokenizer_path))
        part, before = TaskContext.get().partitionId(), 0
        for rows in slices(batches):
            own = [np.append(ids, end_id) for ids in tokenizer.encode(rows.column("text"))]
            documents = np.zeros(len(own), DOCUMENT)
            documents["doc_id"] = pc.fill_null(rows.column("doc_id"), 0).to_numpy()
            documents["has_id"] = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            documents["ids"] = [len(ids) for ids in own]
            ids = np.concatenate(own)
            yield pa.RecordBatch.from_arrays([pa.array([write_segment(part, before, documents, ids)], pa.binary())], ["segment"])
            before += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # rows that share an id are spread by their text
    ordered = rows.repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id")
    writer = ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string")).write
    writer.option("encoding", "ISO-8859-1").option("lineSep", SYNC.decode("latin-1")).text(f"{path}/ids")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_segment(s) for s in batch.column("segment").to_pylist()]
            yield pa.RecordBatch.from_pydict({"part": [s.part for s in found], "ids": [int(s.documents["ids"].sum()) for s in found]})

    files = _segments(docs.sparkSession, path).mapInArrow(totals, "part long, ids long").groupBy("part").agg(F.sum("ids").alias("ids"))
    # one row per file, so a single task can add them up
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{path}/starts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", SYNC.decode("latin-1")).text(f"{path}/ids")
    return lines.select(F.col("value").cast("binary").alias("segment"))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """doc_id, ``start`` (the ids of all documents before it), ``n_tokens`` with
    the end id, ``ids_crc32`` over the ids as little-endian unsigned 32-bit
    integers and, if ``keep_ids``, the ``ids``: a row per document written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("segment").to_pylist():
                segment = read_segment(data)
                lengths = segment.documents["ids"]
                ends = np.cumsum(lengths)
                ids = segment.ids(0, int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(lengths.tolist(), ends.tolist())]
                columns = {
                    "doc_id": pa.array(segment.documents["doc_id"], mask=~segment.documents["has_id"]),
                    "part": pa.array(np.full(len(lengths), segment.part)), "start": pa.array(segment.before + ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, part long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    starts = spark.read.schema("part long, before long").parquet(f"{path}/starts")
    read = _segments(spark, path).mapInArrow(run, schema).join(starts, "part")
    return read.withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
