"""Vectorised word handling for Arrow batches, shared by the text operators.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """The words of some texts: ``vocabulary[codes]`` in reading order; text
    i owns the codes from ``offsets[i]`` to ``offsets[i + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``max_bytes`` of text, or one
    longer row; memory then depends on neither the batch size nor its rows."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // max_bytes
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                yield batch.slice(begin, end - begin)


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    offsets = lists.offsets.to_numpy()
    encoded = flat.filter(full).dictionary_encode()
    return Words(encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, before[offsets - offsets[0]].astype(np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values, by the position where it starts;
    runs may cross from one text to the next, which callers leave out."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = mix(out + hashes[i : i + size] + np.uint64(i + 1))
    return out
