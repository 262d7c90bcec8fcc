"""Removes passages that an earlier document already has.

A window of 50 consecutive words is removed from a document if the same words
also start somewhere in a document with a smaller id. To bring equal windows
together without comparing all documents, every window is named after the
smallest hash among its runs of words, its anchor; equal windows have equal
anchors. Neighbouring windows with one anchor form a segment. Only segments
whose anchor occurs in several documents go on: they are dealt to shards by
anchor, each shard gets a compressed full-text index, and backward search tells
which windows of a segment a smaller document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.fm_index import FmIndex
from ledgerloom.llm.staging import staged
from ledgerloom.llm.text import hash_strings, ngrams, owners, slices, split_words, sums

WINDOW = 50
RUN = 24
SHARD_SEGMENTS = 8000
LONGEST = 100
BASE = 0x9E3779B97F4A7C15


def segments(texts: pa.Array, window: int, run: int) -> tuple[np.ndarray, ...]:
    """Text index, anchor, first window, number of windows and a content hash
    of each segment."""
    codes, vocabulary, offsets = split_words(texts)
    if len(codes) < window:
        return tuple(np.zeros((5, 0), np.int64))
    words = hash_strings(vocabulary)[codes]
    text, count = owners(offsets), len(codes) - window + 1
    smallest, width = ngrams(words, run), 1
    reach = window - run + 1  # runs in a window
    while 2 * width <= reach:
        smallest, width = np.minimum(smallest[: len(smallest) - width], smallest[width:]), 2 * width
    anchor = np.minimum(smallest[:count], smallest[reach - width : reach - width + count])
    inside = text[:count] == text[len(text) - count :]
    at = np.flatnonzero(inside)
    anchor = anchor[at]
    begins = np.ones(len(at), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
    begin = np.flatnonzero(begins)
    # long segments, as of one word said over and over, are cut into equal ones
    begins[(np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % LONGEST == 0] = True
    begin = np.flatnonzero(begins)
    windows = np.diff(np.append(begin, len(at)))
    first, last = at[begin], at[begin] + windows + window - 1
    # a polynomial over the segment's words, independent of where it stands
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(len(words), b, np.uint64)), dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[:-1], dtype=np.uint64)))
    content = (total[last] - total[first]) * back[first]
    return text[first], anchor[begin].view(np.int64), first - offsets[text[first]], windows, content.view(np.int64)


def covered_windows(words: list[np.ndarray], first_doc: np.ndarray, window: int) -> list[np.ndarray]:
    """For each sequence of words which of its windows a sequence of a smaller
    document holds. All sequences are searched backwards at once.

    Of the windows still open, from ``left`` to ``right``, two patterns are
    read in turn. Reading back from the end of the last window finds all
    windows up to where the match breaks. Reading the first window back from
    its end rules out all windows that hold what was read when it breaks.
    """
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths - 1
    sequence = np.repeat(np.arange(len(words)), lengths + 1)
    joined = np.zeros(len(sequence), np.int64)
    joined[np.arange(len(joined)) != (starts + lengths)[sequence]] = pd.factorize(np.concatenate(words))[0] + 1
    ids = np.unique(first_doc, return_inverse=True)[1].astype(np.int32)  # keep the order in less space
    index = FmIndex(joined, ids[sequence])
    left, right = np.zeros(len(words), np.int64), lengths - window
    base = np.cumsum(right + 2) - right - 2
    change = np.zeros(int((right + 2).sum()), np.int64)  # where runs of found windows begin and end

    backward = True
    while len(active := np.flatnonzero(left <= right)):
        first = left[active]
        place = (right[active] if backward else first) + window - 1
        low, high, going = np.zeros(len(active), np.int64), np.full(len(active), index.size), np.arange(len(active))
        while len(going):
            of = active[going]
            a, b = index.extend(joined[starts[of] + place[going]], low[going], high[going])
            held = np.flatnonzero(b > a)
            held = held[index.owners(a[held], b[held]) < ids[of[held]]]
            going = going[held]
            low[going], high[going] = a[held], b[held]
            place[going] -= 1
            going = going[place[going] >= first[going]]
        # the match broke at ``place``, or one word before the first
        if backward:
            hit = place < right[active]
            np.add.at(change, (base[active] + place + 1)[hit], 1)
            np.add.at(change, (base[active] + right[active] + 1)[hit], -1)
            right[active] = np.minimum(place, right[active] - 1)
        else:
            hit = place < first
            np.add.at(change, (base[active] + first)[hit], 1)
            np.add.at(change, (base[active] + first + 1)[hit], -1)
            left[active] = np.where(hit, first + 1, place + 1)
        backward = not backward
    covered = np.cumsum(change) > 0
    return [covered[b : b + n - window + 1] for b, n in zip(base.tolist(), lengths.tolist())]


def repeated_passages(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed``, and ``text``: the words that stay,
    joined by single spaces.

    Windows are judged on the input, not on what is left. A null or empty text
    has no words; texts shorter than a window lose nothing. Rows that repeat a
    doc_id do not count as earlier than each other. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, *columns = segments(part.column("text"), window, run)
            keys = [part.column(c).take(pa.array(text)) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], ["doc_id", "version", "anchor", "first", "windows", "content"])

    fields = "doc_id long, version long, anchor long, first long, windows long, content long"
    cuts = staged(texts.mapInArrow(cut, fields), "segments")
    several = cuts.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("anchor")
    shared = staged(cuts.join(several, "anchor"), "shared-segments")
    kinds = shared.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "version", "first", "windows")).alias("of"))
    kinds = staged(kinds.select("anchor", "content", "of.*"), "segment-kinds")

    # of equal segments one is searched for, in an index of all other kinds with its anchor
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    wanted = kinds.join(mixed, "anchor").groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "content", "first", "windows")).alias("segments"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, vocabulary, offsets = split_words(part.column("text"))
            words = hash_strings(vocabulary)[codes]
            rows = [
                (s["anchor"], s["content"], doc_id, words[begin + s["first"] : begin + s["first"] + s["windows"] + window - 1].tobytes())
                for doc_id, begin, own in zip(part.column("doc_id").to_pylist(), offsets.tolist(), part.column("segments").to_pylist()) for s in own
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "content", "doc_id", "words"])

    spelled = texts.join(wanted, ["doc_id", "version"]).select("doc_id", "text", "segments").mapInArrow(spell, "anchor long, content long, doc_id long, words binary")
    shards = max(1, kinds.count() // SHARD_SEGMENTS)

    def search(shard: pa.Table) -> pa.Table:
        found = covered_windows([np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()], shard["doc_id"].to_numpy(), window)
        spans = [[{"from": int(a), "to": int(b)} for a, b in np.flatnonzero(np.diff(f, prepend=False, append=False)).reshape(-1, 2)] for f in found]
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        return pa.table([shard["anchor"], shard["content"], pa.array(spans, kind)], ["anchor", "content", "spans"])

    matched = spelled.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        lambda key, shard: search(shard), "anchor long, content long, spans array<struct<from:long,to:long>>"
    )
    earliest = kinds.select("anchor", "content", F.col("doc_id").alias("earliest"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("windows").alias("to")))
    judged = shared.join(earliest.join(matched, ["anchor", "content"], "left"), ["anchor", "content"])
    spans = judged.withColumn("span", F.explode(F.when(F.col("doc_id") > F.col("earliest"), everything).otherwise(F.col("spans"))))
    removed = spans.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct((F.col("first") + F.col("span.from")).alias("from"), (F.col("first") + F.col("span.to") + window - 1).alias("to"))).alias("removed")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, vocabulary, offsets = split_words(part.column("text"))
            lists = part.column("removed")
            row = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
            begin, end = (pc.struct_field(lists.flatten(), f).to_numpy() + offsets[row] for f in ("from", "to"))
            size = len(codes) + 1
            gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
            kept = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sums(~gone, offsets)))).astype(np.int32)), vocabulary.take(pa.array(codes[~gone])))
            columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(sums(gone, offsets)), pc.binary_join(kept, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    same = texts["version"].eqNullSafe(removed["version"]) & texts["doc_id"].eqNullSafe(removed["doc_id"])
    marked = texts.join(removed, same, "left").select(texts["doc_id"], "text", "removed")
    return marked.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
