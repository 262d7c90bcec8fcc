"""Finds groups of near-duplicate documents by an exact n-gram Jaccard join.

A document is its set of distinct word n-grams. Candidates come from PartEnum
signatures: sets whose sizes fall into one band and that are similar enough
differ in at most k n-grams. The domain of n-grams is cut into groups of
partitions, so many that in some group a pair differs in few partitions; the
subsets of partitions that leave those out are enumerated and hashed, and the
pair shares one of them. Sets that share a signature are compared by parity
sketches, which never overstate a difference; the groups that remain are
compared exactly.

Sets that are equal are one node throughout, and documents enter comparisons
in blocks, so a large group of copies neither meets in one task nor gives all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.staging import staged
from ledgerloom.llm.text import hash_strings, mix, ngrams, owners, slices, split_words
from ledgerloom.operators.dedup import KEY_BITS
from ledgerloom.operators.joins import filter_listed

NGRAM = 5
PERCENT = 80
#: From this similarity on signatures hold many n-grams, so wide bands and spare groups pay.
SPARE_FROM = 85
BAND_RATIO = 1.5
GROUP_PARTS = 2
GROUP_ERRORS = 1
SLACK = 0.2
#: A sketch has at least so many bits, and so many for each n-gram of its set.
SKETCH_BITS = 128
BITS_PER_NGRAM = 0.7
BLOCK_ROWS = 100
GROUP_ROWS = 1000


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct word n-gram, by text; a text of
    fewer words is one n-gram. A-Z are lower-cased."""
    codes, vocabulary, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(vocabulary)[codes]
    text = owners(offsets)
    runs = ngrams(hashes, n)
    inside = text[: len(runs)] == text[len(text) - len(runs) :]
    lengths = np.diff(offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    whole = [ngrams(hashes[offsets[i] : offsets[i + 1]], int(lengths[i]))[0] for i in short]
    owner = np.concatenate((text[: len(runs)][inside], short))
    value = np.concatenate((runs[inside], np.array(whole, np.uint64)))
    new = ~pd.Series(mix(value + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).duplicated().to_numpy()
    owner, value = owner[new], value[new]
    order = np.argsort(owner, kind="stable")
    return owner[order], value[order]


def wrapped_sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit values by index, modulo 2**64."""
    low = np.bincount(index, (values & np.uint64(0xFFFFFFFF)).astype(float), size).astype(np.uint64)
    high = np.bincount(index, (values >> np.uint64(32)).astype(float), size).astype(np.uint64)
    return low + (high << np.uint64(32))


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """The smallest size of each band. Sets of similar size lie in one band or
    in neighbours, so a band is at least as wide as ``percent`` allows."""
    begins = [1]
    while begins[-1] < largest:
        wide = int(begins[-1] * BAND_RATIO) if percent >= SPARE_FROM else 0
        begins.append(max(begins[-1] + 1, wide, -(-100 * begins[-1] // percent)))
    return np.array(begins, np.int64)


def signatures(owner: np.ndarray, value: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set index and hash of each PartEnum signature.

    Two different sets whose Jaccard similarity is at least ``percent`` share
    one. A set serves the band of its size, and the next if sets of that band
    may be similar to it. Signatures of a single n-gram would join everything
    that shares a phrase; from ``SPARE_FROM`` on there are ``SLACK`` more groups than
    needed, so a set gives such signatures only if more groups than that have them.
    Below, more groups would only thin out the others.
    """
    slack = SLACK if percent >= SPARE_FROM else 0
    begins = size_bands(percent)
    sizes = np.bincount(owner, minlength=rows)
    band = np.searchsorted(begins, sizes, side="right") - 1
    spread, features = mix(value ^ np.uint64(0x5851F42D4C957F2D)), mix(value + np.uint64(1))
    found = []
    for step in (0, 1):
        at = np.maximum(band + step, 0)
        serves = (sizes > 0) & ((step == 0) | (100 * sizes >= percent * begins[at]))
        differ = (100 - percent) * 2 * (begins[at + 1] - 1) // (100 + percent)
        serves &= differ > 0  # else only equal sets are similar
        needed = differ // (GROUP_ERRORS + 1) + 1
        extra = np.ceil(slack * needed).astype(np.int64)
        groups = np.where(serves, needed + extra, 0)
        parts = groups * GROUP_PARTS
        base = np.concatenate(([0], np.cumsum(parts)))
        mine = serves[owner]
        place = base[:-1][owner[mine]] + (spread[mine] % parts[owner[mine]].astype(np.uint64)).astype(np.int64)
        total = wrapped_sums(place, features[mine], base[-1]).reshape(-1, GROUP_PARTS)
        count = np.bincount(place, minlength=base[-1]).reshape(-1, GROUP_PARTS)
        subsets = [list(s) for s in combinations(range(GROUP_PARTS), GROUP_PARTS - GROUP_ERRORS)]
        content = np.stack([total[:, s].sum(axis=1, dtype=np.uint64) for s in subsets], axis=1)
        thin = np.stack([count[:, s].sum(axis=1) < 2 for s in subsets], axis=1)
        group_owner = np.repeat(np.arange(rows), groups)
        group = np.arange(len(group_owner)) - np.repeat(np.cumsum(groups) - groups, groups)
        all_thin = np.bincount(group_owner[thin.any(axis=1)], minlength=rows) > extra
        keep = ~thin | all_thin[group_owner][:, None]
        label = mix((at[group_owner] << 40 | group << 8).astype(np.uint64)[:, None] + np.arange(len(subsets), dtype=np.uint64)[None, :])
        found.append((np.broadcast_to(group_owner[:, None], keep.shape)[keep], mix(content + label)[keep]))
    return np.concatenate([o for o, _ in found]), np.concatenate([s for _, s in found])


def sketches(owner: np.ndarray, value: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set the parity of its n-grams by hash: bits in which two sets
    differ never outnumber their different n-grams. The bits are a power of two
    that grows with the set; long sketches fold to the shorter forms."""
    place, ends = mix(value ^ np.uint64(77)), np.cumsum(sizes)
    out = []
    for size, end in zip(sizes.tolist(), ends.tolist()):
        bits = SKETCH_BITS
        while bits < BITS_PER_NGRAM * size:
            bits *= 2
        counts = np.bincount((place[end - size : end] % np.uint64(bits)).astype(np.int64), minlength=bits)
        out.append(np.packbits(counts % 2 == 1).tobytes())
    return out


class Sketches:
    """Compares sketches of several lengths, each pair at the shorter one's."""

    def __init__(self, sketches: list[bytes]) -> None:
        self.words = np.array([len(s) // 8 for s in sketches])
        self.forms: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by length: each row's place, and the folded sketches
        rows, folded = np.zeros(0, np.int64), np.zeros((0, 1), np.uint64)
        for words in sorted(set(self.words.tolist()), reverse=True):
            own = np.flatnonzero(self.words == words)
            exact = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(-1, words)
            if len(rows):
                exact = np.concatenate((np.bitwise_xor.reduce(folded.reshape(len(rows), -1, words), axis=1), exact))
            rows, folded = np.concatenate((rows, own)), exact
            place = np.zeros(len(sketches), np.int64)
            place[rows] = np.arange(len(rows))
            self.forms[words] = place, folded

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of bits in which each pair of rows differs."""
        shorter, out = np.minimum(self.words[a], self.words[b]), np.zeros(len(a), np.int64)
        for words in np.unique(shorter).tolist():
            at = np.flatnonzero(shorter == words)
            place, folded = self.forms[words]
            out[at] = np.bitwise_count(folded[place[a[at]]] ^ folded[place[b[at]]]).sum(axis=1, dtype=np.int64)
        return out


def _described(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, value = ngram_sets(part.column("text"), n)
            content = wrapped_sums(owner, mix(value), part.num_rows).astype(np.int64)
            of, signature = signatures(owner, value, part.num_rows, percent)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signature[order].astype(np.int64)))
            sizes = np.bincount(owner, minlength=part.num_rows)
            sketch = sketches(owner, value, sizes)
            columns = [part.column("doc_id"), pa.array(sizes), pa.array(content), pa.array(sketch, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "sketch", "signatures"])

    return run


def similar(sizes: np.ndarray, owner: np.ndarray, value: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its local component of similar sets."""
    rows = len(sizes)
    codes, distinct = pd.factorize(value)
    often = np.bincount(codes, minlength=len(distinct))[codes] > 1
    owner, (codes, distinct) = owner[often], pd.factorize(codes[often])
    common = np.zeros((rows, rows), np.float32)
    for begin in range(0, len(distinct), 4096):
        part = (codes >= begin) & (codes < begin + 4096)
        holds = np.zeros((rows, min(4096, len(distinct) - begin)), np.float32)
        holds[owner[part], codes[part] - begin] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(rows)
    while True:
        lower = np.where(linked, first[None, :], rows).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _links(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("content", "ascending")])
        owner, value = ngram_sets(table["text"].combine_chunks(), n)
        family, content = table["family"].to_numpy(), table["content"].to_numpy()
        # a repeated doc_id also brings rows with other texts
        own = (wrapped_sums(owner, mix(value), len(content)).astype(np.int64) == content) & ~pd.Series(content).duplicated().to_numpy()
        owner, value = (np.cumsum(own) - 1)[owner[own[owner]]], value[own[owner]]
        family, content = family[own], content[own]
        cuts = np.concatenate(([0], np.flatnonzero(family[1:] != family[:-1]) + 1, [len(family)]))
        ends, sizes = np.searchsorted(owner, cuts), np.bincount(owner, minlength=len(family))
        first = np.arange(len(family))
        for begin, end, a, b in zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:]):
            first[begin:end] = begin + similar(sizes[begin:end], owner[a:b] - begin, value[a:b], percent)
        joined = first != np.arange(len(first))
        return pa.table([content[joined], content[first[joined]]], ["a", "b"])

    return run


def _close(percent: int):
    """Links rows of equal ``task`` whose sketches let them be similar; of the
    links within a task only as many as hold its rows together."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        task, content, size = (rows[c].to_numpy() for c in ("task", "content", "n_shingles"))
        sketch = Sketches(rows["sketch"].to_pylist())
        ends = np.append(np.flatnonzero(task[1:] != task[:-1]) + 1, len(task))
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(task)) - 1
        root, active, step, found = np.arange(len(task)), np.flatnonzero(left > 0), 1, []
        while len(active):
            a, b = active, active + step
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            fits = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            a, b = a[fits], b[fits]
            near = sketch.differences(a, b) * (100 + percent) <= (100 - percent) * (size[a] + size[b])
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                while root[i] != i:
                    i = root[i]
                while root[j] != j:
                    j = root[j]
                if i != j:
                    root[max(i, j)] = min(i, j)
                    found.append((content[i], content[j]))
            while (root[root] != root).any():
                root = root[root]
            step += 1
            active = active[left[active] >= step]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            last = int(np.searchsorted(task, task[-1]))  # the last task may go on in the next batch
            if last or (held and held[-1].column("task")[-1].as_py() != task[0]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Adds ``task``, so that any two rows of equal ``key`` meet in a task but
    no task has more than about two times ``most`` of them. Larger groups are
    cut into blocks, and each pair of blocks is a task. ``large`` tells them."""
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = rows.join(counts, key).withColumn("block", block).withColumn("other", other)
    task = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return placed.withColumn("task", task).withColumn("large", F.col("blocks") > 1).drop("blocks", "block", "other")


def near_duplicates(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` (distinct n-grams) and ``component_id``: the
    smallest doc_id that links lead to. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` / 100.

    A null or empty text has no n-grams and links with nothing. Repeated rows
    each give a row. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = "doc_id long, n_shingles long, content long, sketch binary, signatures array<long>"
    sets = staged(texts.mapInArrow(_described(n, percent), described), "ngram-sets")
    # one document stands for all with its set
    distinct = sets.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    together = Window.partitionBy("signature")
    shared = sets.select("content", F.explode("signatures").alias("signature"))
    shared = shared.withColumn("least", F.min("content").over(together)).withColumn("most", F.max("content").over(together)).filter("least < most")
    # similar sets share many signatures: those that the same sets share count once
    shared = shared.select("signature", "content").distinct().withColumn("sharers", F.bit_xor(F.xxhash64("content")).over(together))
    shared = staged(shared.select("sharers", "content").distinct(), "shared-signatures")
    sketched = in_blocks(shared, "sharers", GROUP_ROWS).join(distinct, "content").select("task", "content", "n_shingles", "sketch")
    close = sketched.repartition("task").sortWithinPartitions("task").mapInArrow(_close(percent), "a long, b long")
    families = components(close).toDF("content", "family")

    members = staged(distinct.select("content", "doc_id").join(families, "content"), "members")
    bins = max(1, members.count() // BLOCK_ROWS)
    tasks = F.when(F.col("large"), F.col("task")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins)))  # many small families share a task
    # few texts have a family; the others are left out before the join moves any
    own = filter_listed(texts, members, F.pmod(F.hash("doc_id"), F.lit(KEY_BITS)))
    compared = own.join(in_blocks(members, "family", BLOCK_ROWS), "doc_id").select(tasks.alias("task"), "family", "content", "text")
    links = compared.groupBy("task").applyInArrow(_links(n, percent), "a long, b long")

    joined = components(links).toDF("content", "joined")
    grouped = sets.select("doc_id", "n_shingles", "content").join(joined, "content", "left").withColumn("group", F.coalesce("joined", "content"))
    smallest = grouped.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    alone = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", alone.alias("component_id"))
