"""A text quality classifier on supervised subword embeddings.

Each word and each of its character n-grams is hashed to a learned vector; one
more vector stands for a word that repeats the one before it. A text is the average of its vectors, and a softmax over that average gives the
chance of good quality. Training is plain stochastic gradient descent.
Because averaging and the output layer are linear, scoring needs one number
per hashed feature, computed once after training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import hash_strings, mix, owners, slices, split_words, sums

BUCKETS = 1 << 16
REPEAT = BUCKETS
SIZES = (3, 4)
MAX_LABELLED = 4000
DIMENSIONS = 8


@dataclass(frozen=True)
class QualityModel:
    """The difference of the two classes' outputs that each feature adds to a
    text's average, and the constant part."""

    effects: np.ndarray
    bias: float


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every feature: the word itself and the runs of
    ``SIZES`` bytes in ``<word>``."""
    marked = pc.binary_join_element_wise("<", vocabulary, ">", "")
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(marked).to_numpy()))).astype(np.int64)
    data = np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8).astype(np.uint64)
    word = owners(ends)
    found = [(np.arange(len(vocabulary)), hash_strings(vocabulary))]
    for n in SIZES:
        size = max(0, len(data) - n + 1)
        whole = word[:size] == word[len(word) - size :]
        gram = sum((data[i : i + size] << np.uint64(8 * i) for i in range(n)), np.zeros(size, np.uint64))
        found.append((word[:size][whole], mix(gram[whole] + np.uint64(n << 40))))
    return np.concatenate([w for w, _ in found]), (np.concatenate([h for _, h in found]) % np.uint64(BUCKETS)).astype(np.int64)


def repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many words of each text equal the word before them."""
    same = np.concatenate((codes[1:] == codes[:-1], [False]))[: len(codes)]
    same[offsets[1:][np.diff(offsets) > 0] - 1] = False
    return sums(same, offsets)


def feature_counts(texts: pa.Array) -> list[bytes]:
    """For each text its buckets and how often each occurs, as 4-byte integers."""
    codes, vocabulary, offsets = split_words(texts)
    word, bucket = word_features(vocabulary)
    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(vocabulary) + 1)).astype(np.int32)
    own = pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket[order])).take(pa.array(codes))
    buckets, cuts = own.flatten().to_numpy(), own.offsets.to_numpy()[offsets].tolist()
    again = repeats(codes, offsets)
    counted = (np.unique(np.append(buckets[b:e], np.full(n, REPEAT)), return_counts=True) for b, e, n in zip(cuts[:-1], cuts[1:], again))
    return [np.array(c, "<i4").tobytes() for c in counted]


def fit(counted: list[np.ndarray], good: np.ndarray, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Trains the embedding; ``counted`` holds the buckets of each text
    and how often each occurs. Without both classes the score is 0.5 throughout."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(BUCKETS + 1), 0.0)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(counted)):
            bucket, count = counted[i]
            if not len(bucket):
                continue
            share = (count / count.sum()).astype(np.float32)
            average = share @ vectors[bucket]
            logits = average @ output + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[good[i]] -= 1
            error *= step * weight[i]
            back = output @ error
            output -= 0.1 * np.outer(average, error)
            bias -= 0.1 * error
            # a text's many features share one step, so each gets its share many times over
            vectors[bucket] -= np.outer(np.minimum(share * len(bucket), 4), back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fits on at most ``max_labelled`` labelled documents, chosen by hash;
    rows with a null text, id or label take no part."""
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .dropna().orderBy(F.xxhash64("labelled"), "quality").limit(max_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(feature_counts(part.column("text")), pa.binary()), part.column("quality")], ["counts", "quality"])

    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).dropna().select("text", "quality")
    rows = texts.mapInArrow(run, "counts binary, quality int").collect()
    return fit([np.frombuffer(r.counts, "<i4").reshape(2, -1) for r in rows], np.array([r.quality for r in rows], np.int64))


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the chance from 0 to 1 that the text is good.

    A null or empty text has the score of the constant part alone; repeated
    rows each give a row, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, vocabulary, offsets = split_words(part.column("text"))
            word, bucket = word_features(vocabulary)
            effect = np.bincount(word, model.effects[bucket], len(vocabulary))[codes]
            features = np.bincount(word, minlength=len(vocabulary))[codes]
            text, again = owners(offsets), repeats(codes, offsets)
            total = np.bincount(text, effect, part.num_rows) + again * model.effects[REPEAT]
            count = np.bincount(text, features, part.num_rows) + again
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: a
    third of all ids, by a checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
