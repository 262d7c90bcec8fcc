"""Scores how toxic texts are with cumulative-link ordinal regression.

A text's severity grade is 0 (clean), 1 (mild) or 2 (severe). One vector of
word weights is shared by all grades; ordered thresholds cut its score into
grades: P(grade > j) = sigmoid(score - threshold[j]).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.text import owners, slices, split_words

MAX_LABELLED = 20_000
MAX_WORDS = 500
MIN_TEXTS = 4
TOXIC = 0.5
EDGES = r"^[^\pL\pN]+|[^\pL\pN]+$"


@dataclass(frozen=True)
class SeverityModel:
    """A weight for each word that matters, and the ordered thresholds."""

    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """The expected grade: the sum over thresholds of P(grade > j)."""
        return (1 / (1 + np.exp(self.thresholds[None, :] - scores[:, None]))).sum(axis=1)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct (text, word) pairs and the words: lower-case, without
    punctuation around them."""
    codes, vocabulary, offsets = split_words(texts)
    bare = pc.utf8_lower(pc.replace_substring_regex(vocabulary, EDGES, "")).dictionary_encode()
    size = max(1, len(bare.dictionary))
    pairs = np.unique(owners(offsets) * size + bare.indices.to_numpy()[codes])
    return pairs // size, pairs % size, bare.dictionary


def fit(hits: list[list[int]], toxic: np.ndarray, words: list[str], steps: int = 400, penalty: float = 1e-3) -> SeverityModel:
    """Fits the model on the telling words of each example (their places in
    ``words``) and whether it is toxic.

    The labels know only two classes, so toxic texts are graded by how many
    telling words they hold: severe is more than the median. Without telling
    words, or without both classes, every severity is 0.
    """
    if not words or not 0 < toxic.sum() < len(toxic):
        return SeverityModel([], np.zeros(0), np.full(2, 50.0))
    present = np.zeros((len(toxic), len(words)), np.float32)
    present[np.repeat(np.arange(len(toxic)), [len(h) for h in hits]), [i for h in hits for i in h]] = 1
    count = present.sum(axis=1)
    grade = toxic.astype(int) + (toxic & (count > np.median(count[toxic])))
    beyond = np.stack([grade > 0, grade > 1], axis=1).astype(np.float32)
    weights, cuts = np.zeros(len(words), np.float32), np.array([2.0, 4.0], np.float32)
    for step in range(steps):
        chance = 1 / (1 + np.exp(cuts[None, :] - (present @ weights)[:, None]))
        error = (chance - beyond) / len(toxic)
        rate = 30 / (1 + step / 100)
        weights -= rate * (present.T @ error.sum(axis=1) + penalty * weights / len(toxic))
        cuts += rate * error.sum(axis=0)
        cuts[1] = max(cuts[1], cuts[0] + 0.1)
    return SeverityModel(words, weights, cuts)


def telling_words(texts: DataFrame, most: int = MAX_WORDS) -> list[str]:
    """Words in at least ``MIN_TEXTS`` texts, mostly toxic ones, that are there
    five standard deviations more often than chance puts them; the strongest
    ``most`` of them."""
    share = texts.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return []
    words = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("seen"), F.sum("toxic").alias("hit"))
    surplus = (F.col("hit") - F.col("seen") * share) / F.sqrt(F.col("seen") * share * (1 - share))
    telling = words.filter((F.col("seen") >= MIN_TEXTS) & (F.col("hit") > 0.5 * F.col("seen")) & (F.col("word") != "") & (surplus > 5))
    return sorted(r.word for r in telling.orderBy(surplus.desc(), "word").limit(most).collect())


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fits on at most ``max_labelled`` labelled documents, chosen by hash.

    Rows with a null text, id or label take no part; of repeated labels for an
    id, each counts.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .dropna().orderBy(F.xxhash64("labelled"), "toxic").limit(max_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, word, vocabulary = text_words(part.column("text"))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(ends), vocabulary.take(pa.array(word)))
            yield pa.RecordBatch.from_arrays([words, part.column("toxic")], ["words", "toxic"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).dropna().select("text", "toxic")
    texts = staged(joined.mapInArrow(run, "words array<string>, toxic int"), "labelled-words")
    words = telling_words(texts)
    place = {w: i for i, w in enumerate(words)}
    own = F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>"))
    rows = texts.select(own.alias("words"), "toxic").collect()
    return fit([[place[w] for w in r.words] for r in rows], np.array([r.toxic for r in rows], bool), words)


def text_severity(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    """The expected grade of each text."""
    text, word, vocabulary = text_words(texts)
    place = pc.fill_null(pc.index_in(vocabulary, pa.array(model.words, pa.string())), len(model.words)).to_numpy()
    return model.severity(np.bincount(text, np.append(model.weights, 0).astype(float)[place[word]], len(texts)))


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, the expected ``severity`` from 0 to 2 and ``toxic``: whether it
    is at least 0.5. Null and empty texts score as texts without any telling
    word; repeated rows each give a row, other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            expected = text_severity(part.column("text"), model)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(expected), pa.array(expected >= TOXIC)], ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, severity double, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, with all columns, whose own text is not toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(text_severity(part.column("text"), model) < TOXIC))

    return docs.mapInArrow(run, docs.schema)
