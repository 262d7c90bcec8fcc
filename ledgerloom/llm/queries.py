"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, folder), reads ``documents``, ``labels``,
``pages`` or ``embeddings`` (as ``<name>.parquet``) and returns a table with
plain columns that tell what the operator did to each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    centroids, mixing, near_duplicates, neighbours, packing, personal_data, phrases, quality_model, quality_rules, repeated_passages, token_files, toxicity, warc,
)
from ledgerloom.session import run_dir

BASE_SPANS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), keep_ids=False)


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a checksum of the plain
    kinds' places, and all places."""
    found = personal_data.personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SPANS))
    counts = [F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_SPANS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a WARC archive of all pages holds, read back from the archive."""
    path = f"{run_dir(spark, 'archive')}/records"
    warc.write_archives(read(spark, folder, "pages"), path)
    page = lambda column: F.nullif(F.regexp_extract(column, "[0-9-]*$", 0), F.lit("")).cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of each document, by a model fitted on labels."""
    docs = read(spark, folder, "documents")
    return toxicity.severity(docs, toxicity.train(docs, read(spark, folder, "labels")))


def documents_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes all quality rules."""
    names = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(read(spark, folder, "documents"), measures=names)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", *names, failed.alias("base_failed"), "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already say, and a checksum
    of what stays."""
    left = repeated_passages.repeated_passages(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all tokens, drawn evenly from long and short texts, then their
    languages, then those languages' sources."""
    return mixing.mix(with_form(read(spark, folder, "documents")), ("form", "lang", "source"), 0.5)


def with_form(docs: DataFrame) -> DataFrame:
    """Adds ``form``: whether a text is ``long`` (2000 characters) or ``short``."""
    return docs.withColumn("form", F.when(F.length("text") >= 2000, "long").otherwise("short"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by sets of
    four-word runs that agree in 85 %."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), 4, 85)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document; a third of the ids is held out from
    the labels that the classifier learns from."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality_model.train(docs, labels.filter(~quality_model.held_out(F.col("doc_id"))))
    scored = quality_model.quality(docs, model)
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in binary files of token ids, and a checksum of
    its ids, read back from the files."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path, keep_ids=False)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return phrases.collocations(read(spark, folder, "documents"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding among 40, after five rounds."""
    return centroids.cluster(read(spark, folder, "embeddings"))
