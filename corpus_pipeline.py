"""Turns raw documents into packed training sequences, stage by stage.

Toxic documents go first, then all but one of each group of near-duplicates;
personal data is masked, sources are mixed to target weights, and the rest is
packed. Each stage's result is written to the cluster's shared folder and read
back, so a lost executor never costs more than one stage.

Ids may be null or repeated. The first stage therefore numbers the rows in a
column of its own, ``ROW``; later stages decide by it, until the mixture repeats
rows. Documents may have any other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, near_duplicates, packing, personal_data, toxicity
from ledgerloom.llm.queries import read, with_form
from ledgerloom.llm.staging import passing, staged
from ledgerloom.operators.joins import filter_listed

ROW = "_pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``. Unless an earlier stage wrote it, the rows are
    written here, as numbers given anew could differ."""
    return docs if ROW in docs.columns else staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below 0.5, numbered in ``ROW``."""
    with passing(spark):
        model = toxicity.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose sets of five-word
    runs agree in 80 %, one without an id only if all are; documents without
    words stay."""
    rows = numbered(docs)
    with passing(spark) as kept:
        groups = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
        linked = staged(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(ROW), "component_id"), "linked")
        kept.append(linked)
    members = linked.union(linked.select(F.col("component_id").alias(ROW), "component_id").distinct())
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("smallest")
    chosen = members.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(smallest).select(f"smallest.{ROW}")
    copies = members.join(chosen, ROW, "left_anti")
    return filter_listed(rows, copies, F.col(ROW), keep=False)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents worth 80 % of all tokens, balanced over long and short texts,
    languages and sources; small sources repeat up to four times."""
    rows = numbered(docs)
    document = F.struct([c for c in docs.columns if c != ROW])
    placed = with_form(rows.select("doc_id", "text", "lang", "source", ROW, document.alias("_document")))
    with passing(spark) as kept:
        taken = mixing.with_copies(placed, ("form", "lang", "source"), 0.8, carried=[ROW])
        kept.append(taken)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents, with their token ids, in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
