"""A record of processed batches, kept beside an incrementally maintained table.

Each processed batch id is written as its own partition of a small Parquet
log. Writing the same id again replaces that partition, so recording is
idempotent, and the ids present are the batches already applied. A log can also
keep a note for each id, such as the state in which a file was loaded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def processed(spark: SparkSession, log_dir: str) -> set[str]:
    """Ids of the batches recorded in the log."""
    path, fs = _fs(spark, log_dir)
    if not fs.exists(path):
        return set()
    out = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            out.add(unquote(name[len("batch="):]))
    return out


def record(spark: SparkSession, log_dir: str, batch_ids: Iterable[str]) -> None:
    """Marks batches as processed."""
    note(spark, log_dir, {i: i for i in batch_ids})


def notes(spark: SparkSession, log_dir: str) -> dict[str, str]:
    """The latest note of each id in the log."""
    path, fs = _fs(spark, log_dir)
    return {r.batch: r.id for r in spark.read.schema("id string, batch string").parquet(log_dir).collect()} if fs.exists(path) else {}


def note(spark: SparkSession, log_dir: str, entries: Mapping[str, str]) -> None:
    """Sets the note of each id."""
    if not entries:
        return
    rows = spark.createDataFrame([(text, i) for i, text in sorted(entries.items())], "id string, batch string")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_dir)
