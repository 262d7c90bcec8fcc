"""Intermediate tables, written once to the cluster's shared folder.

A staged table cuts the lineage: a lost executor costs a re-read, not the
work before it, and several readers share one computation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import run_dir

# Folders of the staged tables that this process wrote and has not removed.
_written: list[str] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    folder = run_dir(spark, name)
    _written.append(folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def passing(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Removes the tables that were staged within the block when it ends, but for
    those put into the list that it gives. Only results that need none of the
    removed tables may be used afterwards."""
    before, kept = len(_written), []
    yield kept
    needed = [file for df in kept for file in df.inputFiles()]
    for folder in _written[before:]:
        if not any(folder.split(":", 1)[-1] in file for file in needed):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(folder)
