"""Continuous ingestion of operational-feed files into the bronze feed.

The file stream source picks up each new file once and records it in the
query's checkpoint; the Parquet file sink commits each micro-batch through
its own metadata log. Together they append every file exactly once across
stops and restarts. A malformed line fails its micro-batch before the sink
commits, so no part of that file is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.session import prepare
from ledgerloom.sources.files import source_file


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """New ``*.jsonl`` feed files of ``landing`` as a stream of typed lines."""
    return (
        spark.readStream.schema(schemas.FEED_LINE)
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.jsonl")
        .json(landing)
        .select(*schemas.FEED_LINE.fieldNames(), source_file().alias("src_file"))
    )


def ingest_feed(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Appends every landed file not yet ingested, then returns."""
    prepare(spark)
    query = (
        feed_stream(spark, landing, files_per_batch)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze feed written by the stream (committed files only)."""
    return spark.read.schema(schemas.BRONZE_FEED).parquet(table_dir)
