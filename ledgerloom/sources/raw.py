"""Access to the four raw warehouse inputs stored as Parquet tables.

A raw folder holds ``opdb_feed``, ``web_events``, ``catalog_snapshots`` and
``fx_rates`` (as ``<name>.parquet``, a file or a folder of part files). Text
timestamps stay text here; the models parse them, so the same models accept
the bronze tables written by the loaders, whose timestamps are already typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas


class RawTables:
    """Lazily reads the raw tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def feed(self) -> DataFrame:
        return self.table(schemas.FEED)

    def web_events(self) -> DataFrame:
        return self.table(schemas.WEB_EVENTS)

    def catalog(self) -> DataFrame:
        return self.table(schemas.CATALOG)

    def fx_rates(self) -> DataFrame:
        return self.table(schemas.FX_RATES)
