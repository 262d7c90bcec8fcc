"""Daily builds kept side by side for comparison and rollback, and no more of
them than wanted.

A log names the versions that each finished build wrote, and the day it ran for.
Only those count; what a stopped build left is removed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import warehouse
from ledgerloom.sources import batches, tables

KEEP = 2


def _builds(warehouse_dir: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/_builds"


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def expire_table_versions(spark: SparkSession, warehouse_dir: str, keep: int = KEEP) -> list[str]:
    """Removes all but the ``keep`` newest finished builds of every table;
    returns the versions that were due but are left because another process
    wrote them (see :func:`ledgerloom.sources.tables.expire_versions`)."""
    finished, left = batches.notes(spark, _builds(warehouse_dir)), []
    for table in warehouse.SPECS:
        folder = warehouse.table_dir(warehouse_dir, table)
        names = [_name(v) for v in tables.versions(spark, folder) if _name(v) in finished]
        left += tables.expire_versions(spark, folder, names[:keep])
    return left


def build_and_keep(spark: SparkSession, inputs: warehouse.Inputs, warehouse_dir: str, run_day: str, keep: int = KEEP) -> list[str]:
    """Builds all tables for ``run_day`` as new versions, then expires old ones."""
    warehouse.build_warehouse(spark, inputs, warehouse_dir)
    new = [tables.current_version(spark, warehouse.table_dir(warehouse_dir, table)) for table in warehouse.SPECS]
    batches.note(spark, _builds(warehouse_dir), {_name(version): run_day for version in new})
    return expire_table_versions(spark, warehouse_dir, keep)


def stored_builds(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per table and stored build: its run day and the rows read back."""
    finished, found = batches.notes(spark, _builds(warehouse_dir)), []
    for table, spec in warehouse.SPECS.items():
        for version in tables.versions(spark, warehouse.table_dir(warehouse_dir, table)):
            if _name(version) in finished:
                found.append((table, finished[_name(version)], spark.read.schema(spec.stored_schema).parquet(version).count()))
    return spark.createDataFrame(found, "table_name string, run_day string, rows bigint").selectExpr("table_name", "CAST(run_day AS DATE) AS run_day", "rows")
