"""Rebuilding a range of days of the facts after late files or corrections.

Only the window's day partitions are rewritten. The rebuilt rows are those a
full build over all input would hold for those days: item counts pool items
from every file, and events are deduplicated over all input before their
days are chosen, because a late copy can move an event into (or out of) the
window. Days of the window left without rows are emptied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.plans import gold, silver
from ledgerloom.plans.warehouse import SPECS, read_warehouse_table, table_dir
from ledgerloom.sources import staging, tables


def rebuild_days(spark: SparkSession, warehouse_dir: str, name: str, rows: DataFrame, start: str, end: str) -> None:
    """Overwrites the days ``start``..``end`` of a table with ``rows``."""
    spec = SPECS[name]
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = rows.select(*spec.columns)
    if spec.day is not None:
        out = out.withColumn(spec.day_column, spec.day())
    window_rows = out.where(F.col(spec.day_column).between(F.lit(lo), F.lit(hi)))
    version = tables.current_version(spark, table_dir(warehouse_dir, name))
    if version is None:
        raise FileNotFoundError(f"table {name} has not been built yet")
    staging.finish(spark, version, [spec.day_column])
    tables.overwrite_days(spark, version, spec.stored_schema, spec.day_column, window_rows, lo, hi)


def rebuild_window_fact_orders(
    spark: SparkSession, feed: DataFrame, fx: DataFrame, warehouse_dir: str, start: str, end: str
) -> DataFrame:
    """Rebuilds the order days ``start``..``end`` of the orders fact from all input."""
    rebuild_days(spark, warehouse_dir, "fact_orders", silver.fact_orders(feed, fx), start, end)
    return read_warehouse_table(spark, warehouse_dir, "fact_orders")


def rebuild_window_web_events(spark: SparkSession, raw_events: DataFrame, warehouse_dir: str, start: str, end: str) -> DataFrame:
    """Rebuilds the event days ``start``..``end`` of the late-arrival fact and
    of its daily mart, the mart from the rebuilt fact."""
    rebuild_days(spark, warehouse_dir, "fact_web_events_v2", silver.fact_web_events_v2(raw_events), start, end)
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    fact = read_warehouse_table(spark, warehouse_dir, "fact_web_events_v2")
    window = fact.where(utc_day("ts").between(F.lit(lo), F.lit(hi)))
    rebuild_days(spark, warehouse_dir, "gold_daily_late_impact", gold.gold_daily_late_impact(window), start, end)
    return read_warehouse_table(spark, warehouse_dir, "fact_web_events_v2")
