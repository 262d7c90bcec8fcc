"""Builds single tables from the raw tables.

Each run replaces the whole table, partitioned by its day column where it has
one, in a new folder under the session's shared folder, and returns the table as
read back. The warehouse build writes the same tables together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import gold, silver
from ledgerloom.plans.warehouse import SPECS, TableSpec, stored
from ledgerloom.session import prepare, run_dir
from ledgerloom.sources.raw import RawTables


def _replaced(df: DataFrame, spec: TableSpec) -> DataFrame:
    return stored(df, run_dir(df.sparkSession, spec.name), spec)


def _staged(df: DataFrame, name: str) -> DataFrame:
    return _replaced(df, TableSpec(name, df.schema, None))


def stage_feed_customers_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer staging table of the raw feed."""
    return _staged(silver.stage_customers(RawTables(prepare(spark), raw_dir).feed()), "stage_feed_customers")


def stage_feed_orders_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order staging table of the raw feed."""
    return _staged(silver.stage_orders(RawTables(prepare(spark), raw_dir).feed()), "stage_feed_orders")


def stage_feed_items_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-item staging table of the raw feed."""
    return _staged(silver.stage_items(RawTables(prepare(spark), raw_dir).feed()), "stage_feed_items")


def dim_customer_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension from the raw feed."""
    return _replaced(silver.dim_customer(RawTables(prepare(spark), raw_dir).feed()), SPECS["dim_customer"])


def dim_product_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension from the raw catalog snapshots."""
    return _replaced(silver.dim_product(RawTables(prepare(spark), raw_dir).catalog()), SPECS["dim_product"])


def fact_orders_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders fact from the raw feed and rates."""
    raw = RawTables(prepare(spark), raw_dir)
    return _replaced(silver.fact_orders(raw.feed(), raw.fx_rates()), SPECS["fact_orders"])


def fact_web_events_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web-events fact from the raw click-stream."""
    return _replaced(silver.fact_web_events(RawTables(prepare(spark), raw_dir).web_events()), SPECS["fact_web_events"])


def fact_web_events_v2_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late-arrival events fact from the raw click-stream."""
    return _replaced(silver.fact_web_events_v2(RawTables(prepare(spark), raw_dir).web_events()), SPECS["fact_web_events_v2"])


def gold_daily_metrics_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily metrics mart from the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    mart = gold.gold_daily_metrics(silver.fact_web_events(raw.web_events()), silver.fact_orders(raw.feed(), raw.fx_rates()))
    return _replaced(mart, SPECS["gold_daily_metrics"])


def gold_daily_late_impact_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily late-impact mart from the raw click-stream."""
    mart = gold.gold_daily_late_impact(silver.fact_web_events_v2(RawTables(prepare(spark), raw_dir).web_events()))
    return _replaced(mart, SPECS["gold_daily_late_impact"])
