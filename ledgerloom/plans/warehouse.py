"""Whole warehouse runs: rebuild every table from bronze, and the daily run.

``build_warehouse`` replaces the five silver tables and then the two gold
marts, each partitioned by its day column, reading the gold inputs back from
the silver tables it has just written so the marts match what readers see.
``daily_refresh`` appends newly landed files to bronze, rebuilds when bronze
holds anything the tables do not cover, then stores the quality checks and the
three reports.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions import utc_day
from ledgerloom.operators.dedup import keep_first_of_few
from ledgerloom.operators.joins import daily_rates
from ledgerloom.plans import events as event_reports
from ledgerloom.plans import gold, params, quality, sales, silver
from ledgerloom.session import prepare, run_dir
from ledgerloom.sources import batches, bronze, tables
from ledgerloom.sources.raw import RawTables


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns and the day column it is partitioned by, if
    any. ``day`` computes an added partition column; None means ``day_column``
    is one of the table's own columns."""

    name: str
    schema: T.StructType
    day_column: str | None
    day: Callable[[], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> T.StructType:
        if self.day is None:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField(self.day_column, T.DateType(), True)])


SPECS = {
    "dim_customer": TableSpec("dim_customer", schemas.DIM_CUSTOMER, "valid_from_date", lambda: utc_day("valid_from")),
    "dim_product": TableSpec("dim_product", schemas.DIM_PRODUCT, "valid_from"),
    "fact_orders": TableSpec("fact_orders", schemas.FACT_ORDERS, "order_date", lambda: utc_day("order_ts")),
    "fact_web_events": TableSpec("fact_web_events", schemas.FACT_WEB_EVENTS, "event_date", lambda: utc_day("ts")),
    "fact_web_events_v2": TableSpec("fact_web_events_v2", schemas.FACT_WEB_EVENTS_V2, "event_date", lambda: utc_day("ts")),
    "gold_daily_metrics": TableSpec("gold_daily_metrics", schemas.GOLD_DAILY_METRICS, "date"),
    "gold_daily_late_impact": TableSpec("gold_daily_late_impact", schemas.GOLD_DAILY_LATE_IMPACT, "date"),
}
SILVER = ["dim_customer", "dim_product", "fact_orders", "fact_web_events", "fact_web_events_v2"]
GOLD = ["gold_daily_metrics", "gold_daily_late_impact"]


def table_dir(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """Replaces a warehouse table with ``df`` (in the table's column order)."""
    return _write(df, warehouse_dir, SPECS[name])


def write_in_place(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """As :func:`write_table`, for rows that already lie together by day: each
    task writes the rows it has."""
    return _write(df, warehouse_dir, SPECS[name], gather=False)


def stored(df: DataFrame, warehouse_dir: str, spec: TableSpec) -> DataFrame:
    """``df`` as read back after replacing the table ``spec`` with it."""
    _write(df, warehouse_dir, spec)
    return tables.read_table(df.sparkSession, table_dir(warehouse_dir, spec.name), spec.stored_schema, spec.columns)


def _write(df: DataFrame, warehouse_dir: str, spec: TableSpec, gather: bool = True) -> str:
    out = df.select(*spec.columns)
    if spec.day is not None:
        out = out.withColumn(spec.day_column, spec.day())
    return tables.replace_table(out, table_dir(warehouse_dir, spec.name), spec.day_column, gather)


def read_warehouse_table(spark: SparkSession, warehouse_dir: str, name: str, since_day: str | None = None) -> DataFrame:
    """The current version of a warehouse table, without added partition
    columns. ``since_day`` keeps only day partitions on or after that date, so
    a trailing-window report reads only the partitions it needs."""
    spec = SPECS[name]
    df = tables.read_table(spark, table_dir(warehouse_dir, name), spec.stored_schema)
    if since_day is not None:
        df = df.where(F.col(spec.day_column) >= F.lit(since_day).cast("date"))
    return df.select(*spec.columns)


@dataclass(frozen=True)
class Inputs:
    """The raw or bronze inputs of a warehouse build."""

    feed: DataFrame
    catalog: DataFrame
    web_events: DataFrame
    fx: DataFrame


def build_warehouse(spark: SparkSession, inputs: Inputs, warehouse_dir: str) -> DataFrame:
    """Replaces the seven tables, silver first; returns (table_name, rows)."""
    def read(name: str) -> DataFrame:
        return read_warehouse_table(spark, warehouse_dir, name)

    write_table(silver.dim_customer(inputs.feed), warehouse_dir, "dim_customer")
    write_table(silver.dim_product(inputs.catalog), warehouse_dir, "dim_product")
    write_table(silver.fact_orders(inputs.feed, inputs.fx), warehouse_dir, "fact_orders")
    # Both event facts keep the same copy of each event: deduplicate once, then
    # project the late-arrival fact down to the plain one. Events arrive and are
    # stored by day, so neither write has to gather them again.
    keep = partial(keep_first_of_few, together=utc_day("ts"))
    write_in_place(silver.fact_web_events_v2(inputs.web_events, keep), warehouse_dir, "fact_web_events_v2")
    write_in_place(read("fact_web_events_v2").select(*silver.EVENT_COLUMNS), warehouse_dir, "fact_web_events")

    write_table(gold.gold_daily_metrics(read("fact_web_events"), read("fact_orders")), warehouse_dir, "gold_daily_metrics")
    write_table(gold.gold_daily_late_impact(read("fact_web_events_v2")), warehouse_dir, "gold_daily_late_impact")
    keep_rates(inputs.fx, warehouse_dir)
    counts = [(name, read(name).count()) for name in SILVER + GOLD]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def keep_rates(fx: DataFrame, warehouse_dir: str) -> None:
    """Records the exchange rates that the stored orders are converted by."""
    tables.replace_table(daily_rates(fx), table_dir(warehouse_dir, "rates_in_use"), None)


def build_warehouse_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds a fresh warehouse from the raw tables in a new run folder under
    the session's shared folder; returns (table_name, rows)."""
    raw = RawTables(prepare(spark), raw_dir)
    inputs = Inputs(raw.feed(), raw.catalog(), raw.web_events(), raw.fx_rates())
    return build_warehouse(spark, inputs, run_dir(spark, "warehouse"))


# ------------------------------------------------------------------ daily run

REPORTS = ("top_categories_gmv", "conversion_funnel", "late_events_impact")
BRONZE = ("opdb_raw", "catalog_raw", "web_events_raw_v2", "fx_rates")


@dataclass(frozen=True)
class Landing:
    """Folders where the daily raw files arrive."""

    feed: str
    catalog: str
    web_events: str
    fx: str


def bronze_dir(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/bronze/{name}"


def load_bronze(spark: SparkSession, landing: Landing, warehouse_dir: str) -> list[str]:
    """Appends every new or changed landed file to bronze; returns their names."""
    new = bronze.load_feed(spark, landing.feed, bronze_dir(warehouse_dir, "opdb_raw"))
    new += bronze.load_catalog(spark, landing.catalog, bronze_dir(warehouse_dir, "catalog_raw"))
    new += bronze.load_events(spark, landing.web_events, bronze_dir(warehouse_dir, "web_events_raw_v2"), with_load_day=True)
    new += bronze.load_fx(spark, landing.fx, bronze_dir(warehouse_dir, "fx_rates"))
    return new


def bronze_inputs(spark: SparkSession, warehouse_dir: str) -> Inputs:
    return Inputs(
        bronze.read_feed_table(spark, bronze_dir(warehouse_dir, "opdb_raw")),
        bronze.read_catalog_table(spark, bronze_dir(warehouse_dir, "catalog_raw")),
        bronze.read_events_table(spark, bronze_dir(warehouse_dir, "web_events_raw_v2"), with_load_day=True),
        bronze.read_fx_table(spark, bronze_dir(warehouse_dir, "fx_rates")),
    )


def window_start_day(as_of: str, days: int) -> str:
    """First UTC day touched by a trailing window of ``days`` days before ``as_of``."""
    start = dt.datetime.fromtimestamp(sales.trailing_cutoff(as_of, days), dt.timezone.utc)
    return start.date().isoformat()


def _covered(spark: SparkSession, warehouse_dir: str) -> str:
    """A checksum of the files loaded into bronze, as they were when loaded."""
    logs = [sorted(batches.notes(spark, bronze.load_log(bronze_dir(warehouse_dir, n))).items()) for n in BRONZE]
    return hashlib.sha256(repr(logs).encode()).hexdigest()


def _finished(spark: SparkSession, warehouse_dir: str) -> tuple[str | None, str | None]:
    """The bronze files that the tables were built from, and the instant that
    the checks and reports look back from; None for what is not finished."""
    version = tables.current_version(spark, table_dir(warehouse_dir, "refresh_state"))
    return tuple(spark.read.parquet(version).first()) if version else (None, None)


def _finish(spark: SparkSession, warehouse_dir: str, covered: str, as_of: str | None) -> None:
    state = spark.createDataFrame([(covered, as_of)], "covered string, as_of string")
    tables.replace_table(state, table_dir(warehouse_dir, "refresh_state"), None)


def today() -> str:
    """The start of the current UTC day."""
    return f"{dt.datetime.now(dt.timezone.utc).date()} 00:00:00"


def daily_refresh(spark: SparkSession, landing: Landing, warehouse_dir: str, as_of: str | None = None) -> DataFrame:
    """The daily run; returns the five quality results.

    Steps: append new and changed landed files to bronze; rebuild silver then
    gold unless they were built from just these files; store the quality checks
    and the three reports unless they are of these tables and of ``as_of`` (by
    default the start of the current UTC day). What a run has finished is
    recorded after each step, so a run with nothing new changes no table, and
    one after a stop takes up what is missing."""
    prepare(spark)
    as_of = as_of or today()
    load_bronze(spark, landing, warehouse_dir)
    covered = _covered(spark, warehouse_dir)
    inputs = bronze_inputs(spark, warehouse_dir)
    if _finished(spark, warehouse_dir)[0] != covered:
        build_warehouse(spark, inputs, warehouse_dir)
        _finish(spark, warehouse_dir, covered, None)
    if _finished(spark, warehouse_dir)[1] != as_of:
        def read(name: str) -> DataFrame:
            return read_warehouse_table(spark, warehouse_dir, name)

        checks = quality.dq_checks(read("fact_orders"), read("fact_web_events"), read("gold_daily_metrics"), as_of, stored=True)
        tables.replace_table(checks, table_dir(warehouse_dir, "dq_checks"), None)
        reports = {
            "top_categories_gmv": sales.top_categories_gmv(inputs.feed, inputs.fx, read("dim_product"), as_of),
            "conversion_funnel": event_reports.conversion_funnel(
                read_warehouse_table(spark, warehouse_dir, "fact_web_events", window_start_day(as_of, params.FUNNEL_DAYS)),
                as_of,
            ),
            "late_events_impact": event_reports.late_events_impact(read("fact_web_events_v2")),
        }
        for name, df in reports.items():
            tables.replace_table(df, table_dir(warehouse_dir, name), None)
        _finish(spark, warehouse_dir, covered, as_of)
    return spark.read.parquet(tables.current_version(spark, table_dir(warehouse_dir, "dq_checks"))).select(
        "test", F.col("failures").cast("long").alias("failures")
    )
