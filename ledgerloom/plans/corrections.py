"""Restating revenue after exchange rates were corrected.

The warehouse keeps the rates that its orders were converted by. Comparing them
with the rates now loaded tells which days to restate, however the correction
arrived. The kept rates change last, so a run that stopped is simply done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.operators.joins import daily_rates
from ledgerloom.plans import gold, silver, warehouse
from ledgerloom.session import prepare
from ledgerloom.sources import bronze, staging, tables

RESTATED = ("fact_orders", "gold_daily_metrics")
RATES = "rate_date date, eur_usd double"
CHANGES = "date date, gmv_usd_before decimal(38,9), gmv_usd_after decimal(38,9)"


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """``date`` of the days whose rates differ; a day listed twice has two rates."""
    listed = lambda rates, name: rates.groupBy(F.col("rate_date").alias("date")).agg(F.sort_array(F.collect_list("eur_usd")).alias(name))
    both = listed(old, "old").join(listed(new, "new"), "date", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new")) & F.col("date").isNotNull()).select("date")


def finish_restatement(spark: SparkSession, warehouse_dir: str) -> None:
    """Completes a replacement of days in the orders fact or the daily metrics that stopped."""
    for name in RESTATED:
        version = tables.current_version(spark, warehouse.table_dir(warehouse_dir, name))
        staging.finish(spark, version, [warehouse.SPECS[name].day_column])


def on_days(ts: str, days: set) -> Column:
    """Whether an instant lies on one of ``days``; ``None`` stands for no instant."""
    return F.coalesce(utc_day(ts).isin([d for d in days if d is not None]), F.lit(None in days))


def _replace_days(spark: SparkSession, warehouse_dir: str, name: str, rows: DataFrame, days: set) -> None:
    spec = warehouse.SPECS[name]
    rows = rows if spec.day is None else rows.withColumn(spec.day_column, spec.day())
    version = tables.current_version(spark, warehouse.table_dir(warehouse_dir, name))
    tables.replace_days(spark, version, spec.stored_schema, spec.day_column, rows, days)


def restate_days(spark: SparkSession, warehouse_dir: str, orders: DataFrame, days: set) -> None:
    """Makes ``orders`` the orders fact of ``days`` and computes their daily metrics anew."""
    _replace_days(spark, warehouse_dir, "fact_orders", orders, days)
    read = lambda name, ts: warehouse.read_warehouse_table(spark, warehouse_dir, name).where(on_days(ts, days))
    _replace_days(spark, warehouse_dir, "gold_daily_metrics", gold.gold_daily_metrics(read("fact_web_events", "ts"), read("fact_orders", "order_ts")), days)


def refresh_fx_rates(spark: SparkSession, landing: str, feed: DataFrame, warehouse_dir: str) -> DataFrame:
    """Loads new and rewritten rate files and restates what they change; returns
    the USD revenue of each affected order day before and after.

    A rewritten file's rates replace its earlier ones. Only the affected days of
    the orders fact and the daily metrics are rewritten. Days without orders are
    not reported. Without changed rates nothing is written.
    """
    prepare(spark)
    bronze.load_fx(spark, landing, warehouse.bronze_dir(warehouse_dir, "fx_rates"))
    new = bronze.read_fx_table(spark, warehouse.bronze_dir(warehouse_dir, "fx_rates"))
    in_use = tables.current_version(spark, warehouse.table_dir(warehouse_dir, "rates_in_use"))
    if in_use is None:
        raise FileNotFoundError(f"no warehouse was built in {warehouse_dir}")
    old = spark.read.schema(RATES).parquet(in_use)
    days = {r.date for r in changed_days(old, daily_rates(new)).collect()}  # calendar days
    if not days:
        return spark.createDataFrame([], CHANGES)
    finish_restatement(spark, warehouse_dir)
    restated = {name: silver.fact_orders(feed, rates).where(on_days("order_ts", days)) for name, rates in (("before", old.toDF("date", "eur_usd")), ("after", new))}
    revenue = [df.groupBy(utc_day("order_ts").alias("date")).agg(F.sum("total_amount_usd").alias(f"gmv_usd_{name}")) for name, df in restated.items()]
    report = revenue[0].join(revenue[1], "date", "full").select("date", "gmv_usd_before", "gmv_usd_after").collect()  # a row per changed day

    restate_days(spark, warehouse_dir, restated["after"], days)
    warehouse.keep_rates(new, warehouse_dir)
    return spark.createDataFrame(report, CHANGES)
