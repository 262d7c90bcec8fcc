"""How customers stay: weekly cohorts that order again, and customers who get blocked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, is_exactly, utc_day
from ledgerloom.operators.aggregates import ratio
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.feed import customer_rows
from ledgerloom.plans import silver
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables


def weekly_retention(fact_orders: DataFrame) -> DataFrame:
    """Per week of first orders (``cohort_week``, a Monday) and whole weeks since:
    customers who ordered, their share of the cohort, and USD revenue.

    Orders that were cancelled or lack a status, customer or time are left out.
    They are summed per customer and week before anything is put in order.
    """
    valid = fact_orders.where((F.col("status") != F.lit("cancelled")) & F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    weekly = valid.groupBy("customer_id", F.trunc(utc_day("order_ts"), "week").alias("week")).agg(F.sum("total_amount_usd").alias("usd"))
    joined = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    week_no = F.floor(F.date_diff("week", "cohort_week") / 7).alias("week_no")
    counts = joined.groupBy("cohort_week", week_no).agg(F.count(F.lit(1)).alias("customers"), F.sum("usd").cast(MONEY).alias("gmv_usd"))
    first = F.first("customers").over(Window.partitionBy("cohort_week").orderBy("week_no"))
    return counts.select("cohort_week", "week_no", "customers", ratio(F.col("customers"), first).alias("retention"), "gmv_usd")


def customer_churn_by_status_change(feed: DataFrame) -> DataFrame:
    """Per UTC day the customers whose version of that day is blocked and whose
    version just before was active. Rows with the same time are one version."""
    rows = customer_rows(feed).select("customer_id", "op_ts", "status").dropna(subset=["customer_id", "op_ts"])
    versions = keep_first(rows, ["customer_id", "op_ts"], ["status"])
    before = F.lag("status").over(Window.partitionBy("customer_id").orderBy("op_ts"))
    blocked = versions.withColumn("before", before).where(is_exactly("status", "blocked") & is_exactly("before", "active"))
    return blocked.groupBy(utc_day("op_ts").alias("date")).agg(F.count_distinct("customer_id").alias("customers"))


def weekly_retention_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly cohorts over the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return weekly_retention(silver.fact_orders(raw.feed(), raw.fx_rates()))


def customer_churn_by_status_change_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers blocked per day over the raw feed."""
    return customer_churn_by_status_change(RawTables(prepare(spark), raw_dir).feed())
