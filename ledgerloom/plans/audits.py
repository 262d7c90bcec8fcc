"""Audits of the raw inputs: repeated and orphaned feed rows, missing or
doubled exchange rates, and days without a catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import epoch_instant, utc_day
from ledgerloom.operators.feed import entity_rows
from ledgerloom.operators.joins import broadcast_if_small, daily_rates
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables


def duplicate_order_ids(feed: DataFrame) -> DataFrame:
    """Order ids on two or more order rows, with the number of rows, of
    distinct rows (every column but ``src_file``, NULLs equal), of distinct
    customers and of files. Repeated ids are found first with a partially
    aggregated count, and only their rows feed the distinct counts."""
    orders = entity_rows(feed, schemas.ORDERS).where(F.col("order_id").isNotNull())
    repeated = orders.groupBy("order_id").count().where(F.col("count") >= 2).select("order_id")
    rows = orders.join(repeated, "order_id", "left_semi")
    content = [c for c in feed.columns if c != "src_file"]
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct(F.struct(*content)).alias("distinct_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_distinct("src_file").alias("files"),
    )


def orphan_order_items(feed: DataFrame) -> DataFrame:
    """Item rows whose order id matches no order row (a NULL id matches nothing)."""
    items = entity_rows(feed, schemas.ORDER_ITEMS).select("order_id", "sku", "quantity", "unit_price", "src_file")
    orders = entity_rows(feed, schemas.ORDERS).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return items.join(orders, "order_id", "left_anti")


def eur_orders_without_rate(feed: DataFrame, fx: DataFrame) -> DataFrame:
    """EUR order rows (exact case) whose UTC order day has no rate, including
    orders without a timestamp; repeated rows stay."""
    orders = entity_rows(feed, schemas.ORDERS).where(F.col("currency") == F.lit("EUR")).select(
        "order_id", epoch_instant("order_timestamp").alias("order_ts"), "total_amount", "src_file"
    )
    days = daily_rates(fx).select(F.col("rate_date").alias("_day")).distinct()
    return orders.join(broadcast_if_small(days), utc_day("order_ts") == F.col("_day"), "left_anti")


def fx_rate_anomalies(fx: DataFrame, feed: DataFrame) -> DataFrame:
    """Calendar days from the first to the last order day whose rate count is
    not exactly one, with the number of rate rows and of distinct rates.
    The calendar is generated from a one-row min/max aggregate."""
    orders = entity_rows(feed, schemas.ORDERS).where(F.col("order_timestamp").isNotNull())
    span = orders.agg(F.min("order_timestamp").alias("lo"), F.max("order_timestamp").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(utc_day(epoch_instant("lo")), utc_day(epoch_instant("hi")))).alias("date")
    )
    per_day = daily_rates(fx).groupBy(F.col("rate_date").alias("date")).agg(
        F.count(F.lit(1)).alias("rate_rows"), F.count_distinct("eur_usd").alias("distinct_rates")
    )
    joined = calendar.join(per_day, "date", "left").select(
        "date",
        F.coalesce(F.col("rate_rows"), F.lit(0).cast("long")).alias("rate_rows"),
        F.coalesce(F.col("distinct_rates"), F.lit(0).cast("long")).alias("distinct_rates"),
    )
    return joined.where(F.col("rate_rows") != 1)


def catalog_snapshot_gaps(catalog: DataFrame) -> DataFrame:
    """Days strictly between the first and last snapshot day without any
    snapshot row, each with the first day of its run of missing days.

    The snapshot rows are first reduced to their distinct days (one row per
    calendar day), so the ordered step runs over a calendar, not over rows."""
    days = catalog.select(F.col("snapshot_date").cast("date").alias("day")).where(F.col("day").isNotNull()).distinct()
    following = F.lead("day").over(Window.partitionBy(F.lit(0)).orderBy("day"))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    return gaps.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("date"),
        F.date_add("day", 1).alias("gap_start"),
    )


# ------------------------------------------------------- runs over raw tables


def duplicate_order_ids_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated order ids of the raw feed."""
    return duplicate_order_ids(RawTables(prepare(spark), raw_dir).feed())


def orphan_order_items_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan item rows of the raw feed."""
    return orphan_order_items(RawTables(prepare(spark), raw_dir).feed())


def eur_orders_without_rate_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """EUR orders without a rate in the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return eur_orders_without_rate(raw.feed(), raw.fx_rates())


def fx_rate_anomalies_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing or doubled rate days in the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return fx_rate_anomalies(raw.fx_rates(), raw.feed())


def catalog_snapshot_gaps_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing snapshot days of the raw catalog."""
    return catalog_snapshot_gaps(RawTables(prepare(spark), raw_dir).catalog())
