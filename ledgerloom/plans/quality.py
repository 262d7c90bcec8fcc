"""The warehouse quality checks. Each returns counts; none raises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.operators.dedup import split_repeated
from ledgerloom.operators.quality import check_not_null, check_unique, count_stale, interval_checks
from ledgerloom.plans import gold, params, silver
from ledgerloom.plans.sales import epoch_seconds
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables


# Bucket widths of the interval checks: a day of microseconds, a month of days.
DAY_MICROS = 86_400_000_000
MONTH_DAYS = 31


def run_day(as_of: str) -> F.Column:
    """The UTC date of the run instant."""
    return utc_day(F.timestamp_seconds(F.lit(epoch_seconds(as_of))))


def dq_orders_pk_unique(fact_orders: DataFrame) -> DataFrame:
    """Order ids (NULL being one) on more than one fact row."""
    return check_unique(fact_orders, ["order_id"], "fact_orders_pk_unique")


def dq_events_pk_unique(fact_web_events: DataFrame) -> DataFrame:
    """Event ids on more than one fact row; 0 for a correct build."""
    return check_unique(fact_web_events, ["event_id"], "fact_web_events_pk_unique")


def dq_orders_not_null(fact_orders: DataFrame) -> DataFrame:
    """Fact rows missing the order id or order time."""
    return check_not_null(fact_orders, ["order_id", "order_ts"], "orders_not_null")


def dq_events_not_null(fact_web_events: DataFrame) -> DataFrame:
    """Fact rows missing the event id or event time."""
    return check_not_null(fact_web_events, ["event_id", "ts"], "events_not_null")


def dq_gold_freshness(gold_daily_metrics: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.FRESHNESS_DAYS) -> DataFrame:
    """Informational: daily-metric rows dated before the run day minus ``days``.
    A table with history is therefore non-zero and an empty one gives 0."""
    return count_stale(gold_daily_metrics, "date", run_day(as_of), days, "gold_freshness")


def key_checks(
    df: DataFrame, key: str, required: list[str], unique_label: str, not_null_label: str, few_repeats: bool = False
) -> DataFrame:
    """Both key checks of a fact from one aggregation by key: (test, failures)
    rows for repeated keys and for rows missing a required column. With
    ``few_repeats`` only rows whose key may repeat move for it, but ``df`` is
    read three times."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    single, others = split_repeated(df, [key]) if few_repeats else (None, df)
    per_key = others.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("missing")).select("n", "missing")
    if single is not None:
        per_key = per_key.union(single.select(F.lit(1).cast("long"), missing.cast("long")))
    totals = per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated"), F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing")
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(unique_label).alias("test"), F.col("repeated").alias("failures")),
                F.struct(F.lit(not_null_label).alias("test"), F.col("missing").alias("failures")),
            )
        ).alias("r")
    ).select("r.test", "r.failures")


def dq_checks(
    fact_orders: DataFrame, fact_web_events: DataFrame, gold_daily_metrics: DataFrame, as_of: str = params.DEFAULT_AS_OF, stored: bool = False
) -> DataFrame:
    """The five checks as (test, failures) rows: each fact is aggregated once
    by its key for both of its checks. Events that are ``stored``, and so cheap
    to read again, mostly stay where they are read."""
    return (
        key_checks(fact_orders, "order_id", ["order_id", "order_ts"], "fact_orders_pk_unique", "orders_not_null")
        .unionByName(key_checks(fact_web_events, "event_id", ["event_id", "ts"], "fact_web_events_pk_unique", "events_not_null", stored))
        .unionByName(dq_gold_freshness(gold_daily_metrics, as_of).withColumnRenamed("stale_days", "failures"))
    )


def dq_dim_intervals(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Interval health of both history dimensions: keys without exactly one
    current row, overlapping versions and inverted intervals."""
    customer = interval_checks(dim_customer, "customer_id", "valid_from", "valid_to", F.unix_micros, DAY_MICROS)
    product = interval_checks(dim_product, "sku", "valid_from", "valid_to", F.unix_date, MONTH_DAYS)
    return customer.select(F.lit("dim_customer").alias("dimension"), "check", "failures").unionByName(
        product.select(F.lit("dim_product").alias("dimension"), "check", "failures")
    )


# ------------------------------------------------------- runs over raw tables


def _facts(spark: SparkSession, raw_dir: str):
    raw = RawTables(prepare(spark), raw_dir)
    orders = silver.fact_orders(raw.feed(), raw.fx_rates())
    events = silver.fact_web_events(raw.web_events())
    return orders, events


def dq_orders_pk_unique_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-id uniqueness of the orders fact built from the raw tables."""
    return dq_orders_pk_unique(_facts(spark, raw_dir)[0])


def dq_events_pk_unique_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event-id uniqueness of the events fact built from the raw tables."""
    return dq_events_pk_unique(_facts(spark, raw_dir)[1])


def dq_orders_not_null_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing order keys in the orders fact built from the raw tables."""
    return dq_orders_not_null(_facts(spark, raw_dir)[0])


def dq_events_not_null_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing event keys in the events fact built from the raw tables."""
    return dq_events_not_null(_facts(spark, raw_dir)[1])


def dq_gold_freshness_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freshness of the daily-metrics mart built from the raw tables."""
    orders, events = _facts(spark, raw_dir)
    return dq_gold_freshness(gold.gold_daily_metrics(events, orders))


def dq_checks_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All five checks over facts and mart built from the raw tables."""
    orders, events = _facts(spark, raw_dir)
    return dq_checks(orders, events, gold.gold_daily_metrics(events, orders))


def dq_dim_intervals_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Interval checks of both dimensions built from the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return dq_dim_intervals(silver.dim_customer(raw.feed()), silver.dim_product(raw.catalog()))
