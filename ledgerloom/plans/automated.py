"""Automated clients among the visitors, and the daily funnel without them.

Crawlers and price watchers look at pages but hardly buy, which pushes conversion
rates down. Two traits together give them away: they come at every hour of the
day, and page views are a larger share of what they do than chance explains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.operators.aggregates import FUNNEL_STAGES, funnel_rates, stage_counts
from ledgerloom.plans import silver
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

#: Hours of the day, of 24, in which an automated client was seen at least.
HOURS_SEEN = 23
#: Standard deviations by which its page views exceed the usual share.
EXCESS = 6.0


def client_days(events: DataFrame) -> DataFrame:
    """Events per client and UTC day: the funnel's stages, all events, and the
    hours seen as bits. The busiest client is reduced to a row a day."""
    hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600).cast("int")
    return events.groupBy("customer_id", utc_day("ts").alias("date")).agg(
        *stage_counts(absent_as_null=False), F.count(F.lit(1)).alias("events"), F.bit_or(F.pow(F.lit(2), hour).cast("int")).alias("hours")
    )


def automated_clients(days: DataFrame, hours_seen: int = HOURS_SEEN, excess: float = EXCESS) -> DataFrame:
    """``customer_id`` of the automated clients in :func:`client_days`.

    The usual share of page views is the mean over clients, so that a client
    with very many events does not set its own standard. Visitors without an id
    are never one client.
    """
    clients = days.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("page_views").alias("page_views"), F.sum("events").alias("events"), F.bit_count(F.bit_or("hours")).alias("hours")
    )
    usual = clients.agg(F.avg(F.col("page_views") / F.col("events"))).scalar()
    above = F.col("page_views") - F.col("events") * usual
    chance = F.sqrt(F.col("events") * usual * (1 - usual))
    return clients.where((F.col("hours") >= hours_seen) & (above > excess * chance)).select("customer_id")


def flag_automated_clients(events: DataFrame) -> DataFrame:
    """Per UTC event day the funnel of all other visitors with its rates, the
    automated clients seen, their page views, and the conversion rate with them.

    ``events`` holds each event once. Events without a time belong to no day.
    """
    days = client_days(events)
    marked = days.where("date IS NOT NULL").join(automated_clients(days).withColumn("automated", F.lit(True)), "customer_id", "left")
    automated = F.col("automated").isNotNull()
    daily = marked.groupBy("date").agg(
        *[F.coalesce(F.sum(F.when(~automated, F.col(stage))), F.lit(0)).alias(stage) for stage, _ in FUNNEL_STAGES],
        F.count_if(automated).alias("automated_clients"),
        F.coalesce(F.sum(F.when(automated, F.col("page_views"))), F.lit(0)).alias("automated_page_views"),
        F.try_divide(F.sum("purchase").cast("double"), F.sum("page_views").cast("double")).alias("conversion_rate_with_automated"),
    )
    stages = [stage for stage, _ in FUNNEL_STAGES]
    return funnel_rates(daily).select("date", *stages, "add_to_cart_rate", "conversion_rate", "automated_clients", "automated_page_views", "conversion_rate_with_automated")


def flag_automated_clients_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The funnel without automated clients over the raw click-stream."""
    return flag_automated_clients(silver.fact_web_events(RawTables(prepare(spark), raw_dir).web_events()))
