"""Visits: the click-stream of each customer, cut where it pauses.

An automated client can hold a tenth of all events, so events are never sorted
by customer. Events of one customer within one slot as long as the allowed gap
always belong to one visit; they are summed first, by an ordinary aggregation
with partial sums in each task. What is left per customer, at most one row a
slot, is then put in order and cut at the pauses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import is_exactly, utc_day
from ledgerloom.plans import silver, warehouse
from ledgerloom.session import prepare, run_dir
from ledgerloom.sources.raw import RawTables

GAP_MINUTES = 30
COUNTS = {"page_views": "page_view", "add_to_cart": "add_to_cart", "checkout_start": "checkout_start", "purchases": "purchase"}
SESSIONS = warehouse.TableSpec("sessions", schemas.SESSIONS, "session_date", lambda: utc_day("session_start"))


def build_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit of a customer: first and last event time, all events
    and those of each funnel stage.

    Neighbouring events at most ``gap_minutes`` apart share a visit, over
    midnight too. Events without a customer or a time belong to no visit.
    """
    gap = gap_minutes * 60_000_000
    slots = (
        events.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("customer_id", F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"))
        .agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
            *[F.count_if(is_exactly("event", event)).alias(name) for name, event in COUNTS.items()],
        )
    )
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("starts", F.coalesce((pause > gap).cast("int"), F.lit(0))).withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy("customer_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(name).alias(name) for name in ("events", *COUNTS)]
    ).select(*schemas.SESSIONS.fieldNames())


def build_sessions_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replaces the visits table, partitioned by the day a visit starts, with
    the visits of the raw click-stream; returns it as read back."""
    events = silver.fact_web_events(RawTables(prepare(spark), raw_dir).web_events())
    return warehouse.stored(build_sessions(events), run_dir(spark, "sessions"), SESSIONS)
