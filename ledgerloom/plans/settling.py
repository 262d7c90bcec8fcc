"""How daily conversion figures settle after the evening they were published.

Late copies can add events to a day or take them away. Instead of building the
facts once per day, each event's history of arrivals is read once: which copy was
the kept one from which arrival day on, until a better copy came. A copy counts
as published if it was the kept one on the evening of its own day, and as settled
if no later arrival replaced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import is_exactly, utc_day
from ledgerloom.operators.aggregates import ratio
from ledgerloom.operators.dedup import keep_first
from ledgerloom.plans import silver
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

VIEWS = ("published", "settled")


def published_vs_settled_funnel(web_events: DataFrame) -> DataFrame:
    """Per UTC event day: page views, purchases and conversion rate as known on
    that evening and as known now.

    One copy of each event counts in each view, the earliest of those that had
    arrived (a NULL time is earliest and belongs to no day). NULL event ids are
    one event. Days without a kept event in either view have no row.
    """
    copies = silver.typed_events(web_events).select("event_id", "load_day", "ts", "event")
    # one copy per arrival day is enough, so even the NULL id has few rows left to sort
    arrivals = keep_first(copies, ["event_id", "load_day"], ["ts", "event"])
    by_arrival = Window.partitionBy("event_id").orderBy("load_day")
    best = F.min(F.struct("ts", "load_day", "event")).over(by_arrival.rowsBetween(Window.unboundedPreceding, 0))
    kept = arrivals.select("load_day", F.lead("load_day").over(by_arrival).alias("until"), best.alias("kept"))
    kept = kept.select("load_day", "until", utc_day("kept.ts").alias("date"), F.col("kept.event").alias("event")).where(F.col("date").isNotNull())
    settled = F.col("until").isNull()
    published = (F.col("load_day") <= F.col("date")) & (settled | (F.col("until") > F.col("date")))
    seen = kept.select("date", "event", published.alias("published"), settled.alias("settled")).where("published OR settled")
    counts = seen.groupBy("date").agg(*[
        F.count_if(F.col(view) & is_exactly("event", event)).alias(f"{name}_{view}")
        for name, event in (("page_views", "page_view"), ("purchases", "purchase")) for view in VIEWS
    ])
    return counts.select("*", *[ratio(f"purchases_{view}", f"page_views_{view}").alias(f"conversion_rate_{view}") for view in VIEWS])


def published_vs_settled_funnel_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published and settled conversion over the raw click-stream."""
    return published_vs_settled_funnel(RawTables(prepare(spark), raw_dir).web_events())
