"""Click-stream reports: funnels, lateness summaries and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import is_exactly, utc_day
from ledgerloom.operators.aggregates import FUNNEL_STAGES, funnel_rates, ratio, stage_counts, top_k
from ledgerloom.operators.lateness import LATE_THRESHOLD_HOURS, is_late
from ledgerloom.plans import params, silver
from ledgerloom.plans.sales import epoch_seconds, unknown_if_null, with_category
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

FUNNEL_COLUMNS = [name for name, _ in FUNNEL_STAGES] + ["add_to_cart_rate", "conversion_rate"]

# Sketch sizes: HLL with 2^16 registers keeps the distinct-count error near
# 0.4% and counts small sets exactly; quantiles are kept to 1/10000 of rank.
HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def trailing(events: DataFrame, as_of: str, days: int) -> DataFrame:
    """Events with ``ts`` at or after ``as_of - days``; no upper bound, so
    future-dated events count."""
    cutoff = epoch_seconds(as_of) - days * 86400
    return events.where(F.col("ts") >= F.timestamp_seconds(F.lit(cutoff)))


def conversion_funnel(events: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.FUNNEL_DAYS) -> DataFrame:
    """One row of event counts per funnel stage over the trailing window and
    the two rates over page views. A stage with no events is NULL; events are
    counted, not customers, so rates can exceed 1."""
    return funnel_rates(trailing(events, as_of, days).agg(*stage_counts())).select(*FUNNEL_COLUMNS)


def funnel_by_device(events: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.FUNNEL_DAYS) -> DataFrame:
    """The trailing funnel per device as written (NULL is its own device)."""
    return funnel_rates(trailing(events, as_of, days).groupBy("device").agg(*stage_counts())).select(
        "device", *FUNNEL_COLUMNS
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Funnel counts per UTC event day, 0 when none, the remaining events of
    the day, and the rates (NULL without page views)."""
    daily = events.groupBy(utc_day("ts").alias("date")).agg(*stage_counts(absent_as_null=False), F.count(F.lit(1)).alias("_all"))
    staged = sum((F.col(name) for name, _ in FUNNEL_STAGES), F.lit(0))
    return funnel_rates(daily.withColumn("other_events", F.col("_all") - staged)).select(
        "date", *[n for n, _ in FUNNEL_STAGES], "other_events", "add_to_cart_rate", "conversion_rate"
    )


def late_events_impact(fact_web_events_v2: DataFrame, threshold_h: int = LATE_THRESHOLD_HOURS) -> DataFrame:
    """One row: the pooled share of late events, and the unweighted mean over
    event days (NULL day included) of each day's late share of purchases,
    leaving out days without purchases. One pass: a daily aggregate, then a
    global one."""
    late = is_late("delay_h", threshold_h)
    purchase = is_exactly("event", "purchase")
    daily = fact_web_events_v2.groupBy(utc_day("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late"),
        F.count_if(purchase).alias("purchases"),
        F.count_if(purchase & late).alias("late_purchases"),
    )
    return daily.agg(
        ratio(F.sum("late"), F.sum("events")).alias("share_late_events"),
        exact_mean_ratio("late_purchases", "purchases").alias("avg_daily_late_purchase_share"),
    )


def exact_mean_ratio(num: str, den: str) -> F.Column:
    """Mean of num/den over rows with den > 0, as a double, NULL without any.

    Each ratio is an exact decimal with 18 places (rounded half up) and their
    sum is exact, so the mean does not depend on the order in which tasks
    add up their rows; the decimal is then converted to the nearest double
    through its decimal text."""
    exact = F.when(F.col(den) > 0, F.col(num).cast("decimal(20,0)") / F.col(den).cast("decimal(20,0)"))
    mean = F.sum(exact) / F.count(exact)
    return mean.cast("decimal(38,18)").cast("string").cast("double")


def delay_histogram(fact_web_events_v2: DataFrame, threshold_h: int = LATE_THRESHOLD_HOURS) -> DataFrame:
    """Kept events and purchases per whole hour of delay, with the late flag."""
    return fact_web_events_v2.groupBy("delay_h").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_exactly("event", "purchase")).alias("purchases")
    ).withColumn("late", F.coalesce(is_late("delay_h", threshold_h), F.lit(False)))


def late_share_by_arrival_day(fact_web_events_v2: DataFrame, threshold_h: int = LATE_THRESHOLD_HOURS) -> DataFrame:
    """Per arrival day of the kept copy: events, late events, late share and
    the largest delay."""
    return (
        fact_web_events_v2.groupBy(utc_day("load_ts").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_late("delay_h", threshold_h)).alias("late_events"),
            F.max("delay_h").alias("max_delay_h"),
        )
        .withColumn("share_late", ratio("late_events", "events"))
        .select("load_day", "events", "late_events", "share_late", "max_delay_h")
    )


def events_moved_by_late_copy(raw_events: DataFrame) -> DataFrame:
    """Event ids whose copies fall on different UTC days, so keeping the
    earliest copy moves the event: earliest and latest time, the whole days
    between their dates and the number of copies."""
    typed = silver.typed_events(raw_events).where(F.col("event_id").isNotNull())
    spans = typed.groupBy("event_id").agg(
        F.min("ts").alias("kept_ts"), F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("copies")
    )
    shift = F.datediff(utc_day("latest_ts"), utc_day("kept_ts")).cast("long")
    return spans.where(utc_day("kept_ts") != utc_day("latest_ts")).select(
        "event_id", "kept_ts", "latest_ts", shift.alias("day_shift"), "copies"
    )


def approx_daily_active_customers(fact_web_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC event day: exact event count and an HLL estimate of distinct
    customers. Sketches merge across tasks, so no day's ids are gathered in
    one place; small days are counted exactly by the sketch's list mode."""
    return fact_web_events.groupBy(utc_day("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("active_customers"),
    )


def approx_delay_percentiles(fact_web_events_v2: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC event day: delays counted, and approximate 50th, 90th and 99th
    percentiles of the delay from a mergeable quantile summary."""
    q = F.percentile_approx("delay_h", [0.5, 0.9, 0.99], accuracy)
    daily = fact_web_events_v2.where(F.col("delay_h").isNotNull()).groupBy(utc_day("ts").alias("date"))
    return daily.agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "date", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_viewed_skus(
    fact_web_events: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.FUNNEL_DAYS, k: int = params.TOP_VIEWED_K
) -> DataFrame:
    """The k most viewed SKUs of the trailing window with their view counts.

    Views are counted per SKU with map-side partial aggregation, so the
    shuffle carries one row per SKU and task; with a bounded catalog this is
    as cheap as a heavy-hitters sketch and its counts are exact."""
    views = trailing(fact_web_events, as_of, days).where(is_exactly("event", "page_view") & F.col("sku").isNotNull())
    counts = views.groupBy("sku").agg(F.count(F.lit(1)).alias("views"))
    return top_k(counts, "views", k, [F.col("sku").asc()])


def daily_category_funnel(fact_web_events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Funnel counts per UTC event day and the category the event's SKU had
    that day (``unknown`` without a SKU, a version or a category), with all
    events of the group. Events are first counted per (SKU, day), so the
    point-in-time category lookup runs once per SKU and day."""
    per_sku_day = fact_web_events.groupBy("sku", utc_day("ts").alias("day")).agg(
        *stage_counts(absent_as_null=False), F.count(F.lit(1)).alias("events")
    )
    categorized = with_category(per_sku_day, dim_product)
    sums = [F.sum(name).cast("long").alias(name) for name, _ in FUNNEL_STAGES]
    return categorized.groupBy(F.col("day").alias("date"), unknown_if_null("category").alias("category")).agg(
        *sums, F.sum("events").cast("long").alias("events")
    )


# ------------------------------------------------------- runs over raw tables


def _events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RawTables(prepare(spark), raw_dir).web_events()


def conversion_funnel_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing fourteen-day funnel at the default run instant."""
    return conversion_funnel(silver.fact_web_events(_events(spark, raw_dir)))


def funnel_by_device_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing fourteen-day funnel per device at the default run instant."""
    return funnel_by_device(silver.fact_web_events(_events(spark, raw_dir)))


def daily_funnel_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel per event day over all history."""
    return daily_funnel(silver.fact_web_events(_events(spark, raw_dir)))


def late_events_impact_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late-arrival summary over all history."""
    return late_events_impact(silver.fact_web_events_v2(_events(spark, raw_dir)))


def delay_histogram_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delay histogram over all history."""
    return delay_histogram(silver.fact_web_events_v2(_events(spark, raw_dir)))


def late_share_by_arrival_day_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late share per arrival day over all history."""
    return late_share_by_arrival_day(silver.fact_web_events_v2(_events(spark, raw_dir)))


def events_moved_by_late_copy_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events moved to an earlier day by a late copy."""
    return events_moved_by_late_copy(_events(spark, raw_dir))


def approx_daily_active_customers_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate daily active customers over all history."""
    return approx_daily_active_customers(silver.fact_web_events(_events(spark, raw_dir)))


def approx_delay_percentiles_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate delay percentiles per event day."""
    return approx_delay_percentiles(silver.fact_web_events_v2(_events(spark, raw_dir)))


def approx_top_viewed_skus_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most viewed SKUs of the trailing fourteen days."""
    return approx_top_viewed_skus(silver.fact_web_events(_events(spark, raw_dir)))


def daily_category_funnel_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel per event day and product category over the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return daily_category_funnel(silver.fact_web_events(raw.web_events()), silver.dim_product(raw.catalog()))
