"""Silver models: staging splits, history dimensions and deduplicated facts.

Each model is a function of DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import OPEN_END_DATE, OPEN_END_TIMESTAMP, instant, money, utc_day
from ledgerloom.operators.currency import to_usd
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.feed import customer_rows, item_rows, order_rows
from ledgerloom.operators.joins import attach_child_count, daily_rates, join_daily_rate
from ledgerloom.operators.lateness import with_lateness
from ledgerloom.operators.scd2 import scd2

EVENT_COLUMNS = ["event_id", "ts", "customer_id", "event", "sku", "device"]


# ---------------------------------------------------------------- staging


def stage_customers(feed: DataFrame) -> DataFrame:
    """Customer rows of the feed with typed instants; repeats and NULL keys stay."""
    return customer_rows(feed)


def stage_orders(feed: DataFrame) -> DataFrame:
    """Order rows of the feed with the order instant and the amount as money."""
    return order_rows(feed)


def stage_items(feed: DataFrame) -> DataFrame:
    """Item rows of the feed with the price as money and the exact line amount."""
    return item_rows(feed)


# ------------------------------------------------------------- dimensions


def dim_customer(feed: DataFrame) -> DataFrame:
    """Type-2 customer dimension from the feed's customer change log.

    Rows without a customer id or ``op_ts`` are dropped (older files have no
    ``op_ts`` and there is no fallback). One version per (customer_id, op_ts);
    each ends one second before the next one starts, the last one is open
    until 9999-12-31 and current. Versions under a second apart therefore end
    before they start. Values are kept as written.
    """
    versions = (
        customer_rows(feed)
        .where(F.col("customer_id").isNotNull() & F.col("op_ts").isNotNull())
        .select("customer_id", "status", "country", F.col("op_ts").alias("valid_from"))
    )
    versions = keep_first(versions, ["customer_id", "valid_from"], ["status", "country"])
    return scd2(
        versions,
        "customer_id",
        "valid_from",
        close=lambda nxt: nxt - F.expr("INTERVAL 1 SECOND"),
        open_end=F.lit(OPEN_END_TIMESTAMP).cast("timestamp"),
        bucket=utc_day("valid_from"),
    ).select("customer_id", "status", "country", "valid_from", "valid_to", "is_current")


def product_versions(catalog: DataFrame) -> DataFrame:
    """Catalog rows typed and reduced to one per (sku, snapshot day)."""
    base = catalog.where(F.col("sku").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "sku",
        "title",
        "category",
        money("unit_cost").alias("unit_cost"),
        F.col("active_flag").cast("boolean").alias("active_flag"),
        F.col("snapshot_date").cast("date").alias("valid_from"),
    )
    return keep_first(base, ["sku", "valid_from"], ["title", "category", "unit_cost", "active_flag"])


def dim_product(catalog: DataFrame) -> DataFrame:
    """Type-2 product dimension from daily catalog snapshots.

    One version per SKU and snapshot day, valid until the day before the SKU's
    next snapshot, so a version spans days without a snapshot; the last one is
    open until 9999-12-31 and current. A SKU that vanishes stays current and
    ``active_flag`` closes nothing. Text is kept as written.
    """
    return scd2(
        product_versions(catalog),
        "sku",
        "valid_from",
        close=lambda nxt: F.date_sub(nxt, 1),
        open_end=F.lit(OPEN_END_DATE).cast("date"),
        bucket=F.trunc("valid_from", "month"),
    ).select("sku", "title", "category", "unit_cost", "active_flag", "valid_from", "valid_to", "is_current")


# ------------------------------------------------------------------ facts


def fact_orders(feed: DataFrame, fx: DataFrame) -> DataFrame:
    """Typed order rows with an item count and the total in US dollars.

    Nothing is deduplicated: a repeated order row stays, a reused order id
    pools the items of all its orders, and a day with two rates repeats
    every order of that day. ``item_count`` counts item rows, not units.
    """
    orders = order_rows(feed).withColumnRenamed("total_amount", "total_amount_source")
    counted = attach_child_count(orders, item_rows(feed).select("order_id"), "order_id", "item_count")
    priced = join_daily_rate(counted, daily_rates(fx), "order_ts")
    return priced.select(
        "order_id",
        "customer_id",
        "order_ts",
        "status",
        "item_count",
        "currency",
        "total_amount_source",
        to_usd("total_amount_source", "currency", "eur_usd").alias("total_amount_usd"),
    )


def typed_events(raw: DataFrame) -> DataFrame:
    """Web events with the event time parsed as an instant; values as written."""
    cols = [F.col(c) for c in EVENT_COLUMNS]
    cols[1] = instant("ts").alias("ts")
    if "load_day" in raw.columns:
        cols.append(F.col("load_day").cast("date").alias("load_day"))
    return raw.select(*cols)


def kept_events(raw: DataFrame, keep: Callable[..., DataFrame] = keep_first) -> DataFrame:
    """One row per event id (NULL ids together): the copy with the earliest
    event time, NULL first, then the earliest arrival day when the input has
    one, then the remaining columns. Both event facts keep the same copy, so
    the warehouse deduplicates the click-stream once. ``keep`` is the way to
    find the first row of each id."""
    events = typed_events(raw)
    order = ["ts", "load_day"] if "load_day" in events.columns else ["ts"]
    return keep(events, ["event_id"], order)


def fact_web_events(raw: DataFrame) -> DataFrame:
    """One row per event id (NULL ids together), the copy with the earliest
    event time, NULL first. A late copy 36 hours earlier therefore wins and
    moves its event to an earlier day."""
    return kept_events(raw).select(*EVENT_COLUMNS)


def fact_web_events_v2(raw: DataFrame, keep: Callable[..., DataFrame] = keep_first) -> DataFrame:
    """As :func:`fact_web_events`, plus the end of the kept row's arrival day
    (``load_ts``) and the whole hours of delay (``delay_h``)."""
    return with_lateness(kept_events(raw, keep)).select(*EVENT_COLUMNS, "load_ts", "delay_h")
