"""Order lines in US dollars, and the revenue reports built on them.

A line is an item row joined to every order row with its order id (orphan
items drop out), once per rate row of the order's UTC day. Its dollar value is
quantity x unit_price, converted by that day's rate for ``EUR`` orders.
Reports that group by product category first sum lines per (SKU, day), so the
point-in-time category lookup runs on one row per SKU and day however many
lines a popular SKU has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.operators.aggregates import top_k
from ledgerloom.operators.asof import asof_lookup
from ledgerloom.operators.currency import to_usd
from ledgerloom.operators.feed import item_rows, order_rows
from ledgerloom.operators.joins import daily_rates, join_daily_rate
from ledgerloom.plans import params, silver
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables


def epoch_seconds(instant_text: str) -> int:
    """Epoch seconds of a UTC instant written as ``YYYY-MM-DD HH:MM:SS``."""
    parsed = dt.datetime.fromisoformat(instant_text.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return int(parsed.timestamp())


def trailing_cutoff(as_of: str, days: int) -> int:
    """Start of a trailing window: ``as_of`` minus ``days`` whole days, as epoch seconds."""
    return epoch_seconds(as_of) - days * 86400


def order_lines(feed: DataFrame, fx: DataFrame, since_epoch: int | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """Lines with ``order_id, order_ts, day, currency, sku, quantity, line_usd``
    and the columns ``carried`` of the order row."""
    orders = order_rows(feed, since_epoch).select("order_id", "order_ts", "currency", *carried)
    items = item_rows(feed).select("order_id", "sku", "quantity", "line_amount")
    lines = items.join(orders, "order_id", "inner")
    priced = join_daily_rate(lines, daily_rates(fx), "order_ts")
    return priced.select(
        "order_id",
        "order_ts",
        utc_day("order_ts").alias("day"),
        "currency",
        "sku",
        "quantity",
        to_usd("line_amount", "currency", "eur_usd").alias("line_usd"),
        *carried,
    )


def sku_day_totals(lines: DataFrame) -> DataFrame:
    """Lines summed per (SKU, day): ``gmv_usd`` (NULLs skipped), ``lines`` and ``units``."""
    return lines.groupBy("sku", "day").agg(
        F.sum("line_usd").alias("gmv_usd"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
    )


def with_category(per_sku_day: DataFrame, dim_product: DataFrame, matched_flag: str | None = None) -> DataFrame:
    """Adds the category of the SKU's version containing the day (NULL when
    none); the input holds one row per (SKU, day)."""
    return asof_lookup(
        per_sku_day, "sku", F.col("day"), dim_product, "sku", "valid_from", "valid_to", {"category": "category"},
        matched_flag, unique_points=True,
    )


def unknown_if_null(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("unknown"))


def top_categories_gmv(
    feed: DataFrame,
    fx: DataFrame,
    dim_product: DataFrame,
    as_of: str = params.DEFAULT_AS_OF,
    days: int = params.TOP_DAYS,
    k: int = params.TOP_K,
) -> DataFrame:
    """The k categories with the most USD line revenue over the trailing window.

    Orders at or after ``as_of - days`` count, with no upper bound and any
    status. Each line takes the category valid on its order day; lines with no
    matching version or a NULL category pool under ``unknown``. Ties go to
    the alphabetically first category; an all-NULL sum ranks last.
    """
    lines = order_lines(feed, fx, trailing_cutoff(as_of, days))
    categorized = with_category(sku_day_totals(lines), dim_product)
    by_category = categorized.groupBy(unknown_if_null("category").alias("category")).agg(F.sum("gmv_usd").alias("gmv_usd"))
    return top_k(by_category, "gmv_usd", k, [F.col("category").asc()])


def top_skus_gmv(
    feed: DataFrame, fx: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.TOP_DAYS, k: int = params.TOP_K
) -> DataFrame:
    """The k SKUs with the most USD line revenue over the trailing window, with
    their line counts; ties by SKU, NULL first."""
    lines = order_lines(feed, fx, trailing_cutoff(as_of, days))
    by_sku = lines.groupBy("sku").agg(F.sum("line_usd").alias("gmv_usd"), F.count(F.lit(1)).alias("lines"))
    return top_k(by_sku, "gmv_usd", k, [F.col("sku").asc_nulls_first()])


def daily_category_gmv(feed: DataFrame, fx: DataFrame, dim_product: DataFrame) -> DataFrame:
    """USD line revenue and line count per order day and category, all history."""
    categorized = with_category(sku_day_totals(order_lines(feed, fx)), dim_product)
    return categorized.groupBy(F.col("day").alias("date"), unknown_if_null("category").alias("category")).agg(
        F.sum("gmv_usd").alias("gmv_usd"), F.sum("lines").cast("long").alias("lines")
    )


def sku_daily_units(feed: DataFrame, fx: DataFrame) -> DataFrame:
    """Units, lines and USD revenue per order day and SKU, all history."""
    totals = sku_day_totals(order_lines(feed, fx))
    return totals.select(F.col("day").alias("date"), "sku", "units", "lines", "gmv_usd")


def lines_without_category(
    feed: DataFrame, fx: DataFrame, dim_product: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = params.TOP_DAYS
) -> DataFrame:
    """Lines of the trailing window that the category report files under
    ``unknown`` for lack of a category, with the reason: ``null_sku``,
    ``unknown_sku`` (no version at all), ``before_first_snapshot`` or
    ``null_category``. A real category named ``unknown`` is not listed."""
    lines = order_lines(feed, fx, trailing_cutoff(as_of, days))
    points = lines.select("sku", "day").where(F.col("sku").isNotNull()).distinct()
    resolved = with_category(points, dim_product, matched_flag="_matched")
    first_seen = dim_product.groupBy("sku").agg(F.min("valid_from").alias("_first"))
    reasons = resolved.join(first_seen, "sku", "left").select(
        "sku",
        "day",
        F.when(F.col("_first").isNull(), "unknown_sku")
        .when(~F.col("_matched") & (F.col("_first") > F.col("day")), "before_first_snapshot")
        .when(F.col("_matched") & F.col("category").isNull(), "null_category")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    known = lines.join(reasons, ["sku", "day"], "inner")
    missing_sku = lines.where(F.col("sku").isNull()).withColumn("reason", F.lit("null_sku"))
    cols = ["order_id", "order_ts", "sku", "line_usd", "reason"]
    return known.select(*cols).unionByName(missing_sku.select(*cols))


# ------------------------------------------------------- runs over raw tables


def _inputs(spark: SparkSession, raw_dir: str):
    raw = RawTables(prepare(spark), raw_dir)
    return raw.feed(), raw.fx_rates(), raw


def top_categories_gmv_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top categories report over the raw tables at the default run instant."""
    feed, fx, raw = _inputs(spark, raw_dir)
    return top_categories_gmv(feed, fx, silver.dim_product(raw.catalog()))


def top_skus_gmv_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top SKUs report over the raw tables at the default run instant."""
    feed, fx, _ = _inputs(spark, raw_dir)
    return top_skus_gmv(feed, fx)


def daily_category_gmv_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue by category over the raw tables."""
    feed, fx, raw = _inputs(spark, raw_dir)
    return daily_category_gmv(feed, fx, silver.dim_product(raw.catalog()))


def sku_daily_units_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily units and revenue by SKU over the raw tables."""
    feed, fx, _ = _inputs(spark, raw_dir)
    return sku_daily_units(feed, fx)


def lines_without_category_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Uncategorised lines of the trailing week over the raw tables."""
    feed, fx, raw = _inputs(spark, raw_dir)
    return lines_without_category(feed, fx, silver.dim_product(raw.catalog()))


