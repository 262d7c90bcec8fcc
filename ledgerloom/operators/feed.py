"""Splitting the multiplexed operational feed into typed entities.

The feed mixes customers, orders and order items in one table, told apart by
the ``table`` column. Each split is a filter plus a projection, so Catalyst
pushes the tag filter and the column list into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import epoch_instant, instant, is_exactly, line_amount, money


def entity_rows(feed: DataFrame, entity: str) -> DataFrame:
    """Rows of one entity (exact, case-sensitive tag match)."""
    return feed.where(is_exactly("table", entity))


def _src_file(feed: DataFrame):
    return [F.col("src_file")] if "src_file" in feed.columns else [F.lit(None).cast("string").alias("src_file")]


def customer_rows(feed: DataFrame) -> DataFrame:
    """Customer versions as delivered; nothing is dropped or trimmed."""
    return entity_rows(feed, schemas.CUSTOMERS).select(
        "customer_id",
        instant("created_at").alias("created_at"),
        "status",
        "country",
        instant("op_ts").alias("op_ts"),
        *_src_file(feed),
    )


def order_rows(feed: DataFrame, since_epoch: int | None = None) -> DataFrame:
    """Order rows with the epoch timestamp as an instant and the amount as money.

    ``since_epoch`` keeps orders at or after that epoch second; it is applied
    to the raw column so that it reaches the Parquet reader as a pushed filter.
    """
    rows = entity_rows(feed, schemas.ORDERS)
    if since_epoch is not None:
        rows = rows.where(F.col("order_timestamp") >= F.lit(since_epoch))
    return rows.select(
        F.col("order_id").cast("long").alias("order_id"),
        "customer_id",
        epoch_instant("order_timestamp").alias("order_ts"),
        "status",
        "currency",
        money("total_amount").alias("total_amount"),
        *_src_file(feed),
    )


def item_rows(feed: DataFrame) -> DataFrame:
    """Order-item rows with the exact line amount quantity x unit_price."""
    return entity_rows(feed, schemas.ORDER_ITEMS).select(
        F.col("order_id").cast("long").alias("order_id"),
        "sku",
        F.col("quantity").cast("long").alias("quantity"),
        money("unit_price").alias("unit_price"),
        line_amount("quantity", "unit_price").alias("line_amount"),
        *_src_file(feed),
    )
