"""From the click-stream to the orders: which web purchases became which orders,
and which carts never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import is_exactly
from ledgerloom.operators.feed import item_rows, order_rows
from ledgerloom.plans import params, silver
from ledgerloom.plans.events import trailing
from ledgerloom.plans.sales import trailing_cutoff
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

CART_DAYS = 14


def reconcile_web_sales(fact_web_events: DataFrame, fact_orders: DataFrame, checkouts: DataFrame) -> DataFrame:
    """One row for each purchase and order that the checkout log ties together,
    for each purchase without an order and for each order without a purchase.

    An order tied to several purchases shows its revenue on the earliest only, so
    revenue adds up as in the orders fact. Rows sharing an order id are one order;
    those without an id are one more, which no purchase led to.
    """
    purchases = fact_web_events.where(is_exactly("event", "purchase") & F.col("event_id").isNotNull()).select(
        "event_id", F.col("ts").alias("purchase_ts"), "device"
    )
    orders = fact_orders.groupBy("order_id").agg(F.sum("total_amount_usd").alias("gmv_usd"))
    ties = checkouts.select("event_id", "order_id").dropna().distinct()
    earliest = Window.partitionBy("order_id").orderBy(F.col("purchase_ts").asc_nulls_first(), "event_id")
    linked = ties.join(purchases.drop("device"), "event_id").join(orders, "order_id").select(
        "event_id", "order_id", F.when(F.row_number().over(earliest) == 1, F.col("gmv_usd")).alias("gmv_usd")
    )
    bought = purchases.join(linked, "event_id", "left").select("event_id", "order_id", "purchase_ts", "device", "gmv_usd")
    return bought.unionByName(orders.join(linked.select("order_id"), "order_id", "left_anti"), allowMissingColumns=True)


def abandoned_carts(
    fact_web_events: DataFrame, feed: DataFrame, as_of: str = params.DEFAULT_AS_OF, days: int = CART_DAYS
) -> DataFrame:
    """Customers and products put into a cart within the last ``days`` and not
    ordered since by that customer: how often, and when last.

    Cancelled orders and those without a status do not count as ordered.
    """
    added = trailing(fact_web_events, as_of, days).where(is_exactly("event", "add_to_cart")).dropna(subset=["customer_id", "sku"])
    carts = added.groupBy("customer_id", "sku").agg(F.count(F.lit(1)).alias("adds"), F.max("ts").alias("cart_ts"))
    placed = order_rows(feed, trailing_cutoff(as_of, days)).where(F.col("status") != F.lit("cancelled"))
    sold = item_rows(feed).select("order_id", "sku").join(placed.select("order_id", "customer_id", "order_ts"), "order_id")
    latest = sold.groupBy("customer_id", "sku").agg(F.max("order_ts").alias("ordered_ts"))
    since = carts.join(latest, ["customer_id", "sku"], "left").where(F.coalesce(F.col("ordered_ts") < F.col("cart_ts"), F.lit(True)))
    return since.select("customer_id", "sku", "adds", "cart_ts")


def reconcile_web_sales_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchases and orders of the raw tables, tied by the checkout log."""
    raw = RawTables(prepare(spark), raw_dir)
    orders = silver.fact_orders(raw.feed(), raw.fx_rates())
    return reconcile_web_sales(silver.fact_web_events(raw.web_events()), orders, raw.table("checkouts"))


def abandoned_carts_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Abandoned carts over the raw tables at the default run instant."""
    raw = RawTables(prepare(spark), raw_dir)
    return abandoned_carts(silver.fact_web_events(raw.web_events()), raw.feed())
