"""Credits each order to what its customer last did on the web before it.

The latest event at or before an order is carried forward without an end date.
Busy customers would make one long history, so time is cut into hours: orders
meet only the events of their own hour, plus one event carried into that hour
from before. Finding the carried event takes one row per customer and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import silver
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

SLOT_SECONDS = 3600
TOUCH = ("event", "sku", "device")


def _slot(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SLOT_SECONDS))


def _carried(touches: DataFrame, wanted: DataFrame) -> DataFrame:
    """The last touch before each wanted (customer_id, slot), where there is one."""
    latest = touches.groupBy("customer_id", "slot").agg(F.max_by("touch", "at").alias("touch"))
    nothing = F.lit(None).cast(latest.schema["touch"].dataType)
    both = latest.withColumn("asks", F.lit(False)).unionByName(wanted.withColumn("touch", nothing).withColumn("asks", F.lit(True)))
    # asking rows come after the touches of earlier slots and before those of their own
    earlier = Window.partitionBy("customer_id").orderBy("slot", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("touch", F.last("touch", ignorenulls=True).over(earlier))
    return found.where(F.col("asks") & F.col("touch").isNotNull()).select("customer_id", "slot", F.col("touch.ts").alias("at"), "touch")


def attribute_orders(fact_orders: DataFrame, fact_web_events: DataFrame) -> DataFrame:
    """Every row of the orders fact with the customer's latest event at or
    before the order: its time as ``touch_ts``, its name, SKU and device.

    All four are NULL for orders without a customer or a time, and for
    customers who did nothing before. Of events at the same instant any one
    counts. No row is lost or repeated, so revenue adds up as in the fact.
    """
    orders = fact_orders.select("order_id", "customer_id", "order_ts", "total_amount_usd").withColumn("slot", _slot("order_ts"))
    touches = fact_web_events.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()).select(
        "customer_id", _slot("ts").alias("slot"), F.col("ts").alias("at"), F.struct("ts", *TOUCH).alias("touch")
    )
    wanted = orders.select("customer_id", "slot").dropna().distinct()
    near = touches.join(wanted, ["customer_id", "slot"], "left_semi").unionByName(_carried(touches, wanted))

    row = F.struct("order_id", "order_ts", "total_amount_usd").alias("order")
    placed = orders.select("customer_id", "slot", F.col("order_ts").alias("at"), row)
    both = placed.unionByName(near, allowMissingColumns=True)
    # at the same instant events come before orders
    so_far = Window.partitionBy("customer_id", "slot").orderBy("at", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    credited = both.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).where(F.col("order").isNotNull())
    return credited.select(
        "order.order_id", "customer_id", "order.order_ts", "order.total_amount_usd", F.col("touch.ts").alias("touch_ts"), *[f"touch.{c}" for c in TOUCH]
    )


def attribute_orders_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Attributed orders over the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return attribute_orders(silver.fact_orders(raw.feed(), raw.fx_rates()), silver.fact_web_events(raw.web_events()))
