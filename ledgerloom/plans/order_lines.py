"""The order-lines fact: what was sold, at which price, cost and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import MONEY, line_amount, utc_day
from ledgerloom.operators.asof import asof_lookup
from ledgerloom.plans import silver, warehouse
from ledgerloom.plans.sales import order_lines
from ledgerloom.session import prepare, run_dir
from ledgerloom.sources.raw import RawTables

ORDER_LINES = warehouse.TableSpec("fact_order_lines", schemas.FACT_ORDER_LINES, "order_date", lambda: utc_day("order_ts"))


def fact_order_lines(feed: DataFrame, fx: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per order line, as the revenue reports count them, with the
    product's category and cost on the order day.

    ``margin_usd`` is the line's revenue less its units at cost; it is NULL when
    any part of it is. Lines of unknown products stay, without category and cost.
    """
    lines = order_lines(feed, fx, carried=("customer_id", "status"))
    costs = asof_lookup(
        lines, "sku", F.col("day"), dim_product, "sku", "valid_from", "valid_to", {"category": "category", "unit_cost": "unit_cost"}
    )
    # one digit less before the point, so that the difference keeps all nine behind it
    margin = F.col("line_usd").cast("decimal(37,9)") - line_amount("quantity", "unit_cost").cast("decimal(37,9)")
    return costs.withColumn("margin_usd", margin.cast(MONEY)).select(*schemas.FACT_ORDER_LINES.fieldNames())


def fact_order_lines_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replaces the order-lines fact, partitioned by order day, with the lines of
    the raw tables; returns it as read back."""
    raw = RawTables(prepare(spark), raw_dir)
    lines = fact_order_lines(raw.feed(), raw.fx_rates(), silver.dim_product(raw.catalog()))
    return warehouse.stored(lines, run_dir(spark, "fact_order_lines"), ORDER_LINES)
