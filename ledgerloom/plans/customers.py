"""Order and customer reports: daily totals, point-in-time enrichment and
history snapshots of the two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day, utc_midnight
from ledgerloom.operators.asof import asof_lookup
from ledgerloom.plans import params, silver
from ledgerloom.plans.sales import epoch_seconds, unknown_if_null
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

ORDER_ASOF_COLUMNS = [
    "order_id", "customer_id", "order_ts", "status", "total_amount_usd",
    "customer_valid_from", "customer_status", "customer_country",
]


def non_cancelled():
    """Counts rows whose status is neither NULL nor ``cancelled``."""
    return F.count_if(F.col("status") != F.lit("cancelled"))


def daily_order_totals(fact_orders: DataFrame) -> DataFrame:
    """Per UTC order day (NULL day included): order rows, non-cancelled orders,
    USD revenue and EUR orders without a rate. Days without web events stay."""
    return fact_orders.groupBy(utc_day("order_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        non_cancelled().alias("orders"),
        F.sum("total_amount_usd").alias("gmv_usd"),
        F.count_if((F.col("currency") == F.lit("EUR")) & F.col("total_amount_usd").isNull()).alias("eur_without_rate"),
    )


def order_status_daily(fact_orders: DataFrame) -> DataFrame:
    """Per UTC order day and order status as written (NULL is its own status):
    order rows, item rows and USD revenue, to size cancellations and unpaid
    orders against the revenue they carry."""
    return fact_orders.groupBy(utc_day("order_ts").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("item_count").cast("long").alias("item_rows"),
        F.sum("total_amount_usd").alias("gmv_usd"),
    )


def customer_order_summary(fact_orders: DataFrame) -> DataFrame:
    """Lifetime totals per customer id as written (NULL is one customer)."""
    return fact_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        non_cancelled().alias("orders"),
        F.sum("total_amount_usd").alias("gmv_usd"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


def orders_with_customer_asof(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every order row with the customer version containing midnight UTC of its
    order day (the documented as-of rule compares days, so a midday change
    applies from the next day); NULLs when none matches."""
    enriched = asof_lookup(
        fact_orders,
        "customer_id",
        utc_midnight(utc_day("order_ts")),
        dim_customer,
        "customer_id",
        "valid_from",
        "valid_to",
        {"customer_valid_from": "valid_from", "customer_status": "status", "customer_country": "country"},
    )
    return enriched.select(*ORDER_ASOF_COLUMNS)


def blocked_customer_orders(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders placed while the customer's version of the order day was ``blocked``."""
    return orders_with_customer_asof(fact_orders, dim_customer).where(F.col("customer_status") == F.lit("blocked"))


def gmv_by_country_daily(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Non-cancelled orders and USD revenue per order day and the customer's
    country on that day (``unknown`` when there is no version or no country).

    Orders are first summed per (customer, day), so the point-in-time lookup
    runs once per customer and day however many orders a customer places."""
    per_customer_day = fact_orders.groupBy("customer_id", utc_day("order_ts").alias("date")).agg(
        non_cancelled().alias("orders"), F.sum("total_amount_usd").alias("gmv_usd")
    )
    enriched = asof_lookup(
        per_customer_day,
        "customer_id",
        utc_midnight("date"),
        dim_customer,
        "customer_id",
        "valid_from",
        "valid_to",
        {"customer_country": "country"},
        unique_points=True,
    )
    return enriched.groupBy("date", unknown_if_null("customer_country").alias("country")).agg(
        F.sum("orders").alias("orders"), F.sum("gmv_usd").alias("gmv_usd")
    )


def customers_as_of(dim_customer: DataFrame, at: str = params.DEFAULT_CUSTOMER_AT) -> DataFrame:
    """Each customer's version containing the instant ``at`` (closed interval)."""
    point = F.timestamp_seconds(F.lit(epoch_seconds(at)))
    return dim_customer.where((F.col("valid_from") <= point) & (F.col("valid_to") >= point)).select(
        "customer_id", "status", "country", "valid_from"
    )


def products_as_of(dim_product: DataFrame, day: str = params.DEFAULT_PRODUCT_DAY) -> DataFrame:
    """Each SKU's version containing ``day``; a day in a snapshot gap takes the
    last snapshot before it, and a vanished SKU keeps its last version."""
    d = F.lit(day).cast("date")
    return dim_product.where((F.col("valid_from") <= d) & (F.col("valid_to") >= d)).select(
        "sku", "title", "category", "unit_cost", "active_flag", "valid_from"
    )


def category_changes(dim_product: DataFrame) -> DataFrame:
    """Consecutive versions of a SKU whose category differs (NULL compared as a value)."""
    previous = F.lag("category").over(Window.partitionBy("sku").orderBy("valid_from"))
    first = F.row_number().over(Window.partitionBy("sku").orderBy("valid_from")) == 1
    steps = dim_product.select("sku", "valid_from", "category", previous.alias("old_category"), first.alias("_first"))
    return steps.where(~F.col("_first") & ~F.col("old_category").eqNullSafe(F.col("category"))).select(
        "sku", F.col("valid_from").alias("changed_on"), "old_category", F.col("category").alias("new_category")
    )


# ------------------------------------------------------- runs over raw tables


def _facts(spark: SparkSession, raw_dir: str):
    raw = RawTables(prepare(spark), raw_dir)
    return silver.fact_orders(raw.feed(), raw.fx_rates()), raw


def daily_order_totals_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily order totals over the raw tables."""
    return daily_order_totals(_facts(spark, raw_dir)[0])


def order_status_daily_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order rows and revenue per day and status over the raw tables."""
    return order_status_daily(_facts(spark, raw_dir)[0])


def customer_order_summary_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime order totals per customer over the raw tables."""
    return customer_order_summary(_facts(spark, raw_dir)[0])


def orders_with_customer_asof_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with their customer version over the raw tables."""
    orders, raw = _facts(spark, raw_dir)
    return orders_with_customer_asof(orders, silver.dim_customer(raw.feed()))


def blocked_customer_orders_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders of blocked customers over the raw tables."""
    orders, raw = _facts(spark, raw_dir)
    return blocked_customer_orders(orders, silver.dim_customer(raw.feed()))


def gmv_by_country_daily_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue by customer country over the raw tables."""
    orders, raw = _facts(spark, raw_dir)
    return gmv_by_country_daily(orders, silver.dim_customer(raw.feed()))


def customers_as_of_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer snapshot at the default instant."""
    return customers_as_of(silver.dim_customer(RawTables(prepare(spark), raw_dir).feed()))


def products_as_of_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product snapshot on the default day."""
    return products_as_of(silver.dim_product(RawTables(prepare(spark), raw_dir).catalog()))


def category_changes_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category changes over the product history."""
    return category_changes(silver.dim_product(RawTables(prepare(spark), raw_dir).catalog()))
