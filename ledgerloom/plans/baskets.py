"""Products that are ordered together, for recommendations and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.feed import item_rows, order_rows
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

COMPANIONS = 5


def baskets(feed: DataFrame) -> DataFrame:
    """Distinct (order_id, sku) of the orders that arrived; a reused order id is
    one basket."""
    lines = item_rows(feed).select("order_id", "sku").dropna().distinct()
    return lines.join(order_rows(feed).select("order_id"), "order_id", "left_semi")


def bought_together(feed: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """For every product the ``k`` others that share the most baskets with it,
    ties by SKU.

    ``lift`` compares the shared baskets with what chance would give: above 1
    the two are bought together more often than their popularity explains.
    Each pair is counted once, in partial sums before the shuffle, and then
    listed from both sides.
    """
    lines = baskets(feed)
    pairs = (
        lines.join(lines.withColumnRenamed("sku", "companion_sku"), "order_id")
        .where(F.col("sku") < F.col("companion_sku"))
        .groupBy("sku", "companion_sku")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    sides = F.explode(F.array(F.struct("sku", "companion_sku"), F.struct(F.col("companion_sku").alias("sku"), F.col("sku").alias("companion_sku"))))
    both = pairs.select(sides.alias("side"), "baskets_together").select("side.*", "baskets_together")
    best = Window.partitionBy("sku").orderBy(F.desc("baskets_together"), "companion_sku")
    top = both.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank")

    popularity = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("baskets"))
    companions = popularity.toDF("companion_sku", "companion_baskets")
    all_baskets = lines.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("baskets_together").cast("double") * all_baskets / (F.col("baskets").cast("double") * F.col("companion_baskets"))
    return top.join(popularity, "sku").join(companions, "companion_sku").select("sku", "companion_sku", "baskets_together", "baskets", lift.alias("lift"))


def bought_together_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought together over the raw feed."""
    return bought_together(RawTables(prepare(spark), raw_dir).feed())
