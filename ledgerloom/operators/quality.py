"""Data-quality checks that return counts instead of failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """One row: ``test`` and ``failures`` = distinct key values (NULL being one
    value) that occur on two or more rows."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(label).alias("test"), "failures")


def check_not_null(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """One row: ``test`` and ``failures`` = rows with any of ``cols`` NULL."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count_if(any_null).alias("failures")).select(F.lit(label).alias("test"), "failures")


def count_stale(df: DataFrame, date_col: str, run_day: Column, days: int, label: str, out: str = "stale_days") -> DataFrame:
    """One row: rows dated before ``run_day - days``; a NULL date is not counted."""
    stale = F.count_if(F.col(date_col) < F.date_sub(run_day, days))
    return df.agg(stale.alias(out)).select(F.lit(label).alias("test"), out)


def interval_checks(
    dim: DataFrame,
    key: str,
    valid_from: str,
    valid_to: str,
    order_value,
    bucket_width: int | None = None,
) -> DataFrame:
    """Three counts for a validity-interval dimension, as (check, failures):
    ``current_not_one`` keys without exactly one current row, ``overlap``
    unordered pairs of non-inverted rows of one key whose closed intervals
    share a point, and ``inverted`` rows ending before they start.

    Overlapping pairs are counted without forming pairs. Two closed intervals
    overlap exactly when the later one starts inside the earlier one, so each
    start is charged with the intervals that started strictly before it minus
    those that also ended strictly before it, plus the pairs sharing one start.
    ``order_value`` maps a bound to a number (epoch days or microseconds).

    With ``bucket_width`` the running counts are taken within buckets of that
    many units and offset by per-key prefix sums over one row per bucket, so
    no task holds a whole key's history.
    """
    current = (
        dim.groupBy(key)
        .agg(F.count_if(F.col("is_current")).alias("n"))
        .agg(F.count_if(F.col("n") != 1).alias("failures"))
        .select(F.lit("current_not_one").alias("check"), "failures")
    )
    inverted = dim.agg(F.count_if(F.col(valid_to) < F.col(valid_from)).alias("failures")).select(
        F.lit("inverted").alias("check"), "failures"
    )
    proper = dim.where(F.col(valid_to) >= F.col(valid_from))

    def bound(c: str) -> Column:
        return order_value(F.col(c))

    starts = proper.select(F.col(key).alias("_k"), bound(valid_from).alias("_t"), F.lit(1).alias("_s"), F.lit(0).alias("_e"))
    ends = proper.select(F.col(key).alias("_k"), bound(valid_to).alias("_t"), F.lit(0).alias("_s"), F.lit(1).alias("_e"))
    bounds = starts.unionByName(ends)
    if bucket_width is None:
        before = Window.partitionBy("_k").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
        charged = (
            bounds.withColumn("_started", F.coalesce(F.sum("_s").over(before), F.lit(0)))
            .withColumn("_ended", F.coalesce(F.sum("_e").over(before), F.lit(0)))
            .where(F.col("_s") == 1)
        )
    else:
        bucketed = bounds.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_width)))
        before = Window.partitionBy("_k", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
        earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        totals = bucketed.groupBy("_k", "_b").agg(F.sum("_s").alias("_bs"), F.sum("_e").alias("_be"))
        prior = totals.select(
            "_k",
            "_b",
            F.coalesce(F.sum("_bs").over(earlier), F.lit(0)).alias("_prior_s"),
            F.coalesce(F.sum("_be").over(earlier), F.lit(0)).alias("_prior_e"),
        )
        charged = (
            bucketed.withColumn("_in_s", F.coalesce(F.sum("_s").over(before), F.lit(0)))
            .withColumn("_in_e", F.coalesce(F.sum("_e").over(before), F.lit(0)))
            .where(F.col("_s") == 1)
            .join(prior, ["_k", "_b"], "left")
            .withColumn("_started", F.col("_in_s") + F.col("_prior_s"))
            .withColumn("_ended", F.col("_in_e") + F.col("_prior_e"))
        )
    crossing = charged.agg(F.sum(F.col("_started") - F.col("_ended")).alias("n"))
    same_start = (
        starts.groupBy("_k", "_t")
        .count()
        .agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).cast("long").alias("n"))
    )
    overlap = (
        crossing.unionByName(same_start)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
        .select(F.lit("overlap").alias("check"), "failures")
    )
    return current.unionByName(overlap).unionByName(inverted)
