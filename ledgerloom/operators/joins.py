"""Joins whose physical strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day

# Largest number of rows a side may have to be broadcast. A rate table has
# one row per calendar day, far below this; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most
    ``max_rows`` rows; a larger side is left to a shuffled join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def filter_listed(df: DataFrame, listed: DataFrame, position: Column, keep: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``position`` a row of ``listed`` has too, or with
    ``keep`` false all others. It is a whole number computed from columns that both have.

    Each task gets the listed positions as single bits, 64 to a word, so the rows
    of ``df`` stay where they are. Suits positions that are dense or bounded."""
    word, place = F.shiftright(position.cast("long"), 6), position.bitwiseAND(F.lit(63)).cast("int")
    bits = listed.select(word.alias("_listed_word"), place.alias("_listed_place")).groupBy("_listed_word")
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, _listed_place))").alias("_listed_bits"))
    placed = df.withColumns({"_listed_word": word, "_listed_place": place}).join(F.broadcast(bits), "_listed_word", "left")
    found = F.coalesce(F.getbit("_listed_bits", F.col("_listed_place")) == 1, F.lit(False))
    return placed.where(found if keep else ~found).select(df.columns)


def attach_child_count(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Left join of a per-key row count of ``child``; 0 when unmatched.

    The child is counted before the join (partial aggregation on the map side),
    so only one row per key and task reaches the shuffle."""
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def daily_rates(fx: DataFrame) -> DataFrame:
    """Rates keyed by calendar day: ``rate_date`` date, ``eur_usd`` double.
    A day listed twice stays twice; no day is filled in."""
    return fx.select(F.col("date").cast("date").alias("rate_date"), F.col("eur_usd").cast("double").alias("eur_usd"))


def join_daily_rate(df: DataFrame, rates: DataFrame, ts: Column | str) -> DataFrame:
    """Left join of the rate of the UTC day of ``ts``: once per rate row of
    that day, or once with a NULL rate. There is no carry-forward."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    keyed = df.withColumn("_rate_day", utc_day(ts_col))
    joined = keyed.join(broadcast_if_small(rates), F.col("_rate_day") == F.col("rate_date"), "left")
    return joined.drop("_rate_day", "rate_date")
