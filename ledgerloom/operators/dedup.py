"""Keeping one row per key.

Both variants rank the rows of each key with ``row_number`` and keep the
first. Filtering on the first rank lets Spark plan a partial group limit on
the map side, before the shuffle, so exact repeats and a hot key (for example
every NULL id in one group) shrink to one row per task before anything
moves. Rows are ordered by the given columns and then by all remaining
columns, ascending with NULLs first, so the survivor is always the same whole
input row; the sort is generated code on plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys`` value (NULLs form one group): the row
    with the smallest ``order`` columns, NULLs first; remaining columns break
    ties in their own order, so the survivor is always a whole input row."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [*order, *rest]
    if not fields:
        return df.select(*keys).distinct()
    ranking = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in fields])
    return df.withColumn("_rank", F.row_number().over(ranking)).where(F.col("_rank") == 1).drop("_rank")


# Size of the map of repeated keys: at most two million words of 64 bits, however many keys repeat.
KEY_BITS = 1 << 27


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has, and all others, without moving rows.

    Hashes of the keys are counted, and those that repeat set a bit in a map that
    each task gets. Single rows whose key shares a bit with a repeated one are
    among the others. Each part reads ``df``, and so does the map."""
    repeated = df.groupBy(F.hash(*keys).alias("_hash")).count().where("count > 1")
    bit = F.pmod("_hash", F.lit(KEY_BITS))
    word, place = F.floor(bit / 64).alias("_word"), (bit % 64).alias("_place")
    bits = repeated.select(word, place).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    placed = df.withColumn("_hash", F.hash(*keys)).select(*df.columns, word, place)
    marked = placed.join(F.broadcast(bits), "_word", "left")
    repeats = F.coalesce(F.getbit("_bits", F.col("_place")) == 1, F.lit(False))
    return marked.where(~repeats).select(df.columns), marked.where(repeats).select(df.columns)


def keep_first_of_few(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), together: Column | None = None) -> DataFrame:
    """The rows of :func:`keep_first`, for tables in which most keys have one row.

    Only rows whose key may have another row move to be ranked, and are then
    gathered by ``together``, if given; the others stay in the task that reads
    them."""
    single, others = split_repeated(df, keys)
    ranked = keep_first(others, keys, order)
    if together is not None:
        ranked = ranked.withColumn("_together", together).hint("rebalance", "_together")
    return single.union(ranked.select(df.columns))


def keep_earliest(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` (NULL keys form one group), keeping the row with the
    earliest ``ts``; a NULL ``ts`` counts as earliest."""
    return keep_first(df, [key], [ts, *tiebreak])
