"""Mixes sources to target weights under a token budget.

The budget flows down a tree such as domain, language, source. At each node
the children share it by weight. A child with too little text takes what it
has, and its siblings share the shortage; only when a whole branch runs short
does the rest go to the branch's own siblings. Each leaf then gives a prefix
of its documents in a seeded order, repeated over several epochs when the
budget asks for more than it holds. Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.operators.joins import broadcast_if_small

BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line breaks; 0 for a null text."""
    plain = F.trim(F.translate(text, "\t\n\u000b\f\r", "     "))
    return F.when(F.length(plain) > 0, F.size(F.split(plain, " +"))).otherwise(0).cast("long")


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: float, epochs: float) -> DataFrame:
    """Adds ``budget``, the tokens that each leaf is to give.

    ``leaves`` has a row per leaf with its ``levels``, ``tokens`` and
    ``weight``; a node weighs what its leaves weigh together.
    """
    nodes = leaves.select(*levels, "tokens", "weight", (F.col("tokens") * epochs).alias("room")).withColumn("budget", F.lit(float(budget)))
    for depth in range(len(levels)):
        path, parent = list(levels[: depth + 1]), list(levels[:depth])
        below = nodes.groupBy(*path).agg(F.sum("room").alias("_room"), F.sum("weight").alias("_weight"), F.first("budget").alias("_budget"))
        # children in order of room per weight: those before the water line are full, the rest share by weight
        tightest = Window.partitionBy(*parent or [F.lit(0)]).orderBy(F.col("_room") / F.col("_weight"), *path)
        before, rest = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
        left = F.greatest(F.lit(0.0), F.col("_budget") - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
        level = F.when(F.col("_room") / F.col("_weight") > left / F.sum("_weight").over(rest), left / F.sum("_weight").over(rest))
        line = F.max("_level").over(Window.partitionBy(*parent or [F.lit(0)]))
        shared = below.withColumn("_level", level).withColumn("_share", F.least("_room", F.coalesce(line * F.col("_weight"), F.col("_room"))))
        named = shared.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(path)], "_share")
        same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(path)]
        nodes = nodes.join(named, same).withColumn("budget", F.col("_share")).drop("_share", *[f"_{i}" for i in range(len(path))])
    return nodes.drop("room")


def _ordered(docs: DataFrame, seed: int) -> DataFrame:
    """Adds the seeded order: ``_part``, a range of hashes, then ``_order``, the hash."""
    hashed = docs.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")))
    return hashed.withColumn("_part", F.shiftright("_order", 64 - BUCKETS.bit_length() + 1))


def _counted(docs: DataFrame, levels: Sequence[str], seed: int, carried: Sequence[str]) -> DataFrame:
    """The documents without their texts, with the number of words as ``_tokens``."""
    words = word_count(F.col("text")).alias("_tokens")
    return staged(_ordered(docs, seed).select("doc_id", *levels, *carried, words, "_order", "_part"), "mixing")


def _ends(rows: DataFrame, levels: Sequence[str], budget_share: float, weight: Column | None, epochs: int, key: Column) -> DataFrame:
    """Per leaf (``_l0``, ...): ``_full``, how often it is taken whole, and where
    the prefix that is taken once more ends: the last ``_part``, and the last key
    within it unless that part is taken whole."""
    parts = rows.groupBy(*levels, "_part").agg(F.sum("_tokens").alias("tokens"))
    leaves = parts.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).withColumn("weight", (F.lit(1.0) if weight is None else weight).cast("double"))
    leaves = leaves.filter("weight > 0")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = share_budget(leaves, levels, total * budget_share, epochs).filter("tokens > 0").select(
        *[F.col(c).alias(f"_l{i}") for i, c in enumerate(levels)],
        F.floor(F.col("budget") / F.col("tokens")).alias("_full"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("_prefix"),
    )
    named = [f"_l{i}" for i in range(len(levels))]
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in zip(levels, named)]
    so_far = Window.partitionBy(*levels).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.withColumn("_begin", F.coalesce(F.sum("tokens").over(so_far), F.lit(0))).join(plan, same)
    reached = F.max(F.when(F.col("_begin") < F.col("_prefix"), F.struct("_part", "_begin", (F.col("_begin") + F.col("tokens") > F.col("_prefix")).alias("cut"))))
    ends = staged(begins.groupBy(*named).agg(F.first("_full").alias("_full"), F.first("_prefix").alias("_prefix"), reached.alias("_end")), "mixture-plan")

    # only the part of each leaf in which its prefix ends is put in order
    within = Window.partitionBy(*named).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    split = rows.join(ends.filter("_end.cut"), [*same, F.col("_part") == F.col("_end._part")]).withColumn("_key", key)
    split = split.withColumn("_at", F.col("_end._begin") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))).filter("_at < _prefix")
    keys = split.groupBy(*[F.col(name).alias(f"_k{i}") for i, name in enumerate(named)]).agg(F.max("_key").alias("_last"))
    found = ends.join(keys, [F.col(name).eqNullSafe(F.col(f"_k{i}")) for i, name in enumerate(named)], "left")
    return staged(found.select(*named, "_full", F.col("_end._part").alias("_last_part"), "_last"), "mixture-ends")


def with_copies(
    docs: DataFrame, levels: Sequence[str], budget_share: float, weight: Column | None = None, epochs: int = 4, seed: int = 7,
    carried: Sequence[str] = (),
) -> DataFrame:
    """The documents that the mixture takes, with ``_copies`` (at least 1)
    beside their own columns. See :func:`mix`.

    Whether a document is taken follows from its own row and where the prefix of
    its leaf ends, so texts are not moved between tasks.
    """
    key = F.struct("_order", "doc_id", *carried)
    rows = _counted(docs, levels, seed, carried)
    ends = _ends(rows, levels, budget_share, weight, epochs, key)
    return _taken(_ordered(docs, seed), ends, levels, key)


def _taken(rows: DataFrame, ends: DataFrame, levels: Sequence[str], key: Column) -> DataFrame:
    placed = rows.join(broadcast_if_small(ends), [F.col(c).eqNullSafe(F.col(f"_l{i}")) for i, c in enumerate(levels)])
    again = (F.col("_part") < F.col("_last_part")) | ((F.col("_part") == F.col("_last_part")) & (F.col("_last").isNull() | (key <= F.col("_last"))))
    copies = F.col("_full") + F.coalesce(again, F.lit(False)).cast("long")
    return placed.withColumn("_copies", copies).filter("_copies > 0").drop("_order", "_part", "_full", "_last_part", "_last", *[f"_l{i}" for i in range(len(levels))])


def mix(
    docs: DataFrame, levels: Sequence[str], budget_share: float, weight: Column | None = None, epochs: int = 4, seed: int = 7,
    carried: Sequence[str] = (),
) -> DataFrame:
    """doc_id, ``levels``, ``tokens`` and ``copies`` (at least 1) of each
    document that the mixture takes.

    ``budget_share`` is the budget as a share of all tokens, ``weight`` a
    leaf's weight as an expression over ``levels`` (1 by default; leaves of no
    weight give nothing), ``epochs`` how often a document may be repeated at
    most. Null is a level of its own; a text without words takes part with no
    tokens and comes along with the documents around it. Repeated rows are
    taken each, also where a prefix ends among them; the result also has the columns
    ``carried``, which can tell them apart. An empty table gives an empty result.
    """
    key = F.struct("_order", "doc_id", *carried)
    rows = _counted(docs, levels, seed, carried)
    taken = _taken(rows, _ends(rows, levels, budget_share, weight, epochs, key), levels, key)
    return taken.select("doc_id", *levels, F.col("_tokens").alias("tokens"), F.col("_copies").alias("copies"), *carried)
