"""Point-in-time lookup of a validity-interval dimension.

Spark has no native as-of join, and the textbook range join (equal key plus
``BETWEEN``) tests every fact against every version of its key. Here the
facts are first reduced to their distinct (key, point) pairs, those pairs are
resolved against the versions with one sort per key (a union followed by a
running ``last`` that ignores NULLs), and the resolved pairs are joined back
with a plain equi-join on (key, point). A key's work is therefore bounded by
its number of distinct points and versions, not by its fact volume, so a hot
SKU or customer does not create a straggler; the final equi-join spreads a hot
key over its points and AQE can split what remains.

The lookup returns the version with the latest ``valid_from`` at or before the
point, provided its ``valid_to`` is at or after the point. For dimensions whose
intervals end just before the next version starts (as the SCD2 builder makes
them) that is exactly the closed-interval containment rule, including
inverted intervals, which contain nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_points(
    points: DataFrame,
    dim: DataFrame,
    dim_key: str,
    valid_from: str,
    valid_to: str,
    payload: Mapping[str, str],
) -> DataFrame:
    """``points`` has distinct non-NULL ``_k``, ``_at``; returns the matched ones
    with ``_hit_found`` and the payload columns."""
    fields = [F.col(valid_to).alias("_to"), *[F.col(src).alias(out) for out, src in payload.items()]]
    versions = dim.where(F.col(dim_key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(dim_key).alias("_k"), F.col(valid_from).alias("_at"), F.lit(0).alias("_side"), F.struct(*fields).alias("_v")
    )
    empty = F.lit(None).cast(versions.schema["_v"].dataType)
    probes = points.select("_k", "_at", F.lit(1).alias("_side"), empty.alias("_v"))
    running = Window.partitionBy("_k").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = F.last("_v", ignorenulls=True).over(running)
    resolved = (
        probes.unionByName(versions)
        .withColumn("_hit", hit)
        .where((F.col("_side") == 1) & (F.col("_hit._to") >= F.col("_at")))
    )
    return resolved.select("_k", "_at", F.lit(True).alias("_hit_found"), *[F.col(f"_hit.{out}").alias(out) for out in payload])


def asof_lookup(
    facts: DataFrame,
    key: Column | str,
    at: Column,
    dim: DataFrame,
    dim_key: str,
    valid_from: str,
    valid_to: str,
    payload: Mapping[str, str],
    matched_flag: str | None = None,
    unique_points: bool = False,
) -> DataFrame:
    """Left lookup: every fact row is kept once, with the payload of the
    version of its key valid at ``at`` (NULLs when none, or when the key or
    point is NULL). ``payload`` maps output names to dimension columns.

    ``unique_points`` declares that the facts hold at most one row per
    (key, point), as pre-aggregated facts do; the facts then go through the
    sort themselves, which saves computing them twice and the join back."""
    key_col = F.col(key) if isinstance(key, str) else key
    if unique_points:
        return _lookup_unique(facts, key_col, at, dim, dim_key, valid_from, valid_to, payload, matched_flag)
    tagged = facts.withColumn("_fk", key_col).withColumn("_fat", at)
    points = (
        tagged.where(F.col("_fk").isNotNull() & F.col("_fat").isNotNull())
        .select(F.col("_fk").alias("_k"), F.col("_fat").alias("_at"))
        .distinct()
    )
    resolved = resolve_points(points, dim, dim_key, valid_from, valid_to, payload)
    joined = tagged.join(
        resolved, (F.col("_fk") == F.col("_k")) & (F.col("_fat") == F.col("_at")), "left"
    )
    out = joined.drop("_fk", "_fat", "_k", "_at")
    if matched_flag:
        out = out.withColumn(matched_flag, F.coalesce(F.col("_hit_found"), F.lit(False)))
    return out.drop("_hit_found")


def _lookup_unique(facts, key_col, at, dim, dim_key, valid_from, valid_to, payload, matched_flag):
    fields = [F.col(valid_to).alias("_to"), *[F.col(src).alias(out) for out, src in payload.items()]]
    versions = dim.where(F.col(dim_key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(dim_key).alias("_k"), F.col(valid_from).alias("_at"), F.lit(0).alias("_side"), F.struct(*fields).alias("_v")
    )
    fact_type = F.struct(*[F.col(c) for c in facts.columns])
    probes = facts.select(key_col.alias("_k"), at.alias("_at"), F.lit(1).alias("_side"), fact_type.alias("_f"))
    empty_v = F.lit(None).cast(versions.schema["_v"].dataType)
    empty_f = F.lit(None).cast(probes.schema["_f"].dataType)
    running = Window.partitionBy("_k").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = probes.withColumn("_v", empty_v).unionByName(versions.withColumn("_f", empty_f))
    hit = F.last("_v", ignorenulls=True).over(running)
    found = merged.withColumn("_hit", hit).where(F.col("_side") == 1)
    ok = F.col("_at").isNotNull() & (F.col("_hit._to") >= F.col("_at"))
    out = found.select(
        *[F.col(f"_f.{c}").alias(c) for c in facts.columns],
        *[F.when(ok, F.col(f"_hit.{name}")).alias(name) for name in payload],
        F.coalesce(ok, F.lit(False)).alias("_hit_found"),
    )
    if matched_flag:
        out = out.withColumn(matched_flag, F.col("_hit_found"))
    return out.drop("_hit_found")
