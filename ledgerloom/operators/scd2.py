"""Type-2 slowly changing dimensions from change logs and snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scd2(
    versions: DataFrame,
    key: str,
    valid_from: str,
    close: Callable[[Column], Column],
    open_end: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Adds ``valid_to`` and ``is_current`` to versions unique on (key, valid_from).

    Each version ends at ``close(next valid_from)`` of the same key, or at
    ``open_end`` for the last one, which is the current one. There is no change
    detection: an unchanged version is still a version.

    With ``bucket`` (a coarsening of ``valid_from`` that keeps its order, such
    as its day), the next version is found in two steps so that no task holds
    a whole key's history: first within each (key, bucket), then, for the last
    version of a bucket, the first version of the key's next non-empty bucket,
    found by a window over one row per (key, bucket).
    """
    if bucket is None:
        following = F.lead(F.col(valid_from)).over(Window.partitionBy(key).orderBy(valid_from))
        with_next = versions.withColumn("_next", following)
    else:
        tagged = versions.withColumn("_bucket", bucket)
        within = F.lead(F.col(valid_from)).over(Window.partitionBy(key, "_bucket").orderBy(valid_from))
        tagged = tagged.withColumn("_next_in_bucket", within)
        firsts = tagged.groupBy(key, "_bucket").agg(F.min(valid_from).alias("_first"))
        onward = firsts.select(
            key, "_bucket", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_next_bucket_first")
        )
        with_next = (
            tagged.join(onward, [key, "_bucket"], "left")
            .withColumn("_next", F.coalesce("_next_in_bucket", "_next_bucket_first"))
            .drop("_bucket", "_next_in_bucket", "_next_bucket_first")
        )
    return (
        with_next.withColumn("valid_to", F.coalesce(close(F.col("_next")), open_end))
        .withColumn("is_current", F.col("_next").isNull())
        .drop("_next")
    )
