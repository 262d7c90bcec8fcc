"""Aggregation helpers: funnel stages, ratios and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_exactly

# Funnel stages: output column and the exact event name counted for it.
FUNNEL_STAGES = (
    ("page_views", "page_view"),
    ("add_to_cart", "add_to_cart"),
    ("checkout_start", "checkout_start"),
    ("purchase", "purchase"),
)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def stage_counts(event: str = "event", absent_as_null: bool = True) -> list[Column]:
    """One count per funnel stage; a stage with no rows is NULL or 0."""
    out = []
    for name, value in FUNNEL_STAGES:
        n = F.count_if(is_exactly(event, value))
        out.append((F.nullif(n, F.lit(0)) if absent_as_null else n).alias(name))
    return out


def funnel_rates(df: DataFrame) -> DataFrame:
    """Adds add-to-cart and conversion rates over page views."""
    return df.withColumn("add_to_cart_rate", ratio("add_to_cart", "page_views")).withColumn(
        "conversion_rate", ratio("purchase", "page_views")
    )


def top_k(df: DataFrame, metric: str, k: int, tiebreak: Sequence[Column]) -> DataFrame:
    """The k rows with the largest ``metric`` (NULL last), ties broken by
    ``tiebreak``. Planned as a per-partition top-k and a final merge."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *tiebreak).limit(k)
