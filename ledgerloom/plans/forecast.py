"""Forecasts of units per product and day, to plan stock.

Sales have a weekly rhythm that single products show only faintly. A product's
forecast for a weekday is therefore drawn from its own sales on that weekday
towards its mean daily units times the rhythm of the whole shop. The shop's
rhythm is trusted only as far as weekdays differ by more than the same weekday
does from week to week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import params, sales
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

HORIZON_DAYS = 7
HISTORY_WEEKS = 4
#: The shop's rhythm counts as much as so many weeks of a product's own sales.
SHARED_WEEKS = 100


def shop_rhythm(recent: DataFrame, weeks: int) -> DataFrame:
    """One row with ``rhythm``, an array: how each day of the week (``day``, from
    0) compares with the shop's mean day. ``recent`` has the last ``weeks``."""
    daily = recent.groupBy("date", "day").agg(F.sum("units").cast("double").alias("total"))
    day = [F.coalesce(F.sum(F.when(F.col("day") == d, F.col("total"))), F.lit(0.0)) / weeks for d in range(7)]
    row = daily.agg(F.array(*day).alias("means"), F.coalesce(F.sum(F.col("total") * F.col("total")), F.lit(0.0)).alias("squares"))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    row = row.withColumn("mean", total("means") / 7).withColumn("mean_squares", total(F.transform("means", lambda m: m * m)))
    chance = (F.col("squares") - weeks * F.col("mean_squares")) / (7 * (weeks - 1) * weeks)  # variance of a weekday's mean by chance alone
    between = (F.col("mean_squares") - 7 * F.col("mean") * F.col("mean")) / 6
    row = row.withColumn("trust", F.greatest(F.lit(0.0), F.coalesce(1 - F.try_divide(chance, between), F.lit(0.0))))
    return row.select(F.transform("means", lambda m: 1 + F.col("trust") * (F.coalesce(F.try_divide(m, F.col("mean")), F.lit(1.0)) - 1)).alias("rhythm"))


def forecast_sku_demand(units: DataFrame, as_of: str, weeks: int = HISTORY_WEEKS, shared_weeks: float = SHARED_WEEKS) -> DataFrame:
    """Expected units per SKU for each of the seven days from ``as_of`` on.

    ``units`` has ``date``, ``sku`` and ``units``; a missing day or NULL units
    count as none, rows without a date or SKU are left out, and nothing from
    ``as_of`` on is used. Every SKU sold before gets a forecast, 0 if it did not
    sell within the last ``weeks`` (two at least).
    """
    first = F.lit(as_of).cast("date")
    start = F.date_sub(first, 7 * weeks)
    # days of the week are counted from that of ``as_of``
    past = units.where(F.col("sku").isNotNull() & (F.col("date") < first)).select(
        "sku", "date", F.coalesce("units", F.lit(0)).alias("units"), F.when(F.col("date") >= start, F.date_diff("date", start) % 7).alias("day")
    )
    sold = past.groupBy("sku").agg(F.array(*[F.coalesce(F.sum(F.when(F.col("day") == d, F.col("units"))), F.lit(0)) for d in range(7)]).alias("sold"))
    rhythm = shop_rhythm(past.where(F.col("day").isNotNull()), weeks).scalar()

    ahead = sold.select("sku", "sold", rhythm.alias("rhythm"), F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))).alias("ahead"))
    mean = F.aggregate("sold", F.lit(0).cast("long"), lambda a, x: a + x) / F.lit(7.0 * weeks)
    expected = (F.col("sold")[F.col("ahead")] + shared_weeks * mean * F.col("rhythm")[F.col("ahead")]) / F.lit(weeks + shared_weeks)
    return ahead.select("sku", F.date_add(first, F.col("ahead")).alias("date"), expected.alias("units_forecast"))


def forecast_error(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """One row: the sum of squared errors of a forecast against the units sold
    on its days, and the same for forecasting each SKU's daily mean of the 28
    days before."""
    first = forecast.agg(F.min("date")).scalar()
    sold = units.select("sku", "date", F.coalesce("units", F.lit(0)).alias("sold"))
    before = sold.where((F.col("date") < first) & (F.col("date") >= F.date_sub(first, 28)))
    flat = before.groupBy("sku").agg((F.sum("sold") / F.lit(28.0)).alias("flat"))
    compared = forecast.join(sold, ["sku", "date"], "left").join(flat, "sku", "left")
    error = lambda guess: F.sum(F.pow(F.coalesce(F.col(guess), F.lit(0.0)) - F.coalesce("sold", F.lit(0)), 2))
    return compared.agg(error("units_forecast").alias("forecast_error"), error("flat").alias("flat_error"))


def forecast_sku_demand_from_raw(spark: SparkSession, raw_dir: str, as_of: str = params.DEFAULT_FORECAST_DAY) -> DataFrame:
    """The forecast over the raw tables."""
    raw = RawTables(prepare(spark), raw_dir)
    return forecast_sku_demand(sales.sku_daily_units(raw.feed(), raw.fx_rates()), as_of)
