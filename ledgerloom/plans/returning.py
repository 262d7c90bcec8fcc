"""Chance that a customer orders again soon, to choose whom to win back.

A logistic regression learns from the last days before the run instant, which are
over: who had ordered before them, and who ordered in them. The same measures,
taken up to the run instant, then give the chances for the days to come.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.feed import order_rows
from ledgerloom.plans import params
from ledgerloom.session import prepare
from ledgerloom.sources.raw import RawTables

RETURN_DAYS = 14
MEASURES = ("order_rate", "since_last")
DAY = 86400


def _habits(orders: DataFrame, until: int, days: int) -> DataFrame:
    """Per customer with an order before ``until`` (epoch seconds): orders per day
    since the first order of anyone, days since the last one, both as logarithms,
    and ``returned``, whether an order follows within ``days``."""
    past = F.col("at") < until
    per_customer = orders.where(F.col("at") < until + days * DAY).groupBy("customer_id").agg(
        F.count_if(past).alias("orders"), F.max(F.when(past, F.col("at"))).alias("last"), F.max((~past).cast("double")).alias("returned")
    ).where("orders > 0")
    history = F.greatest((F.lit(until) - F.lit(orders.agg(F.min("at")).scalar())) / DAY, F.lit(1.0))
    return per_customer.select("customer_id", F.log(F.col("orders") / history).alias("order_rate"), F.log1p((until - F.col("last")) / DAY).alias("since_last"), "returned")


def predict_returning_customers(orders: DataFrame, as_of: str, days: int = RETURN_DAYS) -> DataFrame:
    """``customer_id`` and ``probability`` of an order within ``days`` from ``as_of``
    (UTC) on, for each customer with an order before.

    ``orders`` has ``customer_id`` and ``order_ts``; rows without either are left
    out, and nothing from ``as_of`` on is used. If all orders are younger than
    ``days``, nobody's return was ever seen, and every chance is one half.
    """
    now = orders.sparkSession.sql("SELECT unix_seconds(CAST(:at AS TIMESTAMP))", {"at": f"{as_of}+00:00"}).first()[0]
    known = orders.select("customer_id", F.unix_seconds("order_ts").alias("at")).where(F.col("customer_id").isNotNull() & (F.col("at") < now))
    measured = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    seen = measured.transform(_habits(known, now - days * DAY, days)).select("measures", "returned")
    current = measured.transform(_habits(known, now, days))
    if seen.isEmpty():
        return current.select("customer_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(featuresCol="measures", labelCol="returned").fit(seen)
    return model.transform(current).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def predict_returning_customers_from_raw(spark: SparkSession, raw_dir: str, as_of: str = params.DEFAULT_RETURN_AS_OF) -> DataFrame:
    """The chances over the raw feed's orders."""
    return predict_returning_customers(order_rows(RawTables(prepare(spark), raw_dir).feed()), as_of)
