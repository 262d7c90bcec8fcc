"""Repairing the feed after an upload was restarted and sent lines twice.

An order or customer row is unique within its file, so equal ones are repeats. Two
equal items can be right: their number is divided by how often their order was sent.
Only files with repeats are rewritten, and only the order days that their
repeats touched are restated.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions import is_exactly, utc_day
from ledgerloom.operators.feed import order_rows
from ledgerloom.plans import corrections, silver, warehouse
from ledgerloom.session import prepare
from ledgerloom.sources import batches, bronze, staging

OPEN_DAYS = "days to restate"


def files_with_repeats(feed: DataFrame, file_column: str) -> DataFrame:
    """The files in which an order or customer row seems to occur twice.

    Rows are compared by hash, which moves few bytes; a chance match only makes
    :func:`line_counts` look at a file without repeats."""
    once = feed.where(F.col("table").isin(schemas.ORDERS, schemas.CUSTOMERS))
    line = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in feed.columns if c != file_column])
    return once.groupBy(file_column, line.alias("line")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(file_column).distinct()


def line_counts(feed: DataFrame, file_column: str) -> DataFrame:
    """The distinct rows of each file with ``sent``, how often they occur, and
    ``kept``, how often they should."""
    sent = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("sent"))
    is_order, is_item = is_exactly("table", schemas.ORDERS), is_exactly("table", schemas.ORDER_ITEMS)
    uploads = sent.where(is_order & (F.col("sent") > 1)).groupBy(file_column, "order_id").agg(F.max("sent").alias("uploads"))
    kept = (
        F.when(is_order | is_exactly("table", schemas.CUSTOMERS), F.lit(1))
        .when(is_item, F.ceil(F.col("sent") / F.coalesce("uploads", F.lit(1))))
        .otherwise(F.col("sent"))
    )
    return sent.join(uploads, [file_column, "order_id"], "left").select(*feed.columns, "sent", kept.cast("long").alias("kept"))


def _stored_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    fields = [f for f in spark.read.parquet(feed_dir).schema if f.name != bronze.FILE_COLUMN]
    return spark.read.schema(T.StructType([*fields, T.StructField(bronze.FILE_COLUMN, T.StringType())])).parquet(feed_dir)


def _touched_days(feed: DataFrame, counts: DataFrame) -> set:
    """Days of the orders that lose a row or an item; ``None`` for orders without a time."""
    removed = counts.where("kept < sent")
    own = order_rows(removed).select("order_ts")
    shared = order_rows(feed).join(removed.select("order_id").distinct(), "order_id", "left_semi").select("order_ts")
    return {r[0] for r in own.union(shared).select(utc_day("order_ts")).distinct().collect()}  # calendar days


def repair_double_upload(spark: SparkSession, feed_dir: str, fx: DataFrame, warehouse_dir: str) -> DataFrame:
    """Removes repeated lines from the bronze feed in ``feed_dir`` and restates
    the orders fact and daily metrics where they counted; returns the orders fact.

    The days to restate are noted before the feed changes and cleared at the
    end, so a run that stopped is completed by the next. Without repeats nothing is
    written. A landed file that is loaded again brings its repeats back.
    """
    prepare(spark)
    log = f"{feed_dir.rstrip('/')}_repairs"
    staging.finish(spark, feed_dir, [bronze.FILE_COLUMN])
    days = {d and dt.date.fromisoformat(d) for d in json.loads(batches.notes(spark, log).get(OPEN_DAYS, "[]"))}

    feed = _stored_feed(spark, feed_dir)
    files = [r[0] for r in files_with_repeats(feed, bronze.FILE_COLUMN).collect()]  # file names
    if files:
        counts = line_counts(feed.where(F.col(bronze.FILE_COLUMN).isin(files)), bronze.FILE_COLUMN)
        days |= _touched_days(feed, counts)
        batches.note(spark, log, {OPEN_DAYS: json.dumps([d and d.isoformat() for d in days])})
        repeated = F.explode(F.sequence(F.lit(1), F.col("kept")))
        staging.replace_partitions(counts.select("*", repeated).select(*feed.columns), feed_dir, [bronze.FILE_COLUMN])
    if days:
        corrections.finish_restatement(spark, warehouse_dir)
        orders = silver.fact_orders(_stored_feed(spark, feed_dir), fx)
        corrections.restate_days(spark, warehouse_dir, orders.where(corrections.on_days("order_ts", days)), days)
        batches.note(spark, log, {OPEN_DAYS: "[]"})
    return warehouse.read_warehouse_table(spark, warehouse_dir, "fact_orders")
