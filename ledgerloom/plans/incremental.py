"""Incremental maintenance: merging batches into the history dimensions and
appending feed files to the orders fact.

Both keep their table in a fixed folder partitioned so that a batch touches
only some partitions, and both recompute those partitions whole from their
current content plus the batch. The recomputation is deterministic and
idempotent (applying a batch twice gives the same rows), so a stop at any
point followed by a rerun of the same batch reaches the same state. Results
are written whole before they replace exactly the partitions that have rows, and
a replacement that stopped half-way is finished before the table is read again.
Processed batch ids are recorded, so a batch seen again is skipped.

Dimensions are partitioned by a hash bucket of their key: a merge reads and
rewrites only the buckets of the keys it carries and rebuilds the versions
of those keys with the same SCD2 rules as a full build, so the result equals
the full build whatever the grouping or order of the batches.

The orders fact is partitioned by order day and source file, and per-file
item counts are kept in a side table partitioned by file. A batch writes its
own files' partitions and rewrites only the partitions holding earlier
orders whose ids gained items.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions import OPEN_END_DATE, OPEN_END_TIMESTAMP, utc_day
from ledgerloom.operators.currency import to_usd
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.feed import customer_rows, item_rows, order_rows
from ledgerloom.operators.joins import daily_rates, join_daily_rate
from ledgerloom.operators.scd2 import scd2
from ledgerloom.plans import silver
from ledgerloom.sources import batches, staging

DEFAULT_BUCKETS = 64
BUCKET = "_bucket"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_scd2(
    spark: SparkSession,
    state_dir: str,
    versions: DataFrame,
    schema: T.StructType,
    key: str,
    valid_from: str,
    payload: Sequence[str],
    close: Callable[[Column], Column],
    open_end: Column,
    batch_id: str,
    buckets: int = DEFAULT_BUCKETS,
    time_bucket: Column | None = None,
) -> bool:
    """Merges new versions (key, valid_from, payload...) into a stored SCD2
    table; returns False when the batch was already merged. ``time_bucket``
    splits each key's history for the version ordering, as in :func:`scd2`."""
    log = f"{state_dir}/_batches"
    if batch_id in batches.processed(spark, log):
        return False
    table = f"{state_dir}/table"
    staging.finish(spark, table, [BUCKET])
    cols = [key, valid_from, *payload]
    incoming = versions.select(*cols).withColumn(BUCKET, _bucket_of(key, buckets))
    touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
    if touched:
        stored_schema = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
        if _exists(spark, table):
            current = spark.read.schema(stored_schema).parquet(table).where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET)
            candidates = current.unionByName(incoming)
        else:
            candidates = incoming
        merged = keep_first(candidates.drop(BUCKET), [key, valid_from], list(payload))
        rebuilt = scd2(merged, key, valid_from, close, open_end, time_bucket).select(*schema.fieldNames())
        rebuilt = rebuilt.withColumn(BUCKET, _bucket_of(key, buckets))
        staging.replace_partitions(rebuilt, table, [BUCKET])
    batches.record(spark, log, [batch_id])
    return True


def read_scd2(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The merged dimension, without its bucket column; empty before any merge."""
    table = f"{state_dir}/table"
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    stored = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
    return spark.read.schema(stored).parquet(table).select(*schema.fieldNames())


def merge_customer_batch(spark: SparkSession, state_dir: str, feed_batch: DataFrame, batch_id: str, buckets: int = DEFAULT_BUCKETS) -> bool:
    """Merges the customer rows of a batch of feed rows into the customer dimension."""
    versions = (
        customer_rows(feed_batch)
        .where(F.col("customer_id").isNotNull() & F.col("op_ts").isNotNull())
        .select("customer_id", F.col("op_ts").alias("valid_from"), "status", "country")
    )
    return merge_scd2(
        spark, state_dir, versions, schemas.DIM_CUSTOMER, "customer_id", "valid_from", ["status", "country"],
        lambda nxt: nxt - F.expr("INTERVAL 1 SECOND"), F.lit(OPEN_END_TIMESTAMP).cast("timestamp"), batch_id, buckets,
        utc_day("valid_from"),
    )


def merge_product_batch(spark: SparkSession, state_dir: str, catalog_batch: DataFrame, batch_id: str, buckets: int = DEFAULT_BUCKETS) -> bool:
    """Merges a batch of catalog snapshot rows into the product dimension."""
    versions = silver.product_versions(catalog_batch)
    return merge_scd2(
        spark, state_dir, versions, schemas.DIM_PRODUCT, "sku", "valid_from",
        ["title", "category", "unit_cost", "active_flag"],
        lambda nxt: F.date_sub(nxt, 1), F.lit(OPEN_END_DATE).cast("date"), batch_id, buckets,
        F.trunc("valid_from", "month"),
    )


# ---------------------------------------------------------------- orders fact

FACT_PARTITIONS = ["order_date", "src_file"]


def append_orders_batch(spark: SparkSession, state_dir: str, feed_batch: DataFrame, fx: DataFrame) -> list[str]:
    """Appends the files of a batch of feed rows to the orders fact and
    updates the item counts of stored orders whose ids gained items.
    Returns the files applied (files already applied are skipped)."""
    log, fact, counts_dir = f"{state_dir}/_batches", f"{state_dir}/fact", f"{state_dir}/item_counts"
    done = batches.processed(spark, log)
    files = sorted(r[0] for r in feed_batch.select("src_file").distinct().collect() if r[0] not in done)
    if not files:
        return []
    batch = feed_batch.where(F.col("src_file").isin(files))

    # Per-file item counts: replacing a file's partition is idempotent.
    items = item_rows(batch).where(F.col("order_id").isNotNull())
    file_counts = items.groupBy("src_file", "order_id").agg(F.count(F.lit(1)).alias("items"))
    staging.finish(spark, counts_dir, ["src_file"])
    staging.finish(spark, fact, FACT_PARTITIONS)
    staging.replace_partitions(file_counts, counts_dir, ["src_file"])
    counts_schema = T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("items", T.LongType()), T.StructField("src_file", T.StringType())
    ])
    all_counts = spark.read.schema(counts_schema).parquet(counts_dir)

    new_orders = order_rows(batch).withColumnRenamed("total_amount", "total_amount_source")
    gained = items.select("order_id").distinct()
    wanted = gained.unionByName(new_orders.select("order_id").where(F.col("order_id").isNotNull())).distinct()
    totals = all_counts.join(wanted, "order_id", "left_semi").groupBy("order_id").agg(F.sum("items").alias("item_count"))

    stored_schema = T.StructType(
        schemas.FACT_ORDERS.fields + [T.StructField("order_date", T.DateType()), T.StructField("src_file", T.StringType())]
    )
    parts = []
    priced = join_daily_rate(new_orders, daily_rates(fx), "order_ts")
    fresh = priced.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_ts", "status",
        F.coalesce(F.col("item_count"), F.lit(0).cast("long")).alias("item_count"),
        "currency", "total_amount_source",
        to_usd("total_amount_source", "currency", "eur_usd").alias("total_amount_usd"),
        utc_day("order_ts").alias("order_date"), "src_file",
    )
    parts.append(fresh)
    if _exists(spark, fact):
        stored = spark.read.schema(stored_schema).parquet(fact).where(~F.col("src_file").isin(files))
        touched = stored.join(gained, "order_id", "left_semi").select("src_file", F.col("order_date").alias("_day")).distinct()
        sources = [r[0] for r in touched.select("src_file").distinct().collect()]
        if sources:
            # files are pruned when the scan is planned, their days by the join
            same = (stored["src_file"] == touched["src_file"]) & F.col("order_date").eqNullSafe(F.col("_day"))
            old = stored.where(F.col("src_file").isin(sources)).join(touched, same, "left_semi")
            updated = old.join(totals.withColumnRenamed("item_count", "_new_count"), "order_id", "left").select(
                *[F.coalesce("_new_count", "item_count").alias(c) if c == "item_count" else F.col(c) for c in stored_schema.fieldNames()]
            )
            parts.append(updated)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    staging.replace_partitions(out, fact, FACT_PARTITIONS)
    batches.record(spark, log, files)
    return files


def read_orders_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The incrementally maintained orders fact, in its output columns."""
    stored = T.StructType(
        schemas.FACT_ORDERS.fields + [T.StructField("order_date", T.DateType()), T.StructField("src_file", T.StringType())]
    )
    path = f"{state_dir}/fact"
    if not _exists(spark, path):
        return spark.createDataFrame([], schemas.FACT_ORDERS)
    return spark.read.schema(stored).parquet(path).select(*schemas.FACT_ORDERS.fieldNames())
