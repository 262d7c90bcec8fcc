"""Erasing customers from the stored raw and warehouse tables.

Rows that describe a listed customer are deleted; in all other rows the customer
is cleared and the rest stays, so business totals do not change. Every stored
version of a table is rewritten, but only in the partitions that hold a listed
customer, and in a way that survives a stop. A run that stopped is completed by
running it again.

One customer can hold a tenth of a table, so stored rows are never sorted by
customer: they stream past a hash table of the listed ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.operators.joins import BROADCAST_ROW_LIMIT
from ledgerloom.plans import warehouse
from ledgerloom.session import prepare
from ledgerloom.sources import bronze, staging, tables

NOTHING, ALL = "false", "true"


@dataclass(frozen=True)
class Holding:
    """A stored table with customers: its folders, columns and partition
    column, and which rows describe a customer, as an SQL condition."""

    name: str
    folders: list[str]
    schema: T.StructType
    partition: str
    describes: str


def holdings(spark: SparkSession, warehouse_dir: str) -> list[Holding]:
    """The tables that hold customers, with all their stored versions."""
    file = T.StructField(bronze.FILE_COLUMN, T.StringType())
    raw = [
        ("opdb_feed", "opdb_raw", schemas.FEED_LINE, f"`table` = '{schemas.CUSTOMERS}'"),
        ("web_events", "web_events_raw_v2", schemas.EVENT_LINE_V2, NOTHING),
    ]
    found = [Holding(n, [warehouse.bronze_dir(warehouse_dir, t)], T.StructType([*s, file]), file.name, d) for n, t, s, d in raw]
    for name, describes in (("dim_customer", ALL), ("fact_orders", NOTHING), ("fact_web_events", NOTHING), ("fact_web_events_v2", NOTHING)):
        spec = warehouse.SPECS[name]
        found.append(Holding(name, tables.versions(spark, warehouse.table_dir(warehouse_dir, name)), spec.stored_schema, spec.day_column, describes))
    return found


def listed_customers(requests: DataFrame) -> DataFrame:
    """The ids to erase, kept for the whole run, as the side of a join that is
    hashed: whole in every task, or split over the tasks when there are many."""
    listed = requests.select("customer_id").dropna().distinct().persist()
    return listed.hint("broadcast" if listed.count() <= BROADCAST_ROW_LIMIT else "shuffle_hash")


def _erase(spark: SparkSession, folder: str, holding: Holding, listed: DataFrame) -> tuple[int, int]:
    """Rewrites one folder; returns how many rows were deleted and cleared."""
    column = holding.partition
    staging.finish(spark, folder, [column])
    stored = spark.read.schema(holding.schema).parquet(folder)
    describes = F.expr(holding.describes)
    found = stored.join(listed, "customer_id", "left_semi").groupBy(column).agg(F.count_if(describes).alias("deleted"), F.count(F.lit(1)).alias("all"))
    touched = found.collect()  # one row per partition
    if not touched:
        return 0, 0
    values = [r[0] for r in touched if r[0] is not None]
    within = F.col(column).isin(values) | (F.col(column).isNull() if len(values) < len(touched) else F.lit(False))
    marked = stored.where(within).join(listed.withColumn("_listed", F.lit(True)), "customer_id", "left")
    is_listed = F.col("_listed").isNotNull()
    kept = marked.where(~(is_listed & describes)).withColumn("customer_id", F.when(~is_listed, F.col("customer_id")))
    new = staging.Replacement(kept.select(*holding.schema.fieldNames()), folder, [column])
    left = {r[0] for r in new.rows.select(column).distinct().collect()}
    if left:
        new.apply()
    new.remove()
    tables.empty_partitions(spark, folder, holding.schema, column, sorted(set(values) - left))
    deleted = sum(r.deleted for r in touched)
    return deleted, sum(r["all"] for r in touched) - deleted


def erase_customers(spark: SparkSession, warehouse_dir: str, requests: DataFrame) -> DataFrame:
    """Erases the customers listed in ``requests`` (customer_id); returns, for
    the newest version of each table, how many rows were deleted and cleared.

    Landed files are not touched: a file that is loaded again brings its
    customers back. Folders named ``_pending`` that stopped jobs left in a table
    may hold copies of rows and have to be cleared by hand.
    """
    prepare(spark)
    listed = listed_customers(requests)
    counts = []
    for holding in holdings(spark, warehouse_dir):
        done = [_erase(spark, folder, holding, listed) for folder in holding.folders]
        counts.append((holding.name, *(done[0] if done else (0, 0))))
    listed.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows_deleted bigint, rows_cleared bigint")
