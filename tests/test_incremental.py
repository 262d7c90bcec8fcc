"""Incremental maintenance equals the full build whatever the batch order."""

import pathlib
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans import incremental, silver
from tests import fixtures as fx


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dimension_merges_in_reverse_order_with_a_repeat(spark):
    feed = fx.feed(spark, [
        fx.customer("C1", "active", "FR", "2024-01-04T12:30:00+00:00"),
        fx.customer("C3", "blocked", "NO", "2024-01-02T00:00:00.250+00:00"),
        fx.customer("C3", "active", "NO", "2024-01-02T00:00:00.750+00:00"),
    ])
    catalog = fx.catalog(spark)
    batch = F.concat(
        F.lit("b"),
        (F.coalesce(F.col("order_id"), F.lit(0)) % 3).cast("string"),
        F.coalesce(F.substring("op_ts", 9, 2), F.lit("none")),
    )
    with_batch = feed.withColumn("src_file", batch)
    state = tempfile.mkdtemp(prefix="ledgerloom-test-")
    batch_ids = sorted((r[0] for r in with_batch.select("src_file").distinct().collect()), reverse=True)
    for bid in batch_ids + batch_ids[:1]:
        incremental.merge_customer_batch(spark, state, with_batch.where(F.col("src_file") == bid), bid, buckets=4)
    assert bag(incremental.read_scd2(spark, state, schemas.DIM_CUSTOMER)) == bag(silver.dim_customer(feed))

    pstate = tempfile.mkdtemp(prefix="ledgerloom-test-")
    for day in ["2024-01-07", "2024-01-04", "2024-01-05", "2024-01-04"]:
        incremental.merge_product_batch(spark, pstate, catalog.where(F.col("snapshot_date") == day), day, buckets=2)
    assert bag(incremental.read_scd2(spark, pstate, schemas.DIM_PRODUCT)) == bag(silver.dim_product(catalog))


def test_orders_fact_counts_items_that_arrive_in_other_files(spark):
    feed = fx.feed(spark, [
        fx.item(1, "S9", 1, 1.0),
        fx.item(3, "S9", 2, 2.0),
        fx.order(1, "2024-01-08 10:00:00", "paid", "USD", 5.0),
    ])
    files = F.when(F.col("table") == "orders", F.concat(F.lit("f"), F.col("order_id") % 2)).otherwise(
        F.concat(F.lit("f"), (F.coalesce(F.col("order_id"), F.lit(0)) + 1) % 3)
    )
    split = feed.withColumn("src_file", files)
    rates = fx.fx(spark)
    state = tempfile.mkdtemp(prefix="ledgerloom-test-")
    names = sorted(r[0] for r in split.select("src_file").distinct().collect())
    for group in [names[-1:], names[:1], names, names[1:2]]:
        incremental.append_orders_batch(spark, state, split.where(F.col("src_file").isin(group)), rates)
    assert bag(incremental.read_orders_fact(spark, state)) == bag(silver.fact_orders(feed, rates))


class Stop(Exception):
    """Stands for a job stopped between writing its table and recording its batch."""


def test_restart_after_a_stop_before_the_batch_log(spark, monkeypatch):
    from ledgerloom.sources import batches

    feed = fx.feed(spark)
    rates = fx.fx(spark)
    late = (F.col("table") == "order_items") | (F.col("op_ts") >= F.lit("2024-01-03"))
    split = feed.withColumn("src_file", F.when(late, F.lit("late")).otherwise(F.lit("early")))
    record = batches.record
    calls = {"n": 0}

    def record_or_stop(spark_, log_dir, ids):
        calls["n"] += 1
        if calls["n"] == 2:
            raise Stop()
        return record(spark_, log_dir, ids)

    monkeypatch.setattr(batches, "record", record_or_stop)
    cstate, ostate = tempfile.mkdtemp(prefix="ledgerloom-test-"), tempfile.mkdtemp(prefix="ledgerloom-test-")

    incremental.merge_customer_batch(spark, cstate, split.where(F.col("src_file") == "early"), "early", buckets=2)
    try:
        incremental.merge_customer_batch(spark, cstate, split.where(F.col("src_file") == "late"), "late", buckets=2)
    except Stop:
        pass
    incremental.merge_customer_batch(spark, cstate, split.where(F.col("src_file") == "late"), "late", buckets=2)
    assert bag(incremental.read_scd2(spark, cstate, schemas.DIM_CUSTOMER)) == bag(silver.dim_customer(feed))

    calls["n"] = 0
    incremental.append_orders_batch(spark, ostate, split.where(F.col("src_file") == "early"), rates)
    try:
        incremental.append_orders_batch(spark, ostate, split.where(F.col("src_file") == "late"), rates)
    except Stop:
        pass
    assert incremental.append_orders_batch(spark, ostate, split, rates) == ["late"]
    assert bag(incremental.read_orders_fact(spark, ostate)) == bag(silver.fact_orders(feed, rates))
