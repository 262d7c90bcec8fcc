"""Expiring table versions and erasing customers, on the hand-made warehouse."""

import os
import tempfile

import pytest
from ledgerloom.plans import erasure, warehouse
from tests import fixtures as fx


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_rows_are_not_sorted_by_customer(spark, monkeypatch):
    stored = spark.range(100).selectExpr("'C1' AS customer_id", "id")
    for limit in (10, 0):  # a short list of customers, and one too long to be sent to every task
        monkeypatch.setattr(erasure, "BROADCAST_ROW_LIMIT", limit)
        listed = erasure.listed_customers(spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string"))
        for how in ("left_semi", "left"):
            joined = stored.join(listed, "customer_id", how)
            assert joined.count() == 100
            assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
