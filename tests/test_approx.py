"""Approximate statistics stay within their stated error of exact answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import utc_day
from ledgerloom.plans import events, silver
from ledgerloom.sources.raw import RawTables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    folder = os.path.join(data_root(), request.param)
    return RawTables(spark, folder).web_events()


def test_daily_active_customers(raw):
    fact = silver.fact_web_events(raw)
    got = {r.date: r for r in events.approx_daily_active_customers(fact).collect()}
    exact = fact.groupBy(utc_day("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("n")
    )
    for r in exact.collect():
        est = got[r.date]
        assert est.events == r.events
        if r.n < 100:
            assert est.active_customers == r.n
        else:
            assert abs(est.active_customers - r.n) <= 0.05 * r.n


def test_delay_percentiles(raw):
    fact = silver.fact_web_events_v2(raw)
    got = {r.date: r for r in events.approx_delay_percentiles(fact).collect()}
    delays = fact.where(F.col("delay_h").isNotNull()).select(utc_day("ts").alias("date"), "delay_h").toPandas()
    assert set(got) == set(delays["date"].unique())
    for day, group in delays.groupby("date", dropna=False):
        values = np.sort(group["delay_h"].to_numpy())
        row = got[day]
        assert row.events == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.quantile(values, max(q - 0.01, 0), method="inverted_cdf")
            hi = np.quantile(values, min(q + 0.01, 1), method="inverted_cdf")
            assert lo <= v <= hi


def test_top_viewed_skus(raw):
    fact = silver.fact_web_events(raw)
    got = events.approx_top_viewed_skus(fact).collect()
    cutoff = F.timestamp_seconds(F.lit(1714435200 - 14 * 86400))
    views = fact.where((F.col("event") == "page_view") & F.col("sku").isNotNull() & (F.col("ts") >= cutoff))
    exact = {r.sku: r["count"] for r in views.groupBy("sku").count().collect()}
    n = sum(exact.values())
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.views - exact[r.sku]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    listed = {r.sku for r in got}
    assert all(sku in listed for sku, c in exact.items() if c > kth + 0.002 * n)
