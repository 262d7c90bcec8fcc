"""Order lines, web sales, carts and cohorts on rows made up for the tests, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import cohorts, order_lines, sales, silver, webshop
from tests import fixtures as fx

T, D = dt.datetime, dt.date


def test_order_lines_have_the_cost_of_their_day(spark):
    costs = fx.catalog(spark).withColumn("unit_cost", F.when(F.col("category") == "books", 10.5).when(F.col("category") == "toys", 2.0))
    lines = order_lines.fact_order_lines(fx.feed(spark), fx.fx(spark), silver.dim_product(costs)).collect()
    found = {(r.order_id, r.sku): (r.category, r.line_usd, r.margin_usd) for r in lines}
    assert len(lines) == 7 and found[1, "S1"] == ("books", Decimal(60), Decimal(39))
    assert found[1, "S2"] == (None, Decimal(40), None)  # sold before its first snapshot
    assert found[2, "S1"] == ("books", Decimal(55), Decimal("44.5"))
    assert found[4, "S1"] == ("toys", Decimal(30), Decimal(24)) and found[3, "S2"] == ("home", None, None)
    per_day = {(r.date, r.sku): r.gmv_usd for r in sales.sku_daily_units(fx.feed(spark), fx.fx(spark)).collect()}
    assert per_day[D(2024, 1, 4), "S1"] == found[1, "S1"][1] + found[2, "S1"][1]


def test_revenue_shows_once_per_order_however_many_purchases_led_to_it(spark):
    orders = silver.fact_orders(fx.feed(spark), fx.fx(spark))
    ties = [("e4", 1), ("e4", 1), ("e7", 1), ("e7", 2), ("e5", 99), ("zz", 4), (None, 4), ("e5", None), ("e1", 4)]  # e1 is a page view
    found = webshop.reconcile_web_sales(silver.fact_web_events(fx.events(spark)), orders, spark.createDataFrame(ties, "event_id string, order_id long")).collect()
    rows = {(r.event_id, r.order_id): r.gmv_usd for r in found}
    assert len(found) == len(rows) == 9
    assert rows["e7", 1] == 100 and rows["e4", 1] is None and rows["e7", 2] == 55 and rows["e5", None] is None
    assert {i for e, i in rows if e is None} == {3, 4, 5, 6, 7}
    assert sum(v or 0 for v in rows.values()) == orders.agg(F.sum("total_amount_usd")).first()[0]


def test_carts_are_abandoned_until_ordered_by_the_same_customer(spark):
    cart = lambda i, customer, ts, sku, event="add_to_cart": (f"c{i}", ts, customer, event, sku, None, D(2024, 1, 9))
    events = spark.createDataFrame([
        cart(1, "C1", "2024-01-04T09:00:00Z", "S1"), cart(2, "C1", "2024-01-04T09:30:00Z", "S2"), cart(3, "C1", "2024-01-06T10:00:00Z", "S2"),
        cart(4, "C2", "2024-01-04T09:00:00Z", "S1"), cart(5, "C1", "2024-01-08T09:00:00Z", "S1"), cart(6, None, "2024-01-08T09:00:00Z", "S1"),
        cart(7, "C1", "2023-12-01T09:00:00Z", "S9"), cart(8, "C1", "2024-01-08T09:00:00Z", "S8", "Add_to_cart"),
    ], fx.EVENT_SCHEMA)
    found = lambda rows: sorted(map(tuple, webshop.abandoned_carts(silver.fact_web_events(rows), fx.feed(spark), fx.AS_OF).collect()))
    assert found(events) == [("C1", "S1", 2, T(2024, 1, 8, 9)), ("C1", "S2", 2, T(2024, 1, 6, 10)), ("C2", "S1", 1, T(2024, 1, 4, 9))]
    assert found(events.where("event_id IN ('c1', 'c2')")) == []  # ordered later that day, and on the 6th


def test_cohorts_start_on_the_monday_of_the_first_order(spark):
    rows = [("a", 7), ("a", 8), ("a", 8), ("a", 22), ("b", 1), ("c", 14), (None, 14)]
    orders = spark.createDataFrame([(c, T(2024, 1, d), "paid", Decimal(10)) for c, d in rows], "customer_id string, order_ts timestamp, status string, total_amount_usd decimal(38,9)")
    orders = orders.unionByName(orders.where("customer_id = 'b'").withColumn("status", F.lit("cancelled")).withColumn("order_ts", F.col("order_ts") + F.expr("INTERVAL 7 DAYS")))
    found = sorted(map(tuple, cohorts.weekly_retention(orders).collect()))
    first, second = D(2024, 1, 1), D(2024, 1, 8)
    assert found == [(first, 0, 2, 1.0, 20), (first, 1, 1, 0.5, 20), (first, 3, 1, 0.5, 10), (second, 0, 1, 1.0, 10)]


def test_churn_counts_direct_steps_from_active_to_blocked(spark):
    at = lambda d, hour=0: f"2024-01-0{d}T{hour:02}:00:00Z"
    steps = [("a", "active", at(1)), ("a", "blocked", at(2)), ("a", "active", at(2, 5)), ("a", "blocked", at(2, 9)), ("b", "blocked", at(2)), ("c", "active", at(1)),
             ("c", None, at(2)), ("c", "blocked", at(3)), ("d", "active", at(1)), ("d", "blocked", at(3)), ("d", "blocked", at(3)), ("d", "active", at(4)), ("d", "blocked", at(4))]
    feed = spark.createDataFrame([fx.customer(c, s, "DE", ts) for c, s, ts in steps], fx.FEED_SCHEMA)
    assert sorted(map(tuple, cohorts.customer_churn_by_status_change(feed).collect())) == [(D(2024, 1, 2), 1), (D(2024, 1, 3), 1)]
