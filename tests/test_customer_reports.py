"""Visits, attribution, settling funnels, companions and forecasts on rows made up for the tests, worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import attribution, baskets, forecast, sales, sessions, settling
from ledgerloom.session import run_dir
from ledgerloom.sources.raw import RawTables
from tests import fixtures as fx
from tests.conftest import data_root

T, D = dt.datetime, dt.date
FACT = "event_id string, ts timestamp, customer_id string, event string, sku string, device string"


def fact(spark, rows):
    return spark.createDataFrame([(f"e{i}", ts, c, event, sku, "mobile") for i, (c, ts, event, sku) in enumerate(rows)], FACT)


def test_visits_end_after_a_pause_and_not_at_midnight(spark):
    at = lambda h, m, s=0, day=4: T(2024, 1, day, h, m, s)
    rows = [
        ("a", at(23, 50), "page_view", None), ("a", at(0, 20, day=5), "purchase", None), ("a", at(0, 50, 1, day=5), "page_view", None),
        ("a", at(0, 50, 1, day=5), "Purchase", None), ("a", at(1, 20, 1, day=5), "add_to_cart", None), ("A", at(23, 55), "checkout_start", None),
        (None, at(1, 0), "page_view", None), ("a", None, "page_view", None),
    ]
    found = sorted(map(tuple, sessions.build_sessions(fact(spark, rows)).collect()))
    assert found == [
        ("A", at(23, 55), at(23, 55), 1, 0, 0, 1, 0),
        ("a", at(23, 50), at(0, 20, day=5), 2, 1, 0, 0, 1),
        ("a", at(0, 50, 1, day=5), at(1, 20, 1, day=5), 3, 1, 1, 0, 0),
    ]
    assert sessions.build_sessions(fact(spark, rows[-2:])).count() == 0


def test_visits_are_stored_by_the_day_they_start(spark, tmp_path):
    rows = [("a", T(2024, 1, 4, 23, 50), "page_view", None), ("a", T(2024, 1, 5, 0, 10), "page_view", None)]
    folder = run_dir(spark, "visits")
    for expected in (2, 1):
        stored = sessions.warehouse.stored(sessions.build_sessions(fact(spark, rows[:expected])), folder, sessions.SESSIONS)
        assert stored.select("events").collect() == [(expected,)]
        assert all("session_date=2024-01-04" in f for f in stored.inputFiles())


def test_orders_take_the_last_event_before_them(spark):
    events = [
        ("a", T(2024, 1, 1, 8), "search", "S1"), ("a", T(2024, 1, 4, 10, 5), "page_view", "S2"), ("a", T(2024, 1, 4, 10, 30), "purchase", "S3"),
        ("b", T(2024, 1, 4, 10, 0), "page_view", "S4"), (None, T(2024, 1, 4, 9), "page_view", "S5"), ("c", None, "page_view", "S6"),
    ]
    orders = [
        (1, "a", T(2024, 1, 4, 10, 30), 5), (1, "a", T(2024, 1, 4, 10, 30), 5), (2, "a", T(2024, 1, 4, 10, 29, 59), 6), (3, "a", T(2024, 1, 4, 10, 4), 7),
        (4, "a", T(2024, 1, 1, 7, 59), 8), (5, "a", T(2024, 3, 1), 9), (6, None, T(2024, 1, 4, 12), None), (7, "a", None, 1), (8, "c", T(2024, 1, 5), 2),
        (9, "B", T(2024, 1, 5), 3),
    ]
    placed = spark.createDataFrame(
        [(i, c, ts, None if usd is None else Decimal(usd)) for i, c, ts, usd in orders], "order_id long, customer_id string, order_ts timestamp, total_amount_usd decimal(38,9)"
    )
    found = attribution.attribute_orders(placed, fact(spark, events)).collect()
    assert sorted((r.order_id, r.sku) for r in found if r.sku) == [(1, "S3"), (1, "S3"), (2, "S2"), (3, "S1"), (5, "S3")]
    assert len(found) == len(orders) and sum(r.total_amount_usd or 0 for r in found) == 46
    assert {r.touch_ts for r in found if r.order_id in (4, 6, 7, 8, 9)} == {None}
    (third,) = [r for r in found if r.order_id == 3]
    assert third.touch_ts == T(2024, 1, 1, 8) and third.event == "search"


def test_late_copies_move_published_figures(spark):
    day = lambda n: D(2024, 1, n)
    at = lambda n, hour: f"2024-01-0{n}T{hour}:00:00Z"
    rows = [
        ("v", at(4, 10), "page_view", day(4)), ("v", at(4, 10), "page_view", day(6)),  # re-sent: no change
        ("p", at(4, 11), "purchase", day(4)), ("p", at(2, 23), "purchase", day(5)),  # moves to day 2 on day 5
        ("w", at(4, 12), "page_view", day(5)),  # arrives a day late
        ("f", at(7, 12), "page_view", day(6)),  # from the future: known on its evening
        ("n", at(4, 13), "purchase", day(4)), ("n", None, "purchase", day(8)),  # loses its time
    ]
    frame = spark.createDataFrame([(i, ts, "c", e, None, None, d) for i, ts, e, d in rows], fx.EVENT_SCHEMA)
    found = {r.date.day: tuple(r)[1:] for r in settling.published_vs_settled_funnel(frame).collect()}
    assert found == {
        4: (1, 2, 2, 0, 2.0, 0.0),
        2: (0, 0, 0, 1, None, None),
        7: (1, 1, 0, 0, 0.0, 0.0),
    }


def test_companions_share_most_baskets(spark):
    lines = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (3, "C"), (4, "D"), (5, None), (99, "A"), (99, "D")]
    rows = [fx.order(i, "2024-01-04 10:00:00", "paid", "USD", 1.0) for i in (1, 2, 3, 3, 4, 5)] + [fx.item(i, sku, 1, 1.0) for i, sku in lines]
    feed = spark.createDataFrame(rows, fx.FEED_SCHEMA)
    found = sorted(map(tuple, baskets.bought_together(feed).collect()))
    assert found == [("A", "B", 2, 3, 4 * 2 / 6), ("A", "C", 1, 3, 4 / 3), ("B", "A", 2, 2, 4 * 2 / 6), ("C", "A", 1, 1, 4 / 3)]
    assert {r.companion_sku for r in baskets.bought_together(feed, 1).where("sku = 'A'").collect()} == {"B"}


def test_forecast_leans_on_the_shop_until_a_product_speaks_for_itself(spark):
    days = [D(2024, 1, 1) + dt.timedelta(n) for n in range(28)]
    busy = [(d, "busy", 280 if d.weekday() == 0 else 0) for d in days]  # sells on Mondays only
    quiet = [(d, "quiet", 1) for d in days if d.weekday() == 3]
    odd = [(D(2023, 1, 1), "gone", 9), (D(2024, 1, 29), "new", 9), (None, "busy", 9), (days[3], None, 9), (days[5], "busy", None)]
    units = spark.createDataFrame(busy + quiet + odd, "date date, sku string, units long")
    found = {(r.sku, r.date): r.units_forecast for r in forecast.forecast_sku_demand(units, "2024-01-29", shared_weeks=4).collect()}
    assert len(found) == 3 * 7 and {d for _, d in found} == {D(2024, 1, 29) + dt.timedelta(n) for n in range(7)}
    monday, thursday = D(2024, 1, 29), D(2024, 2, 1)
    assert found["busy", monday] == pytest.approx((1120 + 4 * 40 * 7 * 280 / 281) / 8)
    assert found["quiet", monday] == pytest.approx(4 * 4 / 28 * 7 * 280 / 281 / 8)
    assert found["quiet", thursday] == pytest.approx((4 + 4 * 4 / 28 * 7 * 1 / 281) / 8)
    assert {v for (sku, _), v in found.items() if sku == "gone"} == {0.0}


def test_forecast_ignores_a_rhythm_that_chance_explains(spark):
    days = [D(2024, 1, 1) + dt.timedelta(n) for n in range(28)]
    units = spark.createDataFrame([(d, "a", 28 if d.day == 9 else 0) for d in days], "date date, sku string, units long")
    assert forecast.shop_rhythm(units.withColumn("day", F.date_diff("date", F.lit("2024-01-01").cast("date")) % 7), 4).first().rhythm == [1.0] * 7


@pytest.mark.parametrize("as_of", ["2024-04-16", "2024-04-23"])
def test_forecast_is_no_worse_than_the_daily_mean(spark, as_of):
    raw = RawTables(spark, os.path.join(data_root(), "sf0.01"))
    units = sales.sku_daily_units(raw.feed(), raw.fx_rates()).where(F.col("sku").isNotNull() & F.col("date").isNotNull()).persist()
    row = forecast.forecast_error(forecast.forecast_sku_demand(units, as_of), units).first()
    assert 0 < row.forecast_error <= 1.05 * row.flat_error
