"""Models and reports on the hand-worked fixture."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.plans import customers, events, quality, sales, silver
from tests import fixtures as fx

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def inputs(spark):
    return {
        "feed": fx.feed(spark),
        "catalog": fx.catalog(spark),
        "fx": fx.fx(spark),
        "events": fx.events(spark),
    }


def test_dim_customer(inputs):
    rows = sorted(silver.dim_customer(inputs["feed"]).collect(), key=lambda r: r.valid_from)
    assert [tuple(r) for r in rows] == [
        ("C1", "active", "DE", T(2024, 1, 1), T(2024, 1, 2, 23, 59, 59), False),
        ("C1", "active", "DE", T(2024, 1, 3), T(2024, 1, 4, 23, 59, 59), False),
        ("C1", "blocked", "US", T(2024, 1, 5), T(9999, 12, 31), True),
    ]


def test_dim_product(inputs):
    rows = sorted(
        (r.sku, r.category, r.valid_from, r.valid_to, r.is_current) for r in silver.dim_product(inputs["catalog"]).collect()
    )
    assert rows == [
        ("S1", "books", D(2024, 1, 4), D(2024, 1, 6), False),
        ("S1", "toys", D(2024, 1, 7), D(9999, 12, 31), True),
        ("S2", "home", D(2024, 1, 5), D(9999, 12, 31), True),
    ]


def test_fact_orders(inputs):
    rows = {r.order_id: r for r in silver.fact_orders(inputs["feed"], inputs["fx"]).collect()}
    assert [rows[i].item_count for i in range(1, 8)] == [2, 1, 1, 1, 0, 1, 1]
    usd = [rows[i].total_amount_usd for i in range(1, 8)]
    assert usd == [Decimal("100"), Decimal("55"), None, Decimal("30"), Decimal("10.801"), Decimal("999"), Decimal("7")]


def test_fact_web_events_v2_delays(inputs):
    rows = {r.event_id: r for r in silver.fact_web_events_v2(inputs["events"]).collect()}
    assert [rows[f"e{i}"].delay_h for i in range(1, 8)] == [6, 7, 3, 0, 53, 1, 15]
    assert rows["e5"].ts == T(2024, 1, 5, 18)
    assert rows["e5"].load_ts == T(2024, 1, 7, 23, 59, 59)


def test_top_categories(inputs):
    dim = silver.dim_product(inputs["catalog"])
    rows = [tuple(r) for r in sales.top_categories_gmv(inputs["feed"], inputs["fx"], dim, as_of=fx.AS_OF).collect()]
    assert rows == [("books", Decimal("122")), ("unknown", Decimal("40")), ("toys", Decimal("30")), ("home", None)]


def test_conversion_funnel(inputs):
    (row,) = events.conversion_funnel(silver.fact_web_events(inputs["events"]), as_of=fx.AS_OF).collect()
    assert tuple(row)[:4] == (3, 1, None, 3)
    assert row.add_to_cart_rate == pytest.approx(1 / 3)
    assert row.conversion_rate == 1.0


def test_late_events_impact_is_daily_mean_not_pooled(inputs):
    (row,) = events.late_events_impact(silver.fact_web_events_v2(inputs["events"])).collect()
    assert row.share_late_events == pytest.approx(3 / 7)
    assert row.avg_daily_late_purchase_share == pytest.approx(0.75)


def test_lines_without_category(inputs):
    dim = silver.dim_product(inputs["catalog"])
    rows = [tuple(r) for r in sales.lines_without_category(inputs["feed"], inputs["fx"], dim, as_of=fx.AS_OF).collect()]
    assert rows == [(1, T(2024, 1, 4, 10), "S2", Decimal("40"), "before_first_snapshot")]


def test_orders_with_customer_asof_keeps_row_count(inputs):
    orders = silver.fact_orders(inputs["feed"], inputs["fx"])
    dim = silver.dim_customer(inputs["feed"])
    enriched = customers.orders_with_customer_asof(orders, dim).collect()
    assert len(enriched) == orders.count()
    by_id = {r.order_id: r for r in enriched}
    assert by_id[1].customer_status == "active" and by_id[1].customer_valid_from == T(2024, 1, 3)
    assert by_id[4].customer_status == "blocked"
