"""Returning customers and automated clients; small rows are made up for the tests."""

import datetime as dt
import os

import pytest

from ledgerloom.operators.feed import order_rows
from ledgerloom.plans import automated, returning, silver
from ledgerloom.sources.raw import RawTables
from tests.conftest import data_root

AS_OF = dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc)


def ranking_quality(scored):
    """Area under the ROC curve of (score, outcome) pairs, ties counted half."""
    yes, no = ([s for s, hit in scored if hit == wanted] for wanted in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("as_of", ["2024-04-16 00:00:00", "2024-04-09 00:00:00"])
def test_chances_hold_against_what_happened(spark, as_of):
    orders = order_rows(RawTables(spark, os.path.join(data_root(), "sf0.1")).feed())
    chance = {r.customer_id: r.probability for r in returning.predict_returning_customers(orders, as_of).collect()}
    start = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp()
    before, after = {}, set()
    for r in orders.selectExpr("customer_id", "unix_seconds(order_ts) AS at").where("customer_id IS NOT NULL AND at IS NOT NULL").collect():
        if r["at"] < start:
            before[r.customer_id] = before.get(r.customer_id, 0) + 1
        elif r["at"] < start + 14 * 86400:
            after.add(r.customer_id)
    assert chance.keys() == before.keys() and all(0 <= p <= 1 for p in chance.values())
    share = sum(c in after for c in chance) / len(chance)
    error = sum((p - (c in after)) ** 2 for c, p in chance.items()) / len(chance)
    assert error <= share * (1 - share)  # no worse than the same chance for all
    found, by_orders = (ranking_quality([(by[c], c in after) for c in chance]) for by in (chance, before))
    assert found >= by_orders - 0.03


def test_chances_without_a_history_or_other_outcomes(spark):
    rows = lambda *days: spark.createDataFrame([(c, AS_OF - dt.timedelta(days=d)) for c, d in days], "customer_id string, order_ts timestamp")
    predict = lambda df: {r.customer_id: r.probability for r in returning.predict_returning_customers(df, "2024-04-16 00:00:00").collect()}
    assert predict(rows(("a", 3), ("a", -1), ("b", -1), (None, 2))) == {"a": 0.5}
    assert predict(rows()) == {}
    everyone = predict(rows(("a", 20), ("a", 3), ("b", 30), ("b", 1), ("c", 0.5)))
    assert everyone.keys() == {"a", "b", "c"} and all(0.5 <= p <= 1 for p in everyone.values())
    nobody = predict(rows(("a", 20), ("b", 30)))
    assert all(0 <= p <= 0.5 for p in nobody.values())


def test_automated_clients_are_told_from_busy_and_browsing_ones(spark):
    def client(name, hours, views, others, day="2024-01-04"):
        events = ["page_view"] * views + ["purchase"] * others
        return [(f"{name}{i}", f"{day}T{hours[i % len(hours)]:02}:00:00Z", name, e, None, None, dt.date(2024, 1, 5)) for i, e in enumerate(events)]

    always, awake = range(24), range(8, 22)
    rows = client("crawler", always, 190, 10) + client("busy", always, 100, 100) + client("browser", awake, 60, 0) + client(None, always, 300, 0)
    for i in range(8):
        rows += client(f"c{i}", awake, 5, 5)
    raw = spark.createDataFrame(rows + [("none", None, "crawler", "page_view", None, None, dt.date(2024, 1, 5))], "event_id string, ts string, customer_id string, event string, sku string, device string, load_day date")
    events = silver.fact_web_events(raw)
    assert [r[0] for r in automated.automated_clients(automated.client_days(events)).collect()] == ["crawler"]
    day = automated.flag_automated_clients(events).collect()
    assert [tuple(r) for r in day] == [(dt.date(2024, 1, 4), 500, 0, 0, 140, 0.0, 140 / 500, 1, 190, 150 / 690)]
    assert automated.flag_automated_clients(events.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_one_automated_client_is_found_at_every_size(spark, folder):
    events = silver.fact_web_events(RawTables(spark, os.path.join(data_root(), folder)).web_events())
    assert [r[0] for r in automated.automated_clients(automated.client_days(events)).collect()] == ["C00001000"]
