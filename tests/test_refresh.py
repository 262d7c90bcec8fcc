"""The daily run over several days: what it takes up, and what it leaves alone."""

import json
import os
import tempfile

from ledgerloom.plans import warehouse
from ledgerloom.sources import bronze, tables

# Orders, events, products and rates here are made up for the tests.
DAY_1, DAY_2 = 1704880800, 1704967200  # 2024-01-10 and 2024-01-11, 10:00 UTC
AS_OF = "2024-01-11 12:00:00"


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def feed(order_id, instant):
    order = {"table": "orders", "order_id": order_id, "customer_id": "C1", "order_timestamp": instant, "status": "paid", "currency": "EUR", "total_amount": 10.0}
    item = {"table": "order_items", "order_id": order_id, "sku": "S1", "quantity": 1, "unit_price": 10.0}
    return json.dumps(order) + "\n" + json.dumps(item) + "\n"


def test_daily_run_takes_up_what_is_missing(spark):
    work = tempfile.mkdtemp(prefix="ledgerloom-test-")
    land = warehouse.Landing(*(f"{work}/{k}" for k in ("feed", "catalog", "events", "fx")))
    for folder in (land.feed, land.catalog, land.web_events, land.fx):
        os.makedirs(folder)
    wh = f"{work}/wh"

    def orders():
        rows = warehouse.read_warehouse_table(spark, wh, "fact_orders").collect()
        return {r.order_id: r.total_amount_usd is not None for r in rows}

    def versions():
        return {n: tables.current_version(spark, f"{wh}/{n}") for n in (*warehouse.SPECS, "dq_checks", *warehouse.REPORTS)}

    write(f"{land.feed}/opdb_2024-01-10.jsonl", feed(1, DAY_1))
    write(f"{land.web_events}/web_events_2024-01-10.jsonl", '{"event_id":"a","ts":"2024-01-10T10:00:00Z","event":"page_view"}\n')
    write(f"{land.fx}/fx_rates.csv", "date,eur_usd\n2024-01-10,1.1\n")
    warehouse.daily_refresh(spark, land, wh, AS_OF)
    assert orders() == {1: True}

    # a run that stops after loading the second day is caught up by the next
    write(f"{land.feed}/opdb_2024-01-11.jsonl", feed(2, DAY_2))
    warehouse.load_bronze(spark, land, wh)
    warehouse.daily_refresh(spark, land, wh, AS_OF)
    assert orders() == {1: True, 2: False}  # no rate for the second day yet

    write(f"{land.fx}/fx_rates.csv", "date,eur_usd\n2024-01-10,1.1\n2024-01-11,1.2\n")
    warehouse.daily_refresh(spark, land, wh, AS_OF)
    assert orders() == {1: True, 2: True}

    # an empty file counts as loaded after one run
    write(f"{land.web_events}/web_events_2024-01-11.jsonl", "")
    warehouse.daily_refresh(spark, land, wh, AS_OF)
    before = versions()
    assert warehouse.load_bronze(spark, land, wh) == []
    warehouse.daily_refresh(spark, land, wh, AS_OF)
    assert versions() == before

    # two months later the same tables give new checks and reports
    later = {r.test: r.failures for r in warehouse.daily_refresh(spark, land, wh, "2024-03-11 12:00:00").collect()}
    changed = {n for n, v in versions().items() if v != before[n]}
    assert changed == {"dq_checks", *warehouse.REPORTS}
    assert later["gold_freshness"] == 1


def test_columns_in_another_order_do_not_load_swapped(spark):
    work = tempfile.mkdtemp(prefix="ledgerloom-test-")
    write(f"{work}/products.csv", "sku,category,title,unit_cost,active_flag,snapshot_date\nS1,books,Atlas,1.5,true,2024-01-01\n")
    try:
        bronze.load_catalog(spark, [f"{work}/products.csv"], f"{work}/b")
    except Exception as error:
        assert "header" in str(error).lower()
    else:
        assert [(r.title, r.category) for r in bronze.read_catalog_table(spark, f"{work}/b").collect()] == [("Atlas", "books")]
