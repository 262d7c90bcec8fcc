"""Streaming jobs on small made-up daily files."""

import datetime as dt
import json
import os
import pathlib
import shutil
import tempfile
import time

import pytest
from ledgerloom.streaming import feed


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for row in rows:
            fh.write(json.dumps({k: v for k, v in row.items() if v is not None}) + "\n")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


def test_feed_stream_appends_each_file_once(spark, work):
    land, table, ckpt = f"{work}/landing", f"{work}/bronze", f"{work}/ckpt"
    # Made-up feed lines.
    write_lines(land, "opdb_2024-01-01.jsonl", [{"table": "orders", "order_id": 1}, {"table": "orders", "order_id": 1}])
    feed.ingest_feed(spark, land, table, ckpt)
    write_lines(land, "opdb_2024-01-02.jsonl", [{"table": "order_items", "order_id": 1, "sku": "S1"}])
    feed.ingest_feed(spark, land, table, ckpt)
    feed.ingest_feed(spark, land, table, ckpt)
    rows = feed.read_ingested(spark, table).collect()
    assert sorted((r.src_file, r.order_id) for r in rows) == [
        ("opdb_2024-01-01.jsonl", 1), ("opdb_2024-01-01.jsonl", 1), ("opdb_2024-01-02.jsonl", 1)
    ]


def test_feed_stream_stops_on_malformed_file(spark, work):
    land, table, ckpt = f"{work}/landing", f"{work}/bronze", f"{work}/ckpt"
    write_lines(land, "opdb_2024-01-01.jsonl", [{"table": "orders", "order_id": 1}])
    feed.ingest_feed(spark, land, table, ckpt)
    with open(f"{land}/opdb_2024-01-02.jsonl", "w") as fh:
        # A made-up file whose second line is cut off.
        fh.write('{"table":"orders","order_id":2}\n{"table":"orders","order_id":\n')
    with pytest.raises(Exception):
        feed.ingest_feed(spark, land, table, ckpt)
    assert [r.order_id for r in feed.read_ingested(spark, table).collect()] == [1]


def event(eid, ts, name, load_day):
    return {"event_id": eid, "ts": ts, "customer_id": "C1", "event": name, "sku": "S1", "device": "mobile", "load_day": load_day}
