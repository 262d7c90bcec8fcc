"""A small hand-made warehouse whose results were worked out by hand.

Dates are in January 2024 and reports run as of 2024-01-10 12:00:00 UTC.
The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

AS_OF = "2024-01-10 12:00:00"

FEED_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("table", T.StringType()), ("customer_id", T.StringType()), ("created_at", T.StringType()),
        ("status", T.StringType()), ("country", T.StringType()), ("op_ts", T.StringType()),
        ("order_id", T.LongType()), ("order_timestamp", T.LongType()), ("currency", T.StringType()),
        ("total_amount", T.DoubleType()), ("sku", T.StringType()), ("quantity", T.LongType()),
        ("unit_price", T.DoubleType()), ("src_file", T.StringType()),
    ]
])
EVENT_SCHEMA = "event_id string, ts string, customer_id string, event string, sku string, device string, load_day date"
CATALOG_SCHEMA = "sku string, title string, category string, unit_cost double, active_flag boolean, snapshot_date string"
FX_SCHEMA = "date string, eur_usd double"


def epoch(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


def customer(cid, status, country, op_ts):
    return ("customers", cid, "2024-01-01T00:00:00+00:00", status, country, op_ts, None, None, None, None, None, None, None, "f")


def order(oid, ts, status, currency, amount):
    return ("orders", "C1", None, status, None, None, oid, epoch(ts), currency, amount, None, None, None, "f")


def item(oid, sku, qty, price):
    return ("order_items", None, None, None, None, None, oid, None, None, None, sku, qty, price, "f")


def feed(spark: SparkSession, extra=()):
    rows = [
        customer("C1", "active", "DE", "2024-01-01T00:00:00+00:00"),
        customer("C1", "active", "DE", "2024-01-01T00:00:00Z"),
        customer("C1", "active", "DE", "2024-01-03T00:00:00+00:00"),
        customer("C1", "blocked", "US", "2024-01-05T00:00:00+00:00"),
        customer("C2", "active", "KZ", None),
        customer(None, "active", "GB", "2024-01-01T00:00:00+00:00"),
        order(1, "2024-01-04 10:00:00", "paid", "USD", 100.00),
        order(2, "2024-01-04 11:00:00", "cancelled", "EUR", 50.00),
        order(3, "2024-01-06 09:00:00", "new", "EUR", 80.00),
        order(4, "2024-01-07 09:00:00", "paid", "GBP", 30.00),
        order(5, "2024-01-07 10:00:00", None, "EUR", 10.00),
        order(6, "2024-01-03 11:59:59", "paid", "USD", 999.00),
        order(7, "2024-01-06 12:00:00", "paid", "USD", 7.00),
        item(1, "S1", 2, 30.00),
        item(1, "S2", 1, 40.00),
        item(2, "S1", 1, 50.00),
        item(3, "S2", 1, 80.00),
        item(4, "S1", 3, 10.00),
        item(6, "S1", 1, 999.00),
        item(7, "S1", 1, 7.00),
        item(99, "S1", 1, 5.00),
        *extra,
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def catalog(spark: SparkSession):
    rows = [
        ("S1", "t", "books", 1.0, True, "2024-01-04"),
        ("S1", "t", "books", 1.0, True, "2024-01-04"),
        ("S1", "t", "toys", 1.0, True, "2024-01-07"),
        ("S2", "t", "home", 1.0, True, "2024-01-05"),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def fx(spark: SparkSession):
    return spark.createDataFrame([("2024-01-04", 1.1000), ("2024-01-07", 1.0801)], FX_SCHEMA)


def events(spark: SparkSession):
    d = dt.date
    rows = [
        ("e1", "2024-01-04T17:00:00+00:00", "C1", "page_view", "S1", "mobile", d(2024, 1, 4)),
        ("e1", "2024-01-04T17:00:00+00:00", "C1", "page_view", "S1", "mobile", d(2024, 1, 4)),
        ("e2", "2024-01-04T16:59:59+00:00", "C1", "page_view", "S1", "mobile", d(2024, 1, 4)),
        ("e3", "2024-01-04T20:00:00+00:00", "C1", "add_to_cart", "S1", "mobile", d(2024, 1, 4)),
        ("e4", "2024-01-04T23:00:00+00:00", "C1", "purchase", "S1", "mobile", d(2024, 1, 4)),
        ("e5", "2024-01-07T06:00:00+00:00", "C1", "purchase", "S1", "mobile", d(2024, 1, 7)),
        ("e5", "2024-01-05T18:00:00+00:00", "C1", "purchase", "S1", "mobile", d(2024, 1, 7)),
        ("e6", "2024-01-07T22:00:00+00:00", "C1", "page_view", "S1", "mobile", d(2024, 1, 7)),
        ("e7", "2024-01-04T08:00:00+00:00", "C1", "purchase", "S1", "mobile", d(2024, 1, 4)),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
