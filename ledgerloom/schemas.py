"""Explicit schemas of the bronze tables and of the raw files they load from."""

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# One JSON line of a daily operational-feed file; three entities share it.
FEED_LINE = _struct(
    ("table", S), ("customer_id", S), ("created_at", TS), ("status", S), ("country", S),
    ("op_ts", TS), ("order_id", L), ("order_timestamp", L), ("currency", S),
    ("total_amount", D), ("sku", S), ("quantity", L), ("unit_price", D),
)
BRONZE_FEED = T.StructType(FEED_LINE.fields + [T.StructField("src_file", S, True)])
# The same with times as the files write them, for loads that detect types.
FEED_AS_WRITTEN = _struct(*[(f.name, S if f.dataType == TS else f.dataType) for f in BRONZE_FEED.fields])

# One JSON line of a daily web-event file.
EVENT_LINE = _struct(("event_id", S), ("ts", TS), ("customer_id", S), ("event", S), ("sku", S), ("device", S))
EVENT_LINE_V2 = T.StructType(EVENT_LINE.fields + [T.StructField("load_day", DATE, True)])

# One row of a catalog snapshot; snapshot_date stays text as delivered.
CATALOG_ROW = _struct(
    ("sku", S), ("title", S), ("category", S), ("unit_cost", D), ("active_flag", B), ("snapshot_date", S)
)

# One row of the exchange-rate CSV.
FX_ROW = _struct(("date", DATE), ("eur_usd", D))

# Names of the raw tables and the entity tags of the feed.
FEED, WEB_EVENTS, CATALOG, FX_RATES = "opdb_feed", "web_events", "catalog_snapshots", "fx_rates"
CUSTOMERS, ORDERS, ORDER_ITEMS = "customers", "orders", "order_items"


# Silver and gold tables, in output column order.
MONEY_T = T.DecimalType(38, 9)
DIM_CUSTOMER = _struct(
    ("customer_id", S), ("status", S), ("country", S), ("valid_from", TS), ("valid_to", TS), ("is_current", B)
)
DIM_PRODUCT = _struct(
    ("sku", S), ("title", S), ("category", S), ("unit_cost", MONEY_T), ("active_flag", B),
    ("valid_from", DATE), ("valid_to", DATE), ("is_current", B),
)
FACT_ORDERS = _struct(
    ("order_id", L), ("customer_id", S), ("order_ts", TS), ("status", S), ("item_count", L), ("currency", S),
    ("total_amount_source", MONEY_T), ("total_amount_usd", MONEY_T),
)
FACT_WEB_EVENTS = EVENT_LINE
FACT_WEB_EVENTS_V2 = T.StructType(EVENT_LINE.fields + [T.StructField("load_ts", TS, True), T.StructField("delay_h", L, True)])
GOLD_DAILY_METRICS = _struct(
    ("date", DATE), ("orders", L), ("gmv_usd", MONEY_T), ("aov_usd", MONEY_T),
    ("add_to_cart_rate", D), ("conversion_rate", D),
)
GOLD_DAILY_LATE_IMPACT = _struct(
    ("date", DATE), ("events", L), ("late_events", L), ("purchases", L), ("late_purchases", L),
    ("share_late_events", D), ("share_late_purchases", D),
)
DAILY_FUNNEL = _struct(
    ("date", DATE), ("page_views", L), ("add_to_cart", L), ("checkout_start", L), ("purchase", L),
    ("other_events", L), ("add_to_cart_rate", D), ("conversion_rate", D),
)
SESSIONS = _struct(
    ("customer_id", S), ("session_start", TS), ("session_end", TS), ("events", L), ("page_views", L), ("add_to_cart", L),
    ("checkout_start", L), ("purchases", L),
)
FACT_ORDER_LINES = _struct(
    ("order_id", L), ("customer_id", S), ("order_ts", TS), ("status", S), ("sku", S), ("quantity", L), ("line_usd", MONEY_T),
    ("category", S), ("unit_cost", MONEY_T), ("margin_usd", MONEY_T),
)
