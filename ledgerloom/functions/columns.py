"""Typed column expressions: instants, UTC days and exact money arithmetic.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Day arithmetic works on epoch seconds and
days, which keeps results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is stored as decimal(38,9); it holds two- and three-decimal prices
# and four-decimal rates exactly.
MONEY = T.DecimalType(38, 9)

# Narrow operand types for exact products. Spark keeps every digit of a
# decimal product only while the result precision stays within 38, so
# operands are narrowed first: (10,0) x (18,9) -> (29,9) for a line and
# (22,9) x (15,9) -> (38,18) for a conversion. The result is then rounded
# half up to MONEY, which is exact for inputs of up to nine decimals in
# total. Values beyond these ranges fail loudly under ANSI mode.
QUANTITY = T.DecimalType(10, 0)
PRICE = T.DecimalType(18, 9)
AMOUNT = T.DecimalType(22, 9)
RATE = T.DecimalType(15, 9)

# Open ends of validity intervals.
OPEN_END_DATE = "9999-12-31"
OPEN_END_TIMESTAMP = "9999-12-31T00:00:00Z"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset (``Z``, ``+00:00``, ``-05:00``, optional
    fraction) as a timestamp instant. A timestamp passes through unchanged;
    text that does not parse fails the query under ANSI mode."""
    return _col(c).cast(T.TimestampType())


def epoch_instant(c: Column | str) -> Column:
    """Epoch seconds as a timestamp instant; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * _SECONDS_PER_DAY)


def load_day_close(day: Column | str) -> Column:
    """23:59:59 UTC on a date: the moment an arrival day's file is complete."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * _SECONDS_PER_DAY + _SECONDS_PER_DAY - 1)


def money(c: Column | str) -> Column:
    """A price or amount as decimal(38,9)."""
    return _col(c).cast(MONEY)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price, exact; NULL when either side is NULL."""
    return (_col(quantity).cast(QUANTITY) * _col(unit_price).cast(PRICE)).cast(MONEY)


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """amount x rate, exact to nine decimals; NULL when either side is NULL."""
    return (_col(amount).cast(AMOUNT) * _col(rate).cast(RATE)).cast(MONEY)


def is_exactly(c: Column | str, text: str) -> Column:
    """Case-sensitive text equality; NULL input gives NULL, which counts as false
    in filters and ``count_if``."""
    return _col(c) == F.lit(text)
