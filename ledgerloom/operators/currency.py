"""Conversion of source-currency money to US dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import convert_amount, is_exactly


def to_usd(amount: Column | str, currency: Column | str, eur_usd: Column | str) -> Column:
    """``USD`` keeps the amount, ``EUR`` multiplies it by that day's rate (NULL
    without a rate), and any other or NULL currency, such as ``eur`` or ``GBP``,
    is taken at 1:1, as the warehouse has always done."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(is_exactly(currency, "USD"), amount)
        .when(is_exactly(currency, "EUR"), convert_amount(amount, eur_usd))
        .otherwise(amount)
    )
