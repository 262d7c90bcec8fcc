"""Finds the run function of a query by its name in the plans modules."""

from __future__ import annotations

from ledgerloom.plans import (
    attribution, audits, automated, baskets, cohorts, customers, events, forecast, models, order_lines, quality, sales, sessions, settling, warehouse, webshop,
)

MODULES = (models, sales, events, customers, audits, quality, warehouse, sessions, attribution, settling, baskets, forecast, order_lines, webshop, cohorts, automated)


def run_function(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_from_raw", None)
        if fn is not None:
            return fn
    raise KeyError(name)
