"""Equivalent SQL of the queries that SQL can state exactly, for DuckDB.

Each ``<query>.sql`` file beside the query's module reads the raw tables as
views named ``opdb_feed``, ``web_events``, ``catalog_snapshots`` and
``fx_rates`` and returns the query's rows. Where a query leaves the survivor
among tied rows open, the SQL picks the same one the Spark code does (the
smallest remaining columns, NULLs first), so results compare row for row.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "ledgerloom.plans"


def equivalent_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of the plans package."""
    out = {}
    for entry in resources.files(SQL_PACKAGE).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
