"""Command line: rebuild the warehouse, run the daily refresh, or run one query.

    python -m ledgerloom build   --raw RAW_DIR --warehouse WAREHOUSE_DIR
    python -m ledgerloom refresh --feed DIR --catalog DIR --events DIR --fx DIR --warehouse WAREHOUSE_DIR [--as-of TS]
    python -m ledgerloom query   NAME --raw RAW_DIR [--out PARQUET_DIR]

``query`` runs any model, report or check by name over the raw tables
(``dim_customer``, ``top_categories_gmv``, ``dq_checks`` ...), printing it or
writing it as Parquet.
"""

from __future__ import annotations

import argparse

from ledgerloom.plans import (
    attribution, audits, baskets, cohorts, customers, events, forecast, models, order_lines, quality, sales, sessions, settling, warehouse, webshop,
)
from ledgerloom.session import build_session
from ledgerloom.sources.raw import RawTables

MODULES = (models, sales, events, customers, audits, quality, sessions, attribution, settling, baskets, forecast, order_lines, webshop, cohorts)


def query_names() -> list[str]:
    names = []
    for module in MODULES:
        names += [n[: -len("_from_raw")] for n in dir(module) if n.endswith("_from_raw")]
    return sorted(set(names) - {"build_warehouse"})


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_from_raw", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown query {name!r}; known: {', '.join(query_names())}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="rebuild all seven warehouse tables from the raw tables")
    build.add_argument("--raw", required=True)
    build.add_argument("--warehouse", required=True)
    refresh = sub.add_parser("refresh", help="load new landed files, rebuild, check and report")
    for folder in ("feed", "catalog", "events", "fx", "warehouse"):
        refresh.add_argument(f"--{folder}", required=True)
    refresh.add_argument("--as-of", help="instant that checks and reports look back from; by default the start of the current UTC day")
    query = sub.add_parser("query", help="run one model, report or check over the raw tables")
    query.add_argument("name")
    query.add_argument("--raw", required=True)
    query.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        raw = RawTables(spark, args.raw)
        inputs = warehouse.Inputs(raw.feed(), raw.catalog(), raw.web_events(), raw.fx_rates())
        warehouse.build_warehouse(spark, inputs, args.warehouse).show(truncate=False)
    elif args.command == "refresh":
        landing = warehouse.Landing(args.feed, args.catalog, args.events, args.fx)
        warehouse.daily_refresh(spark, landing, args.warehouse, args.as_of).show(truncate=False)
    else:
        df = find_query(args.name)(spark, args.raw)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
