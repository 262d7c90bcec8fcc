"""Rewritten rate files and the revenue they change, on the hand-made warehouse."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerloom.plans import  warehouse
from ledgerloom.sources import bronze
from tests import fixtures as fx

D = dt.date
FIRST = "date,eur_usd\n2024-01-04,1.2\n2024-01-07,1.0801\n"
SECOND = "date,eur_usd\n2024-01-04,1.1\n2024-01-06,1.5\n2024-01-06,2.0\n2024-01-07,1.0801\n2024-01-09,1.3\n"


def write(path, text, at):
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (at, at))


@pytest.fixture()
def built(spark):
    """A warehouse built with the first rate file."""
    work = tempfile.mkdtemp(prefix="ledgerloom-test-")
    os.makedirs(f"{work}/fx")
    write(f"{work}/fx/fx_rates.csv", FIRST, 1_700_000_000)
    wh = f"{work}/wh"
    bronze.load_fx(spark, f"{work}/fx", warehouse.bronze_dir(wh, "fx_rates"))
    rates = bronze.read_fx_table(spark, warehouse.bronze_dir(wh, "fx_rates"))
    warehouse.build_warehouse(spark, warehouse.Inputs(fx.feed(spark), fx.catalog(spark), fx.events(spark), rates), wh)
    return f"{work}/fx", wh


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_file_that_loses_its_rows_empties_its_partition(spark, built):
    land, wh = built
    write(f"{land}/more'1.csv", "date,eur_usd\n2024-01-09,1.3\n", 1_700_000_000)
    stored = warehouse.bronze_dir(wh, "fx_rates")
    bronze.load_fx(spark, land, stored)
    assert bronze.read_fx_table(spark, stored).count() == 3
    write(f"{land}/more'1.csv", "date,eur_usd\n", 1_700_000_100)
    assert bronze.load_fx(spark, land, stored) == ["more'1.csv"]
    assert bronze.read_fx_table(spark, stored).count() == 2
    assert bronze.load_fx(spark, land, stored) == []
