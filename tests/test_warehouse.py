"""A warehouse build that stops part-way is finished by the next run."""

import tempfile

import pytest

from ledgerloom.plans import warehouse
from tests import fixtures as fx


class Stop(Exception):
    """Stands for a build stopped after writing some of its tables."""


def tables_of(spark, wh):
    return {n: sorted(map(tuple, warehouse.read_warehouse_table(spark, wh, n).collect()), key=repr) for n in warehouse.SPECS}


def test_rerun_after_a_stop_gives_the_same_tables(spark, monkeypatch):
    inputs = warehouse.Inputs(fx.feed(spark), fx.catalog(spark), fx.events(spark), fx.fx(spark))
    clean = tempfile.mkdtemp(prefix="ledgerloom-test-")
    warehouse.build_warehouse(spark, inputs, clean)

    stopped = tempfile.mkdtemp(prefix="ledgerloom-test-")
    write = warehouse.write_table
    calls = {"n": 0}

    def write_or_stop(df, wh, name):
        calls["n"] += 1
        if calls["n"] == 4:
            raise Stop()
        return write(df, wh, name)

    monkeypatch.setattr(warehouse, "write_table", write_or_stop)
    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, inputs, stopped)
    monkeypatch.setattr(warehouse, "write_table", write)
    counts = {r.table_name: r.rows for r in warehouse.build_warehouse(spark, inputs, stopped).collect()}
    assert tables_of(spark, stopped) == tables_of(spark, clean)
    assert counts == {n: len(rows) for n, rows in tables_of(spark, clean).items()}
