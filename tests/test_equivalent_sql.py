"""Every query with equivalent SQL gives the same rows in Spark and DuckDB."""

import os

import pytest

from ledgerloom.plans.equivalent_sql import equivalent_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root
from tests.queries import run_function

ORDERED = {"top_categories_gmv", "top_skus_gmv"}
CASES = sorted(equivalent_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_equivalent_sql(spark, name, folder):
    raw_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(raw_dir):
        raw_dir = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    df = run_function(name)(spark, raw_dir)
    rows = df.collect()
    cols, expected = duckdb_rows(raw_dir, equivalent_sql()[name])
    assert_same_rows(df.columns, rows, cols, expected, ordered=name in ORDERED)
