"""Physical plans: no pairs, no Python in batch queries, filters at the scan."""

import contextlib
import io
import os

import pytest

from ledgerloom.plans.equivalent_sql import equivalent_sql
from tests.conftest import data_root
from tests.queries import run_function

NAMES = sorted(set(equivalent_sql()) - {"build_warehouse"}) + ["approx_daily_active_customers", "approx_delay_percentiles", "approx_top_viewed_skus"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, name):
    df = run_function(name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    for operator in FORBIDDEN:
        assert operator not in plan, operator
    for scan in plan.split("Scan parquet")[1:]:
        if "opdb_feed.parquet" in scan.split("ReadSchema")[0]:
            pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")]
            assert pushed and ("EqualTo(table," in pushed[0] or "In(table," in pushed[0]), pushed
