"""The command line runs a named query over a raw folder."""

import os
import tempfile

import pytest

from ledgerloom.__main__ import main, query_names
from tests.conftest import data_root


def test_known_queries_include_the_reports():
    names = query_names()
    assert {"top_categories_gmv", "conversion_funnel", "dq_checks", "dim_customer"} <= set(names)


def test_query_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-test-"), "funnel")
    main(["query", "conversion_funnel", "--raw", os.path.join(data_root(), "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        main(["query", "no_such_report", "--raw", "/nowhere"])
