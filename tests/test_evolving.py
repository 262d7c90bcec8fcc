"""Feed files whose detected types differ; the lines are made up for the tests."""

import itertools
import os
import tempfile

import pytest

from ledgerloom import schemas
from ledgerloom.sources import batches, evolving

FILES = {
    "a.jsonl": '{"table":"orders","order_id":1,"total_amount":9007199254740993,"note":null}\n{"table":"orders","order_id":1,"total_amount":2}\n',
    "b.jsonl": '{"table":"orders","order_id":2,"total_amount":2.5,"op_ts":"2024-01-01T00:00:00Z"}\n',
    "c.jsonl": '{"table":"items","order_id":"x3","Sku":"S"}\n',
    "d.jsonl": "",
}


def write(folder, name, text):
    with open(f"{folder}/{name}", "w") as fh:
        fh.write(text)
    return f"{folder}/{name}"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


def test_every_order_of_uploads_gives_the_same_table(spark, work):
    paths = [write(work, name, text) for name, text in FILES.items()]
    expected = None
    for n, order in enumerate(itertools.permutations(paths[:3])):
        table = f"{work}/t{n}"
        for path in [*order, paths[3], order[0]]:
            evolving.upload(spark, [path], table)
            assert evolving.read(spark, table).count() >= 1  # readable after every upload
        df = evolving.read(spark, table, ["table", "order_id"])
        assert df.dtypes == [("table", "string"), ("order_id", "string"), ("Sku", "string"), ("op_ts", "string"), ("total_amount", "double"), ("src_file", "string")]
        rows = sorted(map(tuple, df.collect()), key=repr)
        assert rows == (expected := expected or rows)
    assert ("orders", "2", None, "2024-01-01T00:00:00Z", 2.5, "b.jsonl") in expected and len(expected) == 4


def test_whole_numbers_then_decimals_read_back_as_doubles(spark, work):
    table = f"{work}/t"
    evolving.upload(spark, [write(work, "1.jsonl", '{"unit_price":3}\n')], table)
    assert evolving.read(spark, table).dtypes[0] == ("unit_price", "bigint")
    evolving.upload(spark, [write(work, "2.jsonl", '{"unit_price":3.5}\n')], table)
    assert sorted(r.unit_price for r in evolving.read(spark, table).collect()) == [3.0, 3.5]
    filled = evolving.with_fields(evolving.read(spark, table), schemas.FEED_AS_WRITTEN)
    assert filled.columns == schemas.FEED_AS_WRITTEN.fieldNames() and filled.where("sku IS NULL").count() == 2


def test_changed_files_replace_their_rows_and_stops_are_made_good(spark, work, monkeypatch):
    table = f"{work}/t"
    path = write(work, "1.jsonl", '{"a":1}\n')
    assert evolving.upload(spark, [path], table) == ["1.jsonl"] and evolving.upload(spark, [path], table) == []
    write(work, "1.jsonl", '{"a":2.5,"b":true}\n')
    os.utime(path, (1, 1))
    note = batches.note
    monkeypatch.setattr(batches, "note", lambda *_: 1 / 0)  # stands for a load that stops before it is logged
    with pytest.raises(ZeroDivisionError):
        evolving.upload(spark, [path], table)
    assert [r.a for r in evolving.read(spark, table).collect()] == [1]
    monkeypatch.setattr(batches, "note", note)
    evolving.upload(spark, [path], table)
    assert [tuple(r) for r in evolving.read(spark, table).collect()] == [(2.5, True, "1.jsonl")]
    assert evolving.read(spark, f"{work}/nothing").columns == ["src_file"]
