"""Feed files with damaged lines; all lines are made up for the tests."""

import os
import tempfile

import pytest

from ledgerloom.sources import bronze, quarantine

GOOD = [
    '{"table":"orders","order_id":1,"total_amount":2.5,"order_timestamp":1704362400}',
    '{"table":"orders","order_id":1,"total_amount":2.5,"order_timestamp":1704362400}',
    '  {"table":"customers","op_ts":"2024-01-01T02:00:00+02:00","note":"not a column"} ',
    "{}",
]
MALFORMED = ['{"table":"orders","order_id":1', '{"order_id":1}}', '{"order_id":1}] [', '{"order_id":1},{"order_id":2}', "{'order_id':1}", "order", '{"order_id":}']
BAD_VALUES = ['{"table":"order_items","quantity":"many"}', '{"op_ts":"soon"}', '{"order_id":1.5}', '[{"order_id":1}]', "7", "null", '{"unit_price":"cheap","order_id":1}']


def write(folder, name, lines):
    with open(f"{folder}/{name}", "w") as fh:
        fh.write("".join(f"{line}\n" for line in lines))
    return f"{folder}/{name}"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


def report(spark, work):
    return sorted(map(tuple, quarantine.load_report(spark, f"{work}/feed", f"{work}/bad").collect()))


def test_good_lines_load_and_bad_ones_are_kept_with_their_reason(spark, work):
    paths = [write(work, "a.jsonl", [*GOOD, "", *MALFORMED, *BAD_VALUES]), write(work, "b.jsonl", GOOD), write(work, "c.jsonl", MALFORMED[:1]), write(work, "d.jsonl", [])]
    assert quarantine.load_feed(spark, paths, f"{work}/feed", f"{work}/bad") == ["a.jsonl", "b.jsonl", "c.jsonl", "d.jsonl"]
    kept = quarantine.read_quarantine(spark, f"{work}/bad").where("src_file = 'a.jsonl'").collect()
    assert sorted(r.line for r in kept if r.reason == "malformed") == sorted(MALFORMED)
    assert sorted(r.line for r in kept if r.reason == "bad_value") == sorted(BAD_VALUES)
    expected = [("a.jsonl", 18, 4, 7, 7), ("b.jsonl", 4, 4, 0, 0), ("c.jsonl", 1, 0, 1, 0), ("d.jsonl", 0, 0, 0, 0)]
    assert report(spark, work) == expected
    assert quarantine.load_feed(spark, paths, f"{work}/feed", f"{work}/bad") == []
    assert report(spark, work) == expected

    # good lines come out as the strict loader reads them
    bronze.load_feed(spark, paths[1:2], f"{work}/strict")
    rows = lambda table: sorted(map(str, bronze.read_feed_table(spark, f"{work}/{table}").where("src_file = 'b.jsonl'").collect()))
    assert rows("feed") == rows("strict")


def test_a_stop_between_the_tables_and_a_mended_file(spark, work, monkeypatch):
    path = write(work, "a.jsonl", [GOOD[0], MALFORMED[0]])
    append = bronze.append_files
    monkeypatch.setattr(bronze, "append_files", lambda s, p, r, table: append(s, p, r, table) if table.endswith("bad") else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        quarantine.load_feed(spark, [path], f"{work}/feed", f"{work}/bad")
    monkeypatch.setattr(bronze, "append_files", append)
    assert quarantine.load_feed(spark, [path], f"{work}/feed", f"{work}/bad") == ["a.jsonl"]
    assert report(spark, work) == [("a.jsonl", 2, 1, 1, 0)]
    write(work, "a.jsonl", GOOD[:2])
    os.utime(path, (1, 1))
    quarantine.load_feed(spark, [path], f"{work}/feed", f"{work}/bad")
    assert report(spark, work) == [("a.jsonl", 2, 2, 0, 0)]
