"""Versioned tables, day rebuilds and exactly-once bronze appends."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources import bronze, files, tables

D = dt.date
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerloom-test-")


def rows(spark, pairs):
    return spark.createDataFrame(pairs, SCHEMA)


def test_readers_skip_incomplete_versions(spark, work):
    first = tables.replace_table(rows(spark, [(1, D(2024, 1, 1))]), f"{work}/t", "day")
    second = tables.replace_table(rows(spark, [(2, D(2024, 1, 2))]), f"{work}/t", "day")
    def name(path):
        return path.rsplit("/", 1)[-1]

    assert name(tables.current_version(spark, f"{work}/t")) == name(second) != name(first)
    os.makedirs(f"{work}/t/v-99999999T000000000000-unfinished/day=2024-01-03")
    assert name(tables.current_version(spark, f"{work}/t")) == name(second)
    assert [r.id for r in tables.read_table(spark, f"{work}/t", SCHEMA).collect()] == [2]


def test_overwrite_days_touches_only_the_window(spark, work):
    data = [(1, D(2024, 1, 1)), (2, D(2024, 1, 2)), (3, D(2024, 1, 3)), (4, D(2024, 1, 4)), (5, None)]
    version = tables.replace_table(rows(spark, data), f"{work}/t", "day")
    window = rows(spark, [(30, D(2024, 1, 3)), (31, D(2024, 1, 3))])
    tables.overwrite_days(spark, version, SCHEMA, "day", window, D(2024, 1, 2), D(2024, 1, 3))
    got = sorted((r.id, r.day) for r in tables.read_table(spark, f"{work}/t", SCHEMA).collect())
    assert got == [(1, D(2024, 1, 1)), (4, D(2024, 1, 4)), (5, None), (30, D(2024, 1, 3)), (31, D(2024, 1, 3))]


def test_replace_days_creates_and_replaces(spark, work):
    path = f"{work}/m"
    tables.replace_days(spark, path, SCHEMA, "day", rows(spark, [(1, D(2024, 1, 1)), (2, D(2024, 1, 2))]), {D(2024, 1, 1), D(2024, 1, 2)})
    tables.replace_days(spark, path, SCHEMA, "day", rows(spark, [(3, D(2024, 1, 1))]), {D(2024, 1, 1), D(2024, 1, 2)})
    got = sorted((r.id, r.day) for r in spark.read.schema(SCHEMA).parquet(path).collect())
    assert got == [(3, D(2024, 1, 1))]


def test_bronze_keeps_file_names_and_loads_each_once(spark, work):
    land = f"{work}/landing"
    os.makedirs(land)
    names = ["opdb_2024-01-01.jsonl", "opdb 2024=01%02+x.jsonl"]
    for name in names:
        with open(f"{land}/{name}", "w") as fh:
            # Made-up feed lines.
            fh.write('{"table":"orders","order_id":1}\n{"table":"orders","order_id":1}\n')
    assert sorted(bronze.load_feed(spark, land, f"{work}/b")) == sorted(names)
    assert bronze.load_feed(spark, land, f"{work}/b") == []
    assert bronze.loaded_files(spark, f"{work}/b") == set(names)
    got = sorted((r.src_file, r.order_id) for r in bronze.read_feed_table(spark, f"{work}/b").collect())
    assert got == sorted([(n, 1) for n in names] * 2)
    assert [p.rsplit("/", 1)[-1] for p in files.list_files(spark, land, [".jsonl"])] == sorted(names)


def test_bad_rate_value_fails_the_load(spark, work):
    land = f"{work}/fx"
    os.makedirs(land)
    with open(f"{land}/fx_rates.csv", "w") as fh:
        # Made-up rates with one value that is not a number.
        fh.write("date,eur_usd\n2024-01-01,1.0850\n2024-01-02,abc\n")
    with pytest.raises(Exception):
        bronze.load_fx(spark, land, f"{work}/b")
    assert bronze.loaded_files(spark, f"{work}/b") == set()


def test_unparseable_event_time_fails_the_load(spark, work):
    land = f"{work}/events"
    os.makedirs(land)
    with open(f"{land}/web_events_2024-01-01.jsonl", "w") as fh:
        # Made-up events; the second has a time that does not parse.
        fh.write('{"event_id":"a","ts":"2024-01-01T10:00:00Z","event":"page_view"}\n')
        fh.write('{"event_id":"b","ts":"yesterday","event":"page_view"}\n')
    with pytest.raises(Exception):
        bronze.load_events(spark, land, f"{work}/b", with_load_day=False)
    assert bronze.loaded_files(spark, f"{work}/b") == set()


def test_csv_and_parquet_snapshots_give_the_same_rows(spark, work):
    land = f"{work}/catalog"
    # Made-up snapshot rows with commas, quotes, spaces, non-ASCII text and NULLs.
    data = [("S1", 'Mug, "large"', " books ", 1.5, True, "2024-01-01"), ("S2", "Größe", None, None, None, "2024-01-01")]
    df = spark.createDataFrame(data, schemas.CATALOG_ROW)
    df.coalesce(1).write.parquet(f"{work}/p")
    df.coalesce(1).write.options(**files.CSV_OPTIONS).csv(f"{work}/c")
    os.makedirs(land)
    part = [f for f in os.listdir(f"{work}/p") if f.endswith(".parquet")][0]
    os.rename(f"{work}/p/{part}", f"{land}/products_a.parquet")
    part = [f for f in os.listdir(f"{work}/c") if f.endswith(".csv")][0]
    os.rename(f"{work}/c/{part}", f"{land}/products_b.csv")
    bronze.load_catalog(spark, land, f"{work}/b")
    got = sorted(map(tuple, bronze.read_catalog_table(spark, f"{work}/b").collect()), key=repr)
    assert got == sorted(data * 2, key=repr)


def test_files_are_loaded_without_a_shuffle(spark, work):
    paths = [f"{work}/web_events_2024-01-0{day}.jsonl" for day in (1, 2)]
    for path in paths:
        with open(path, "w") as fh:
            fh.write('{"event_id":"a"}\n{"event_id":"b"}\n')
    spark.sparkContext.setJobGroup(work, "load")
    bronze.append_files(spark, paths, lambda s, p: files.read_events(s, p, True), f"{work}/bronze")
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    writes = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(work)]
    assert writes and all(len(job.stageIds) == 1 for job in writes)
    assert bronze.read_events_table(spark, f"{work}/bronze", with_load_day=True).count() == 4


def test_gzipped_event_files_are_loaded(spark, work):
    os.makedirs(f"{work}/landing")
    with gzip.open(f"{work}/landing/web_events_2024-01-01.jsonl.gz", "wt") as fh:
        fh.write('{"event_id":"a","ts":"2024-01-01T10:00:00+02:00"}\n')
    assert bronze.load_events(spark, f"{work}/landing", f"{work}/bronze", with_load_day=False) == ["web_events_2024-01-01.jsonl.gz"]
    assert [(r.event_id, r.ts) for r in bronze.read_events_table(spark, f"{work}/bronze", with_load_day=False).collect()] == [("a", dt.datetime(2024, 1, 1, 8))]
