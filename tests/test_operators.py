"""Operators checked against brute-force versions on generated rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import convert_amount, line_amount
from ledgerloom.operators.asof import asof_lookup
from ledgerloom.operators.dedup import keep_earliest, keep_first, keep_first_of_few, split_repeated
from ledgerloom.operators.joins import filter_listed
from ledgerloom.operators.quality import interval_checks
from ledgerloom.plans.quality import key_checks


def test_keep_earliest_nulls_and_ties(spark):
    rows = [
        ("a", None, "x"), ("a", 5, "a"), ("b", 3, "z"), ("b", 3, "y"), ("b", 4, "a"),
        (None, 9, "q"), (None, 2, "r"), (None, None, "s"),
    ]
    df = spark.createDataFrame(rows, "k string, ts long, v string")
    out = {r.k: (r.ts, r.v) for r in keep_earliest(df, "k", "ts").collect()}
    assert out == {"a": (None, "x"), "b": (3, "y"), None: (None, "s")}


def test_keep_earliest_is_order_independent_and_idempotent(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abcdef"), rng.choice([None, 1, 2, 3]), rng.choice("uvw")) for _ in range(300)]
    a = spark.createDataFrame(rows, "k string, ts long, v string")
    b = spark.createDataFrame(list(reversed(rows)), "k string, ts long, v string").repartition(7)
    once = sorted(map(tuple, keep_earliest(a, "k", "ts").collect()), key=repr)
    assert once == sorted(map(tuple, keep_earliest(b, "k", "ts").collect()), key=repr)
    assert once == sorted(map(tuple, keep_earliest(keep_earliest(a, "k", "ts"), "k", "ts").collect()), key=repr)


def test_keep_first_of_few_moves_only_repeated_keys(spark):
    rows = [(f"id{i}", i % 7, "x") for i in range(300)]
    rows += [("id3", None, "y"), ("id4", 0, "b"), ("id4", 0, "a"), ("id5", 5, "x"), (None, 2, "p"), (None, 1, None)]
    df = spark.createDataFrame(rows, "id string, t int, v string").repartition(5)
    single, others = split_repeated(df, ["id"])
    assert others.count() == 9 and single.count() == 297
    expected = sorted(map(str, keep_first(df, ["id"], ["t"]).collect()))
    assert sorted(map(str, keep_first_of_few(df, ["id"], ["t"]).collect())) == expected
    assert sorted(map(str, keep_first_of_few(df, ["id"], ["t"], together=F.col("t")).collect())) == expected


def test_key_checks_count_the_same_with_few_repeats(spark):
    rows = [(f"id{i}", i) for i in range(50)] + [("id1", None), ("id1", 3), ("id2", 4), (None, 5), (None, 6), ("only", None)]
    df = spark.createDataFrame(rows, "id string, t int").repartition(3)
    for few in (False, True):
        assert [tuple(r) for r in key_checks(df, "id", ["id", "t"], "unique", "filled", few).collect()] == [("unique", 3), ("filled", 4)]


def test_asof_lookup_matches_range_join(spark):
    rng = random.Random(11)
    dims, facts = [], []
    for key in ["k1", "k2", "k3", "hot"]:
        starts = sorted(rng.sample(range(0, 60), 6))
        for i, s in enumerate(starts):
            end = starts[i + 1] - 1 if i + 1 < len(starts) else 9999
            dims.append((key, s, end, f"{key}-{s}"))
    for _ in range(500):
        key = rng.choice(["k1", "k2", "k3", "hot", "hot", "hot", "none", None])
        facts.append((key, rng.choice([None, *range(-5, 70)]), rng.random()))
    dim = spark.createDataFrame(dims, "key string, vf int, vt int, label string")
    fact = spark.createDataFrame(facts, "key string, at int, amount double")
    got = asof_lookup(fact, "key", F.col("at"), dim, "key", "vf", "vt", {"label": "label"}).collect()
    expected = fact.alias("f").join(
        dim.alias("d"), (F.col("f.key") == F.col("d.key")) & F.col("f.at").between(F.col("d.vf"), F.col("d.vt")), "left"
    ).select("f.key", "f.at", "f.amount", "d.label").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)
    assert len(got) == len(facts)
    points = fact.groupBy("key", "at").agg(F.sum("amount").alias("amount"))
    unique = asof_lookup(points, "key", F.col("at"), dim, "key", "vf", "vt", {"label": "label"}, unique_points=True)
    expected_points = points.alias("f").join(
        dim.alias("d"), (F.col("f.key") == F.col("d.key")) & F.col("f.at").between(F.col("d.vf"), F.col("d.vt")), "left"
    ).select("f.key", "f.at", "f.amount", "d.label")
    assert sorted(map(tuple, unique.collect()), key=repr) == sorted(map(tuple, expected_points.collect()), key=repr)


def test_interval_checks_match_pairwise_count(spark):
    rng = random.Random(3)
    rows = []
    for key in range(6):
        for _ in range(rng.randint(1, 12)):
            start = rng.randint(0, 40)
            rows.append((key, start, start + rng.randint(-3, 10), rng.random() < 0.3))
    df = spark.createDataFrame(rows, "k int, vf int, vt int, is_current boolean")
    got = {r.check: r.failures for r in interval_checks(df, "k", "vf", "vt", lambda c: c.cast("long")).collect()}
    bucketed = {r.check: r.failures for r in interval_checks(df, "k", "vf", "vt", lambda c: c.cast("long"), 7).collect()}
    assert bucketed == got
    proper = [r for r in rows if r[2] >= r[1]]
    overlap = sum(
        1
        for i in range(len(proper))
        for j in range(i + 1, len(proper))
        if proper[i][0] == proper[j][0] and proper[i][1] <= proper[j][2] and proper[j][1] <= proper[i][2]
    )
    current = {}
    for k, _, _, cur in rows:
        current[k] = current.get(k, 0) + int(cur)
    assert got["overlap"] == overlap
    assert got["inverted"] == sum(1 for r in rows if r[2] < r[1])
    assert got["current_not_one"] == sum(1 for n in current.values() if n != 1)


def test_money_products_are_exact(spark):
    df = spark.createDataFrame([(3, 19.999, 1.0855), (4, 250.0, 1.0799), (None, 1.0, 1.0)], "q long, p double, r double")
    rows = df.select(line_amount("q", "p").alias("line"), convert_amount(line_amount("q", "p"), "r").alias("usd")).collect()
    assert rows[0].line == Decimal("59.997") and rows[0].usd == Decimal("65.1267435")
    assert rows[1].usd == Decimal("1079.9")
    assert rows[2].line is None and rows[2].usd is None


def test_sub_second_versions_give_inverted_intervals(spark):
    from ledgerloom.plans.silver import dim_customer
    from tests.fixtures import customer, feed

    extra = [customer("C9", "active", "SE", "2024-01-02T10:00:00.200+00:00"),
             customer("C9", "blocked", "SE", "2024-01-02T10:00:00.700+00:00")]
    rows = dim_customer(feed(spark, extra)).where("customer_id = 'C9'").orderBy("valid_from").collect()
    assert rows[0].valid_to < rows[0].valid_from
    assert rows[0].valid_to == dt.datetime(2024, 1, 2, 9, 59, 59, 700000)


def test_bucketed_scd2_matches_single_window(spark):
    from ledgerloom.operators.scd2 import scd2

    rng = random.Random(5)
    rows = {(rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(0, 400)) for _ in range(600)}
    df = spark.createDataFrame([(k, t, f"{k}{t}") for k, t in rows], "k string, t int, v string")

    def close(n):
        return n - 1

    plain = scd2(df, "k", "t", close, F.lit(10**6)).collect()
    bucketed = scd2(df, "k", "t", close, F.lit(10**6), bucket=(F.col("t") / 37).cast("int")).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, bucketed))


def test_filter_listed_keeps_or_drops_listed_positions(spark):
    ids = [0, 1, 62, 63, 64, 127, 128, (5 << 33) + 63, (5 << 33) + 64, None]
    df, listed = spark.createDataFrame([(i, "x") for i in ids + [63]], "id long, v string"), {0, 63, 128, (5 << 33) + 64, 999}
    given = spark.createDataFrame([(i,) for i in [*listed, 63]], "id long")
    kept, others = (filter_listed(df, given, F.col("id"), keep) for keep in (True, False))
    assert kept.columns == others.columns == ["id", "v"]
    assert sorted(r.id for r in kept.collect()) == [0, 63, 63, 128, (5 << 33) + 64]
    assert {r.id for r in others.collect()} == set(ids) - listed
