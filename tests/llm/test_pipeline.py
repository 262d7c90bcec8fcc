"""The stages of the corpus pipeline on rows without an id and rows that share one, made up for the tests."""

import collections
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LARGE = (1 << 60) + 1


def frame(spark, rows):
    """Documents with columns of their own, named like some that the stages use."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    return docs.withColumns({c: F.lit(-7) for c in ("row_id", "copies", "copy", "tokens", "form", "component_id")})


def texts(seed):
    chance = random.Random(seed)
    while True:
        yield " ".join("".join(chance.choice("abcdefg") for _ in range(5)) for _ in range(40))


def test_filters_judge_each_row(spark, tmp_path):
    # "zorg" stands for an insult
    text = texts(8)
    rows = [(i, next(text) + " zorg" * (i % 5 == 0)) for i in range(200)]
    copied, repeated = next(text), next(text)
    odd = [(None, next(text) + " zorg"), (5, next(text)), (None, next(text)), (None, next(text)), (800, next(text))]
    odd += [(None, copied), (900, copied), (800, copied), (None, copied), (7, repeated), (7, repeated)]
    frame(spark, rows + odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200) if i != 5], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = staged(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), "clean")
    expected = [r for r in rows + odd if "zorg" not in r[1]]
    assert collections.Counter((r.doc_id, r.text) for r in clean.collect()) == collections.Counter(expected)

    left = staged(corpus_pipeline.drop_near_duplicates(spark, clean, str(tmp_path)), "left")
    expected = [r for r in expected if r[1] not in (copied, repeated)] + [(800, copied), (7, repeated)]
    assert collections.Counter((r.doc_id, r.text) for r in left.collect()) == collections.Counter(expected)
    assert corpus_pipeline.mask_personal_data(spark, left, str(tmp_path)).count() == len(expected)


def test_texts_stay_in_place_when_copies_are_dropped(spark, tmp_path):
    text = texts(10)
    rows = [(i, next(text)) for i in range(60)]
    docs = frame(spark, rows + [(100 + i, t) for i, t in rows[:20]]).coalesce(1)
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        left = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert left == list(range(60))  # in the order in which they are stored, so no shuffle moved them


def test_mixture_and_packing_take_each_row(spark):
    text = texts(9)
    docs = frame(spark, [((None, 1, LARGE)[i % 3], next(text)) for i in range(150)])
    mixed = staged(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    taken = collections.Counter(r.text for r in mixed.collect())
    assert mixed.columns == docs.columns and mixed.select("row_id", "copies", "copy", "form").distinct().collect() == [(-7, -7, -7, -7)]
    assert set(taken.values()) == {1} and 119 <= len(taken) <= 121
    ids = collections.Counter(r.doc_id for r in mixed.collect())
    assert set(ids) == {None, 1, LARGE}
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert collections.Counter(r.doc_id for r in packed if r.start == 0) == ids
