"""Mines collocations: phrases of two or three words that occur together more often than chance.

Counting follows the stripes pattern. Each word keys a counter of what follows
it within its piece of text, up to two words; tasks build these stripes for
whole slices of text, and equal keys are merged entry by entry. One merged
stripe gives the word's total, its two- and three-word phrases, and so also how
much of a phrase a longer one covers. Stripes of very common words are dealt
over several tasks by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.text import hash_strings, owners, slices, split_words

MIN_COUNT = 10
COVERED_PERCENT = 50
MOST = 2000
ROW_ENTRIES = 500
#: A word with more than this share of all words has its stripe cut, judged on a sample of so many texts.
COMMON_SHARE = 0.001
SAMPLED_TEXTS = 2000
#: Splits a text into pieces, which phrases do not cross.
PIECE_ENDS = r"[.,;:!?\n\x0b\f\r]"
NO_LANGUAGE = "und"


def pieces(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lower-cased and a lone comma for each end of a piece;
    no word holds a comma."""
    return pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), PIECE_ENDS, " , ")


def common_words(docs: DataFrame) -> dict[str, int]:
    """For each common word how many parts its stripe is cut into. The sample
    only decides how the work is dealt, never the counts."""
    sample = docs.select("text").orderBy(F.xxhash64("text")).limit(SAMPLED_TEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            codes, vocabulary, _ = split_words(pieces(rows.column("text")))
            yield pa.RecordBatch.from_arrays([vocabulary, pa.array(np.bincount(codes, minlength=len(vocabulary)))], ["word", "seen"])

    words = sample.mapInArrow(run, "word string, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    share = F.col("seen") / F.sum("seen").over(Window.partitionBy())
    common = words.select("word", share.alias("share")).filter((F.col("share") > COMMON_SHARE) & (F.col("word") != ","))
    return {r.word: int(r.share / COMMON_SHARE) + 1 for r in common.collect()}  # fewer than 1 / COMMON_SHARE rows


def _stripes(parts: dict[str, int]):
    hot, cuts = pa.array(list(parts), pa.string()), np.array([*parts.values(), 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            codes, vocabulary, offsets = split_words(pieces(rows.column("text")))
            size, comma = len(vocabulary), pc.index(vocabulary, ",").as_py()
            langs = pc.fill_null(rows.column("lang"), NO_LANGUAGE).dictionary_encode()
            text = owners(offsets)
            # the next word and the one after it; ``size`` where the piece has ended
            goes_on = np.append((text[1:] == text[:-1]) & (codes[1:] != comma), False)[: len(codes)]
            second = np.where(goes_on, np.roll(codes, -1), size)
            third = np.where(goes_on, np.roll(second, -1), size)
            words = codes != comma
            key = langs.indices.to_numpy()[text].astype(np.int64) * size + codes
            tails, tail = np.unique((second * (size + 1) + third)[words], return_inverse=True)
            entries, seen = np.unique(key[words] * max(1, len(tails)) + tail, return_counts=True)
            if not len(entries):
                continue
            key, tail = entries // len(tails), entries % len(tails)
            second, third = tails // (size + 1), tails % (size + 1)
            # stripes of common words are cut by their second word
            split = cuts[pc.fill_null(pc.index_in(vocabulary, hot), len(hot)).to_numpy()][key % size]
            spread = np.append(hash_strings(vocabulary), np.uint64(0))[second] if len(hot) else np.zeros(len(tails), np.uint64)
            part = (spread[tail] % split.astype(np.uint64)).astype(np.int64)
            order = np.lexsort((part, key))
            key, part, tail, seen = key[order], part[order], tail[order], seen[order]
            begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])))
            lengths = np.diff(begins, append=len(key))
            within = np.arange(len(key)) - np.repeat(begins, lengths)
            begins = np.flatnonzero(within % ROW_ENTRIES == 0)
            ends = pa.array(np.append(begins, len(key)).astype(np.int32))
            named = pa.concat_arrays([vocabulary, pa.array([""])])
            following = pc.ascii_rtrim(pc.binary_join_element_wise(named.take(pa.array(second)), named.take(pa.array(third)), " "), " ")
            columns = [
                langs.dictionary.take(pa.array(key[begins] // size)), vocabulary.take(pa.array(key[begins] % size)), pa.array(part[begins].astype(np.int32)),
                pc.binary_join(pa.ListArray.from_arrays(ends, following.take(pa.array(tail))), "\n"), pa.ListArray.from_arrays(ends, pa.array(seen.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "part", "tails", "seen"])

    return run


def _counts(stripes: pa.Table, langs: pa.Array, words: pa.Array, least: int) -> pa.RecordBatch:
    """Phrases with their counts from merged entries (key, tail, seen), where
    ``key`` is a place in ``langs`` and ``words``. Single words are all there,
    longer phrases from ``least`` occurrences on."""
    key, seen = stripes["key"].to_numpy(), stripes["seen"].to_numpy()
    tails = stripes["tail"].combine_chunks()
    total = np.zeros(len(words), np.int64)
    np.add.at(total, key, seen)
    second = pc.list_element(pc.split_pattern(tails, " ", max_splits=1), 0)
    pairs = pa.table([stripes["key"], second, stripes["seen"]], ["key", "tail", "seen"]).group_by(["key", "tail"]).aggregate([("seen", "sum")])
    pairs = pairs.filter(pc.and_(pc.greater_equal(pairs["seen_sum"], least), pc.not_equal(pairs["tail"], "")))
    triples = stripes.filter(pc.and_(pc.greater_equal(stripes["seen"], least), pc.match_substring(stripes["tail"], " ")))
    keys = pa.concat_arrays([pa.array(np.arange(len(words))), pairs["key"].combine_chunks(), triples["key"].combine_chunks()])
    tail = pa.concat_arrays([pa.nulls(len(words), pa.string()), pairs["tail"].combine_chunks(), triples["tail"].combine_chunks()])
    counts = np.concatenate((total, pairs["seen_sum"].to_numpy(), triples["seen"].to_numpy()))
    length = np.repeat(np.array([1, 2, 3], np.int32), [len(words), len(pairs), len(triples)])
    phrase = pc.binary_join_element_wise(words.take(keys), tail, " ", null_handling="skip")
    return pa.RecordBatch.from_arrays([langs.take(keys), phrase, pa.array(length), pa.array(counts)], ["lang", "phrase", "length", "f"])


def _merged(least: int):
    """Merges stripes of equal keys, which come one after the other; only the
    counter of the key at hand is held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, word, part = (batch.column(c) for c in ("lang", "word", "part"))
            differs = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (lang, word, part)]
            begins = np.append(0, np.flatnonzero(differs[0] | differs[1] | differs[2]) + 1)
            rows = np.repeat(np.arange(len(begins)), np.diff(begins, append=batch.num_rows))
            seen = batch.column("seen")
            lengths = pc.list_value_length(seen).to_numpy()
            entries = pa.table(
                [np.repeat(rows, lengths), pc.split_pattern(batch.column("tails"), "\n").flatten(), pc.cast(seen.flatten(), pa.int64())], ["key", "tail", "seen"]
            )
            named = [(lang[i].as_py(), word[i].as_py(), part[i].as_py()) for i in (0, batch.num_rows - 1)]
            if held is not None and name == named[0]:
                entries = pa.concat_tables([held, entries])
            elif held is not None:
                yield _counts(held, pa.array([name[0]]), pa.array([name[1]]), least)
            merged = entries.group_by(["key", "tail"]).aggregate([("seen", "sum")]).rename_columns(["key", "tail", "seen"])
            last = pc.equal(merged["key"], len(begins) - 1)
            held, name = merged.filter(last), named[1]
            held = held.set_column(0, "key", pa.array(np.zeros(len(held), np.int64)))
            if len(begins) > 1:
                first = pa.array(begins[:-1])
                yield _counts(merged.filter(pc.invert(last)), lang.take(first), word.take(first), least)
        if held is not None:
            yield _counts(held, pa.array([name[0]]), pa.array([name[1]]), least)

    return run


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """lang, ``phrase``, its ``length`` in words and its occurrences ``f``: all
    single words, and phrases of two and three words that occur ``least`` times."""
    rows = docs.select(F.col("lang").cast("string"), "text")
    stripes = rows.mapInArrow(_stripes(common_words(rows)), "lang string, word string, part int, tails string, seen array<int>")
    keys = ["lang", "word", "part"]
    counted = stripes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_merged(least), "lang string, phrase string, length int, f long")
    counted = staged(counted, "phrase-parts")
    words = counted.filter("length = 1").groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    return counted.filter("length > 1").unionByName(words)


def collocations(docs: DataFrame, least: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, most: int = MOST) -> DataFrame:
    """Each language's ``most`` strongest phrases by ``rank``: how often the
    phrase occurs (``a``), its two parts (``l``, ``r``), all words (``n``), and
    ``score``, a million times a * a / (l * r), rounded down.

    A phrase of three words is cut where its score is lowest. Phrases of two
    words are left out if a longer one covers ``covered_percent`` of their
    occurrences. A null language is ``und``; null and empty texts have no
    phrases, repeated rows count each, other columns are ignored, and an empty
    table gives an empty result. Counts are exact up to 15 digits.
    """
    counts = staged(phrase_counts(docs, least), "phrase-counts")
    total = counts.filter("length = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.filter(F.col("f") >= least).select("lang", "phrase", "f")
    phrases = counts.filter("length > 1").withColumnRenamed("f", "a")

    ends = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = phrases.filter("length = 3").select("lang", F.explode(F.array_distinct(ends)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS left", "substring_index(phrase, ' ', k - length) AS right"
    )
    cuts = cuts.join(frequent.toDF("lang", "left", "l"), ["lang", "left"]).join(frequent.toDF("lang", "right", "r"), ["lang", "right"])
    wide = [F.col(c).cast("decimal(15,0)") for c in "alr"]
    score = F.expr("millions div parts")
    cuts = cuts.withColumn("millions", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0])).withColumn("parts", wide[1] * wide[2])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
