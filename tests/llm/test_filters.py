"""Personal data, quality rules, toxicity and the quality classifier, on texts made up for the tests."""

import collections
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import personal_data, quality_model, quality_rules, toxicity

SCHEMA = "doc_id long, text string, kind string, start long"
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, match):
        digits = re.sub(r"[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_spans_equal_plain_patterns_on_random_texts():
    # invented characters and items, close together so that they touch
    chance, automaton = random.Random(5), personal_data._automaton()
    parts = ["a@b.c", "@", "x.y@z-1.org", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", ".", " ", "-", "7", "é", "4111111111111111"]
    for _ in range(3000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 9)))
        assert [s for s in personal_data.find_spans(text, automaton) if s[0] in BASE] == plain_spans(text), text


def test_cues_and_masking_keep_other_columns(spark):
    # invented account, login and secret
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00 ok", "a", 5), (2, "see ftp://me:hush@host password=abcdef12", "b", 6), (3, None, None, None), (3, "", "c", 7)]
    masked = {(r.doc_id, r.start): r.text for r in personal_data.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[(1, 5)] == "IBAN <ACCOUNT> ok"
    assert "hush" not in masked[(2, 6)] and "abcdef12" not in masked[(2, 6)]
    assert masked[(3, None)] is None and masked[(3, 7)] == ""


def plain_measures(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(runs)
    repeated = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def test_measures_equal_plain_counts():
    chance = random.Random(6)
    texts = ["".join(chance.choice(["a ", "b ", "é ", "c\n", "\n", "# ", "\t", "a b c d e "]) for _ in range(chance.randint(0, 60))) for _ in range(400)]
    found = quality_rules.Measures(pa.array([*texts, None]))
    names = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [list(map(int, r)) for r in zip(found.n_words, *(found[n] for n in names))] == [plain_measures(t) for t in [*texts, ""]]


def test_verdict_does_not_depend_on_rule_order(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(1, good, "", 0), (2, "short", "", 0), (3, good.upper(), "", 0), (4, "same " * 40, "", 0), (5, None, "", 0), (5, None, "", 0)]
    kept = [(r.doc_id, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(kept) == [(1, True), (2, False), (3, False), (4, False), (5, False), (5, False)]
    texts = pa.array([r[1] for r in rows])
    assert quality_rules.rejected(texts, quality_rules.RULES).tolist() == quality_rules.rejected(texts, quality_rules.RULES[::-1]).tolist()


@pytest.fixture(scope="module")
def labelled(spark):
    # invented words; "zorg" and "blarg" stand for insults, shouting for low quality
    chance = random.Random(7)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(chance.choice("abcdefg") for _ in range(5)) for _ in range(40)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        if toxic:
            for _ in range(chance.randint(1, 4)):
                words[chance.randrange(40)] = chance.choice(["Zorg!", "blarg,"])
        text = " ".join(words)
        docs.append((i, text if good else " ".join(w.upper() + "!!" for w in words), "", 0))
        labels.append((i, good, toxic))
    odd = [(1000, None, None, None), (1001, "", "", 0)]
    return spark.createDataFrame(docs + odd, SCHEMA), spark.createDataFrame([*labels, (None, 1, 1), (1000, 0, None)], "doc_id long, quality int, toxic int")


def test_toxicity_of_unseen_texts(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert len(found) == 602 and not found[1000].toxic and not found[1001].toxic
    assert sum(found[i].toxic == (i % 5 == 0) for i in range(1, 600, 2)) >= 295
    assert toxicity.train(docs.limit(0), labels).words == []


def test_quality_of_held_out_texts(labelled):
    docs, labels = labelled
    model = quality_model.train(docs, labels.filter(~quality_model.held_out(F.col("doc_id"))))
    score = {r.doc_id: r.score for r in quality_model.quality(docs, model).collect()}
    unseen = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum((score[i] >= 0.5) == (i % 3 > 0) for i in unseen) >= 0.97 * len(unseen)
    assert 0 <= score[1000] == score[1001] <= 1


def test_very_long_numbers_are_no_addresses():
    find = lambda text: personal_data.find_spans(text, personal_data._automaton())
    zeros = "0" * 5000
    assert find(f"1.{zeros}.2.3") == [("ip", 0, 5006)]  # leading zeros do not count
    assert find(f"1.{zeros}999.2.3") == [] and find(f"1.{'9' * 5000}.2.3") == []
