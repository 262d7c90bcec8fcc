"""Token files, collocations and clusters against brute force, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerloom.llm import centroids, phrases, token_files
from ledgerloom.session import run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("count", [1, 511, 512, 513, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_blocks_give_back_every_id(count, top):
    ids = np.random.default_rng(count).integers(0, top, count, dtype=np.uint64).astype(np.uint32)
    ids[::50] = top - 1
    index, data = token_files.pack_blocks(ids)
    for begin, end in [(0, count), (count // 3, count // 2 + 1), (count - 1, count)]:
        assert (token_files.unpack_blocks(index, memoryview(data), begin, end) == ids[begin:end]).all()


def test_rare_large_ids_become_exceptions():
    ids = np.full(512, 1000, np.uint32)
    ids += np.arange(512, dtype=np.uint32) % 4
    ids[7] = 50_000
    index, data = token_files.pack_blocks(ids)
    assert index["least"] == 1000 and index["width"] == 2 and index["exceptions"] == 1
    assert len(data) == 512 * 2 // 8 + token_files.EXCEPTION.itemsize


def test_token_files_give_back_every_document_in_order(spark):
    from tokenizers import Tokenizer

    odd = [
        None, "", "   ", "a   b", "  x  y \n\n z\n", "don't's  <|endoftext|> <|endoftext|>  a", "\x00 a\x0b\x0bb", "a   b　 c", "한글 . 12 3 ", "a\x1c  b\x85 ",
        "Word word, word.\n" * 20_000,
    ]
    rows = [(i * 7 % 101, f"text {i}  of  {i % 5} " * (i % 9)) for i in range(100)] + [(1000 + i, t) for i, t in enumerate(odd)] + [(None, "no id"), (5, "same id"), (5, "same id")]
    path = run_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, TOKENIZER)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_file(TOKENIZER), 0
    expected = collections.Counter((i, *plain.encode(t or "", add_special_tokens=False).ids, token_files.END_ID) for i, t in rows)
    assert collections.Counter((r.doc_id, *r.ids) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        at += r.n_tokens


def test_token_files_of_an_empty_table_and_damaged_ones(spark):
    path = run_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0
    segment = token_files.write_segment(0, 0, np.array([(1, True, 3)], token_files.DOCUMENT), np.arange(3, dtype=np.uint32))
    assert token_files.read_segment(segment).ids(0, 3).tolist() == [0, 1, 2]
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_segment(segment[:-1] + b"\xff")


def counted_collocations(rows, least, covered, most):
    """The plain definition, with whole counters in memory."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        wider = collections.Counter()
        for p in candidates:
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                wider[part] = max(wider[part], f[p])
        for p in candidates:
            a = f[p]
            if len(p) == 2 and p in wider and 100 * wider[p] >= covered * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("common", [phrases.COMMON_SHARE, 0.02, 1.0])
def test_collocations_match_plain_counting(spark, monkeypatch, common):
    monkeypatch.setattr(phrases, "COMMON_SHARE", common)  # how stripes are cut must not matter
    monkeypatch.setattr(phrases, "ROW_ENTRIES", 7)
    chance = random.Random(3)
    words = ["The", "the", "new", "york", "times", "é", "Σ", "x y", "#", *"abcdefgh"]
    text = lambda: "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]) for _ in range(chance.randint(0, 60)))
    rows = [(chance.choice(["en", "en", "de", None, "und"]), text() + " new york times " * (i % 3)) for i in range(400)]
    rows += [("en", None), ("en", ""), (None, " ,, "), ("fr", "only once"), ("en", "new york " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, f long, phrase string").repartition(5)
    for most in (30, 100_000):
        assert sorted(map(tuple, phrases.collocations(docs, most=most).collect())) == counted_collocations(rows, 10, 50, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def plain_clusters(rows, clusters, rounds):
    """Every distance of every round, in whole numbers."""
    vectors = np.array([np.floor(256 * np.array(v, float)).astype(int) for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centers = vectors[order[:clusters]].copy()
    measure = lambda: ((vectors[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = measure().argmin(axis=1)
        for c in set(nearest.tolist()):
            own = vectors[nearest == c]
            centers[c] = own.sum(axis=0) // len(own)
    distance = measure()
    nearest, least = distance.argmin(axis=1), distance.min(axis=1)
    text = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centers]
    return sorted((i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), text[c]) for (i, _), c, d in zip(rows, nearest, least))


@pytest.mark.parametrize("count", [3, 1500])
def test_clusters_match_plain_distances(spark, count):
    chance = np.random.default_rng(count)
    middles = chance.normal(size=(12, 64))
    rows = [(i, [float(x) for x in np.round(middles[i % 12] * (i % 3) + chance.normal(size=64) * 0.3, 2)]) for i in range(count)]
    rows += [(i + 10_000, v) for i, v in rows[: count // 5]] + [rows[0], rows[0]]  # copies tie
    odd = [(-1, None), (-2, []), (-3, [1.0] * 63), (-4, [1.0] * 63 + [None]), (-5, [float("nan")] + [0.0] * 63), (-6, [float("inf")] * 64)]
    frame = spark.createDataFrame([(i, v, 5) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    assert sorted(map(tuple, centroids.cluster(frame, 10).collect())) == plain_clusters(rows, 10, 5)
    assert centroids.cluster(frame.limit(0)).count() == 0


def test_bounds_spare_most_distances_and_stay_exact():
    chance = np.random.default_rng(1)
    middles = chance.normal(size=(8, 16)) * 300
    vectors = np.floor(middles[chance.integers(0, 8, 4000)] + chance.normal(size=(4000, 16)) * 20)
    history = [middles + chance.normal(size=middles.shape) * 5]
    state = [np.zeros(4000, np.int32), np.zeros(4000), np.zeros(4000), np.full(4000, -1, np.int32)]
    assert centroids.assign(vectors, *state, np.array(history)) == 4000
    for step in range(5):  # the centroids circle: their drifts add up, their displacement does not
        history.append(history[0] + 15 * np.array([np.cos(step), np.sin(step)] + [0] * 14))
        again = centroids.assign(vectors, *state, np.array(history))
        assert again < 400
        assert (state[0] == centroids.squares(vectors, history[-1]).argmin(axis=1)).all()
