"""Packing, mixing, deduplication, search and archives against brute force, on rows made up for the tests."""

import base64
import collections
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, near_duplicates, neighbours, packing, repeated_passages, warc
from ledgerloom.session import run_dir

SCHEMA = "doc_id long, text string, content long, family string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def related_texts(seed, count=120):
    """Invented texts: edited copies, shared passages, repeated words, and odd ones."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcde") for _ in range(4))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = []
    for i in range(count):
        kind, words = i % 4, [word() for _ in range(chance.randint(1, 120))]
        if kind == 0:
            words = [word() if chance.random() < 0.02 * (i % 5) else w for w in base]
        elif kind == 1:
            words[5:5] = passage
        elif kind == 2 and i % 8 == 2:
            words = ["the"] * (60 * (i % 3) + 30)
        texts.append(" ".join(words))
    return [*enumerate(texts), (count, None), (count + 1, ""), (count + 2, "one Two"), (count + 3, "ONE two")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def test_packing_keeps_every_token_once_and_pads_little(spark):
    from tokenizers import Tokenizer

    texts = [*related_texts(1), (900, "I'm A.b's x!!'re é.́a <|endoftext|> ΣΑΣ 12.5,3 한글. " * 300)]
    rows = packing.pack(frame(spark, texts), TOKENIZER, window=256).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
    for doc_id, text in texts:
        whole = [i for _, ids in sorted(pieces[doc_id]) for i in ids]
        assert whole == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert 256 * (len(sequences) - 2) < sum(r.length for r in rows)
    assert packing.pack(frame(spark, []), TOKENIZER).count() == 0


def test_budget_flows_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0, 1.0), ("a", "y", 1000.0, 1.0), ("b", "x", 5000.0, 1.0), ("b", None, 50.0, 1.0)], "p string, q string, tokens double, weight double")
    shares = lambda budget: {(r.p, r.q): round(r.budget) for r in mixing.share_budget(leaves, ["p", "q"], budget, 1).collect()}
    assert shares(1000) == {("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 450, ("b", None): 50}
    assert shares(3000) == {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1850, ("b", None): 50}


def test_mixture_meets_its_budget(spark):
    docs = frame(spark, [(i, "w " * 10) for i in range(400)]).withColumn("family", F.when(F.col("doc_id") < 300, "big").otherwise("small"))
    taken = mixing.mix(docs, ["family"], 0.5, epochs=4).groupBy("family").agg(F.sum(F.col("tokens") * F.col("copies"))).collect()
    assert all(990 <= tokens <= 1020 for _, tokens in taken) and len(taken) == 2
    assert mixing.mix(docs.limit(0), ["family"], 0.5).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rows = related_texts(2)
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame(spark, rows), 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages_equal_brute_force(spark):
    rows, seen, expected = related_texts(3), {}, {}
    for i, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for j in range(len(words) - 49):
            if seen.setdefault(tuple(words[j : j + 50]), i) < i:
                gone[j : j + 50] = [True] * 50
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.repeated_passages(frame(spark, rows)).collect()}
    assert found == expected


def test_texts_around_a_window_have_all_their_windows():
    for count in range(61):
        text, _, first, windows, _ = repeated_passages.segments(pa.array([" ".join(f"w{i}" for i in range(count))]), 50, 24)
        assert [f + i for f, n in zip(first, windows) for i in range(n)] == list(range(count - 49)) and not text.any(), count


def test_neighbours_agree_with_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(1500, 16)).astype(np.float32).astype(float)
    vectors[100:140] = vectors[7]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.round(vectors @ vectors[q], 9)
        best = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:10]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750


def test_small_tables_give_all_their_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(24, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for rows, found in ((24, 20), (15, 14), (2, 1)):
        few = table.filter(F.col("vec_id") < rows)
        assert [r["count"] for r in neighbours.nearest(few, few).groupBy("query_id").count().collect()] == [found] * rows


def test_blocks_of_queries_give_the_same_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole, blocks = (neighbours.nearest(table, table, 5, shard_rows=100, query_rows=n) for n in (300, 40))
    assert sorted(whole.collect()) == sorted(blocks.collect()) and whole.count() == 1500


def test_archives_round_trip(spark):
    pages = [(i, f"http://h/{i}", f"<p>é{i % 7}</p>" * 50) for i in range(60)] + [(100, None, None), (101, "x", "")]
    path = f"{run_dir(spark, 'archive-test')}/records"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # many byte ranges within a file
    try:
        records = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    assert len(records) == len(pages)
    for i, _, html in pages:
        r, data = records[i], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = largest[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert r.payload == (data if first == i else b"")


def test_bytes_that_look_like_a_header_stay_in_their_record():
    # stored without compression, the made-up payload shows its bytes to the reader
    payload = b"x" + warc.HEADER[:3] * 3 + b"y"
    packer = zlib.compressobj(0, zlib.DEFLATED, warc.GZIP)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    member = packer.compress(warc._record(1, "u", payload, digest, None, "2024-01-01T00:00:00Z")) + packer.flush()
    assert gzip.decompress(member).startswith(b"WARC/1.1")
    chunks = [("range", c) for c in (member * 2).split(warc.HEADER[:3])]
    assert [r["payload"] for r in warc.records(iter(chunks), warc.HEADER[:3])] == [payload, payload]


def test_members_with_other_headers_are_read_too():
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    made_up = [b"<p>one</p>", b"<p>two</p>", b"<p>three</p>", b"<p>four</p>"]
    records = [warc._record(i, "u", p, digest(p), None, "2024-01-01T00:00:00Z") for i, p in enumerate(made_up)]
    archive = warc._member(records[0]) + gzip.compress(records[1], mtime=99) + gzip.compress(records[2], mtime=7) + warc._member(records[3])
    chunks = [("range", c) for c in archive.split(warc.HEADER)]
    assert [r["payload"] for r in warc.records(iter(chunks))] == made_up


def test_sets_of_lower_similarity_share_signatures():
    chance = np.random.default_rng(5)
    for percent, small, large in [(60, 40, 64), (50, 50, 99), (80, 80, 99)]:
        for _ in range(50):  # the smaller set lies within the larger one
            value = chance.integers(0, 2**63, large, dtype=np.int64).astype(np.uint64)
            owner = np.repeat([0, 1], [small, large])
            of, signature = near_duplicates.signatures(owner, np.concatenate((value[:small], value)), 2, percent)
            assert set(signature[of == 0]) & set(signature[of == 1])
