"""Lexical search, whitening and SentencePiece against brute-force versions and the library, odd rows included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs, lexical_search, piece_bpe, vector_search, whitening
from shelfwise.plans.storage import stager

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(docs, queries, k):
    fold = lambda text: TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    held = {i: Counter(fold(t)) for i, t in docs}
    n, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    holding, out = Counter(t for c in held.values() for t in c), set()
    for item, text in queries:
        scores = []
        for i, c in held.items():
            damping = 25 + 75 * c.total() * n // total if total else 0
            points = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in fold(text) if t in c
            )
            scores += [(-points, i)] if points else []
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(7)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "-- !!"), (703, "É W1 É-W2 日本"), (704, " ".join(word() for _ in range(50_000)))]
    docs += [(800 + i, docs[3][1]) for i in range(30)]  # ties
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(40)]
    queries += [(50, None), (51, "unheard of"), (52, "É 日本 w1 W1 w1"), (53, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(table, asked, stager(spark, "test"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_search(docs, queries, 7)
    assert lexical_search.search(table.limit(0), asked, stager(spark, "test")).count() == 0
    assert lexical_search.search(table, asked.limit(0), stager(spark, "test")).count() == 0


def test_search_in_blocks_of_queries_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} c") for i in range(60)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, f"a{i} b{i} c c") for i in range(9)], "item_id long, text string")
    whole = lexical_search.search(docs, asked, stager(spark, "test")).collect()
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 30)
    assert sorted(lexical_search.search(docs, asked, stager(spark, "test")).collect()) == sorted(whole)


def test_accumulators_stop_and_survivors_stay_exact():
    # A rare term fixes the two best; the common one then only adds to them.
    lists = {0: (np.array([4, 9]), np.array([100, 90])), 1: (np.arange(50), np.full(50, 7))}
    places, scores = lexical_search.best_documents([(0, 1), (1, 2)], lists, 50, 2, 0)
    assert dict(zip(places.tolist(), scores.tolist())) == {4: 114, 9: 104}


def whitened(spark, vectors, k=4):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn("n", F.lit("clash"))
    return whitening.whiten(vector_search.integer_vectors(rows), stager(spark, "test"), k).collect()


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) * [9, 5, 3, 1, 0.5, 0.1]).tolist()
    vectors += [vectors[0]] * 50 + [None, [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], []]
    found = whitened(spark, vectors)
    rows = np.floor(256 * np.array(vectors[:450], np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(rows, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (rows - sums / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros_like(expected)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == int(((n * rows[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-10
    assert len(found) == 4 * 450 and np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    rng = np.random.default_rng(6)
    plain = rng.integers(-50, 50, size=(80, 2))
    vectors = [[float(a), float(b), float(a + b), 3.0, 3.0] for a, b in plain]
    found = whitened(spark, vectors)
    assert {r.component for r in found} == {1, 2} and max(r.identity_error for r in found) < 1e-9
    assert whitened(spark, [[1.0, 2.0]] * 5) == [] == whitened(spark, [None])


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    parts = ["a", "b", "e", "th", "he", "ing", " ", "  ", "▁", "\n", "é", "日本", "́", "😀", "\0", " " * 15, " " * 40, "<s>", "<0x0A>", "\t", "===="]
    texts = [None, "", " ", "\n", "x" * 5000, "日本語" * 2000, "a b " * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = piece_bpe.encode_documents(rows, MODEL).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == library.decode(ids)
    assert piece_bpe.encode_documents(rows.limit(0), MODEL).count() == 0


def test_any_ids_decode_like_the_library():
    import sentencepiece

    library, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(2)
    with open(MODEL, "rb") as f:
        codec = piece_bpe.Codec(f.read())
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(131, 259), rng.randrange(259, 32000)]) for _ in range(rng.randint(1, 6))]
        assert codec.decode(np.array(ids, np.int32).tobytes()) == library.decode(ids)


def test_job_columns(spark, sf0001):
    """The jobs' digests and columns, against the library and the operators' own results."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = dict(jobs.read(spark, sf0001, "documents").select("doc_id", "text").collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = jobs.piece_digests(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(texts[r.doc_id] or ""))
    queries = jobs.read(spark, sf0001, "benchmark").select("item_id", "text").collect()
    assert {tuple(r) for r in jobs.ranked_documents(spark, sf0001).collect()} == brute_search(texts.items(), queries, 10)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert jobs.whitened_vectors(spark, sf0001).columns == columns
