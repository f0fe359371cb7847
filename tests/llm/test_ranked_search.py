import math
from collections import Counter

import numpy as np
import pytest

from lineworks.llm import ranked_search
from lineworks.llm.queries import similar_documents
from lineworks.llm.ranked_search import K1, B, best_matches


def expected(documents, queries, k):
    """BM25 of every document for every query, in plain Python."""
    counts = [(i, Counter((t or "").encode().lower().split())) for i, t in documents]
    mean = sum(c.total() for _, c in counts) / len(counts)
    holders = Counter(w for _, c in counts for w in c)
    out = {}
    for query, text in queries:
        scores = []
        for i, c in counts:
            norm = K1 * (1 - B + B * c.total() / mean)
            score = sum(n * math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5)) * c[w] * (K1 + 1) / (c[w] + norm) for w, n in Counter((text or "").encode().lower().split()).items() if w in c)
            if score:
                scores.append((-round(score, 6), i))
        out[query] = sorted(scores)[:k]
    return {q: v for q, v in out.items() if v}


def assert_equal(got, want):
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(want)
    for query, rows in by_query.items():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.score for r in rows] == pytest.approx([-s for s, _ in want[query]], abs=2e-5)
        last = want[query][-1][0]
        assert {r.doc_id for r in rows if -r.score < last - 2e-5} == {i for s, i in want[query] if s < last - 2e-5}


# Texts made up for the test.
DOCUMENTS = [(1, "a b c"), (2, "a a a b"), (3, None), (4, ""), (5, "x y z " * 9000), (6, "a b c"), (7, "C"), *[(100 + n, f"a common w{n % 7} w{n}") for n in range(90)]]


def test_odd_rows_and_ties(spark):
    queries = [(1, "a b"), (2, None), (3, "unknown"), (4, "x " * 5000), (5, "common a a w3 w40"), (6, "c")]
    documents = spark.createDataFrame([(*r, 1) for r in DOCUMENTS], "doc_id long, text string, size int")
    asked = spark.createDataFrame(queries, "query_id long, text string")
    got = best_matches(documents, asked, 3).collect()
    assert_equal(got, expected(DOCUMENTS, queries, 3))
    assert [r.doc_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 1][1:] == [1, 6]
    assert best_matches(documents.where("false"), asked).collect() == []
    assert best_matches(documents, asked.where("false")).collect() == []


@pytest.mark.parametrize("shard_words", [ranked_search.SHARD_WORDS, 20_000])
def test_query_equals_full_scores(spark, data_dir, monkeypatch, shard_words):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert_equal(similar_documents(spark, folder).collect(), expected(rows, [r for r in rows if r[0] % 100 == 0], 10))


def test_common_words_are_added_up_for_all_queries_at_once(monkeypatch):
    random = np.random.default_rng(5)
    terms = [np.flatnonzero(random.random(200) < np.linspace(0.9, 0.01, 200)) for _ in range(300)]
    documents = np.arange(300), np.array([len(x) for x in terms]), terms, [np.ones(len(x)) for x in terms], 50.0
    index = ranked_search.ShardIndex(*documents)
    monkeypatch.setattr(ranked_search, "TABLE_CELLS", 0)
    plain = ranked_search.ShardIndex(*documents)
    assert len(index.table) > 100 and len(plain.table) == 0
    words, sizes = np.concatenate([*terms[:20], [999, 3, 3]]), np.array([*map(len, terms[:20]), 3, 0])
    factors = random.random(len(words))
    got = index.scores(sizes, index.places(words), factors)
    assert got == pytest.approx(plain.scores(sizes, plain.places(words), factors))
    assert [x > 0 for x in got[20]] == [3 in x for x in terms]
    assert not got[21].any()
