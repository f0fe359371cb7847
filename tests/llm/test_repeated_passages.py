import random

import numpy as np
import pyarrow as pa

from lineworks.llm.passage_partners import closest
from lineworks.llm.queries import repeated_passages
from lineworks.llm.repeated_passages import GAP_COST, WORD_SCORE, chains, find_repeated_passages, may_hold_passage, near_bits

RNG = random.Random(8)


def prose(n):
    """Made-up words that do not repeat by chance."""
    return ["".join(RNG.choices("abcdeéfgh", k=7)) for _ in range(n)]


def test_finds_shared_passages_only(spark):
    passage, other = prose(60), prose(55)
    fuzzy = [*passage[:20], "changed", *passage[21:40], "added", *passage[40:]]
    texts = {
        1: prose(200) + passage + prose(30),
        2: passage + prose(90),
        3: prose(3) + fuzzy,
        4: prose(400),
        5: prose(20) + passage[:30] + prose(40),
        6: prose(4000) + other + prose(10),
        7: other + prose(500) + passage,
        8: [],
        9: ["same"] * 20_000,
        10: passage,
    }
    rows = [(k, " ".join(t), 0) for k, t in texts.items()] + [(11, None, 1), (None, " ".join(passage), 1), (12, " ".join(texts[10]), 1), (12, " ".join(texts[10]), 2)]
    got = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 6, 7, 10, 12}
    assert {frozenset((r.doc_id, r.other_doc_id)) for r in got if r.doc_id == 6} == {frozenset((6, 7))}
    text = dict((k, t) for k, t, _ in rows)
    for r in got:
        shared = other if {r.doc_id, r.other_doc_id} == {6, 7} else fuzzy if r.doc_id == 3 else passage
        assert text[r.doc_id][r.start : r.end] == " ".join(shared)
        assert r.same_words <= r.words
        assert r.words - r.same_words <= 2


def test_passages_of_lines_that_are_common_elsewhere(spark):
    """Each line is also in an earlier and a later document, which share nothing else with the passage."""
    passages = [[prose(20) for _ in range(3)] for _ in range(20)]
    texts = {}
    for k, lines in enumerate(passages):
        for n, line in enumerate(lines):
            texts[10 * k + n] = prose(70) + line + prose(70)
            texts[5000 + 10 * k + n] = prose(70) + line + prose(70)
        for copy in (1000, 2000):
            texts[copy + k] = prose(70) + sum(lines, []) + prose(70)
    got = find_repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id, r.words) for r in got} == {(a + k, b + k, 60) for k in range(20) for a, b in ((1000, 2000), (2000, 1000))}


def test_edited_passages_of_lines_that_are_common_elsewhere(spark):
    """Both documents with a passage lie between others that hold one of its lines, and no long run is unedited."""
    texts = {}
    for k in range(20):
        lines = [prose(26) for _ in range(2)]
        for n, line in enumerate(lines):
            texts[10 * k + n] = prose(70) + line + prose(70)
            texts[5000 + 10 * k + n] = prose(70) + line + prose(70)
        for copy in (1000, 2000):
            texts[copy + k] = prose(70) + lines[0] + prose(3) + lines[1] + prose(70)
    got = find_repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id, r.words, r.same_words) for r in got} == {(a + k, b + k, 55, 52) for k in range(20) for a, b in ((1000, 2000), (2000, 1000))}


def test_passages_with_one_unbroken_run(spark):
    """Changed words leave a single run that is long enough to hold a seed for sure."""
    texts = {}
    for k in range(20):
        passage = prose(60)
        changed = [x if 22 <= n < 38 or n % 8 != 5 else "changed" for n, x in enumerate(passage)]
        texts[k], texts[100 + k] = prose(80) + passage + prose(80), prose(30) + changed + prose(80)
    got = find_repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in got} == {(a + k, b + k) for k in range(20) for a, b in ((0, 100), (100, 0))}


def test_passages_with_a_changed_phrase_near_an_end(spark):
    texts, sizes = {}, {}
    for k, (size, at) in enumerate([(50, 10), (50, 36), (55, 8), (55, 42), (60, 10), (60, 46)]):
        passage = prose(size)
        texts[k], texts[100 + k] = prose(80) + passage + prose(80), prose(70) + passage[:at] + prose(4) + passage[at + 4 :] + prose(80)
        sizes[k] = size
    got = find_repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.words, r.same_words) for r in got} == {(n + k, size, size - 4) for k, size in sizes.items() for n in (0, 100)}


def test_bits_never_rule_out_a_passage():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(400):
        a = rng.integers(1 << 63, size=104).astype(np.uint64)
        b = np.where(rng.random(104) < rng.choice([0.1, 0.2, 0.3, 1]), rng.integers(1 << 63, size=104).astype(np.uint64), a)
        b[48:56] = a[48:56]
        total = np.concatenate([[0], np.cumsum(a == b)])
        holds = any(100 * (total[j] - total[i]) >= 80 * (j - i) for i in range(49) for j in range(max(56, i + 50), 105))
        differing = near_bits(a, np.array([48]), 8) ^ near_bits(b, np.array([48]), 8)
        possible = may_hold_passage(np.array([8]), differing, differing, 50, 80)[0]
        assert possible or not holds
        ruled_out += not possible
    assert ruled_out > 80


def test_closest_places_equal_plain_search():
    rng = np.random.default_rng(7)
    around = rng.integers(1, 200, (90, 84)).astype(np.uint8)
    for k in range(1, 90):
        copied = rng.random(84) < rng.choice([0, 0.7, 0.9])
        around[k, copied] = around[rng.integers(k), copied]
    ids, seeds, asks = np.arange(90) // 2, np.sort(rng.integers(0, 4, 90)), rng.random(90) < 0.7
    zeros = np.zeros(90, np.int32)
    rows = pa.table({"id": ids, "place": np.arange(90, dtype=np.int32), "seed": seeds, "one": zeros, "two": zeros, "asks": asks, "answers": zeros == 0, "around": [a.tobytes() for a in around]})
    want = {}
    for a in np.flatnonzero(asks):
        differing = {b: min((around[a, :k] != around[b, :k]).sum() + (around[a, 42 : 84 - k] != around[b, 42 : 84 - k]).sum() for k in range(43)) for b in range(90) if seeds[a] == seeds[b] and ids[a] != ids[b]}
        best = min((n, ids[b], b) for b, n in differing.items())
        if best[0] <= 10:
            want[a] = (best[2], best[0])
    got = closest(rows, 42, 10).to_pylist()
    assert len(want) > 20
    assert {r["place"]: (r["other_place"], r["differing_words"]) for r in got} == want


def test_chains_equal_plain_search():
    rng = np.random.default_rng(6)
    for _ in range(60):
        n = rng.integers(1, 9)
        found = np.column_stack([rng.integers(0, 90, n), rng.integers(0, 90, n), rng.integers(3, 12, n)])
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        score = {}
        for k in sorted(range(n), key=lambda k: found[k, 0]):
            a, b, size = found[k]
            earlier = [score[j] - GAP_COST * (a + b - found[j, 0] - found[j, 1] - 2 * found[j, 2]) for j in score if found[j, 0] + found[j, 2] <= a and found[j, 1] + found[j, 2] <= b]
            score[k] = WORD_SCORE * size + max([0, *earlier])
        best = chains(found)[0]
        total = sum(WORD_SCORE * found[k, 2] for k in best)
        total -= sum(GAP_COST * (found[k, :2].sum() - found[j, :2].sum() - 2 * found[j, 2]) for j, k in zip(best, best[1:], strict=False))
        assert abs(total - max(score.values())) < 1e-9


def test_empty_table(spark):
    assert find_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_query_finds_exact_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    holders = {}
    for r in rows:
        w = (r.text or "").lower().split()
        for k in range(len(w) - 50):
            holders.setdefault(tuple(w[k : k + 51]), set()).add(r.doc_id)
    want = set().union(*(h for h in holders.values() if len(h) > 1))
    got = {r.doc_id for r in repeated_passages(spark, folder).collect()}
    assert want
    assert want <= got
    assert len(got) < 1.3 * len(want)
