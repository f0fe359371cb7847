import random
import re

import numpy as np
import pytest

from lineworks.llm import jaccard_join
from lineworks.llm.jaccard_join import CountTree, Levels, joining_links, link_similar_documents
from lineworks.llm.queries import near_duplicate_documents


def shingle_set(text, size):
    lower = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def expected(rows, size, percent):
    """Components from all pairs, in plain Python."""
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and group[i] != group[j] and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(seed, words, copies):
    """Texts made up for the test: a base text and copies with a few replaced, added or lost words."""
    rng = random.Random(seed)
    base = [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(1 + max(2, words // 25))):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = [f"new{rng.randrange(99)}"] * rng.randrange(2)
        yield " ".join(text)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    texts = [t for seed, words in enumerate([4, 9, 12, 20, 31, 45, 70, 150, 400, 1500]) for t in edited_copies(seed, words, 14)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", texts[3], texts[50].upper(), "É x", "é x"]
    random.Random(5).shuffle(texts)
    rows = list(enumerate(texts))
    got = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=size, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows, size, percent)


def test_keys_meet_at_every_size():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        levels = Levels(percent)
        for size in [*range(4, 80), 300, 4000]:
            for _ in range(5):
                union = rng.integers(1 << 63, size=size).astype(np.uint64)
                apart = size * (100 - percent) // 100
                cut = rng.integers(apart + 1)
                a, b = union[cut:], np.concatenate([union[:cut], union[apart:]])
                if 0 < apart and set(a.tolist()) != set(b.tolist()):
                    (keys_a, least_a), (keys_b, least_b) = levels.keys(np.unique(a)), levels.keys(np.unique(b))
                    assert len(np.intersect1d(keys_a, keys_b)) >= max(least_a, least_b) > 0, (percent, size)


def test_tree_bound_loses_no_pair():
    rng = np.random.default_rng(2)
    pool = rng.integers(1 << 63, size=150).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, rng.integers(100, 150), replace=False)) for _ in range(120)]
    tree = CountTree(sets)
    for k, a in enumerate(sets):
        near = set(tree.near(k, np.ones(len(sets), bool), 80).tolist())
        similar = {j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
        assert similar <= near
    assert len(joining_links(sets, 80)) < len(sets)


def test_odd_tables(spark):
    rows = [(None, "a b c d", 1), (7, "a b c d", 2), (7, "a b c d", 3), (None, "e f", 4)]
    got = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string, keys int"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert link_similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_query_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_documents(spark, folder).collect()}
    assert got == expected(rows, 3, 90)


def test_many_short_near_copies_are_searched_in_several_tasks(spark, monkeypatch):
    # Texts made up for the test: chains of copies, each with one word more changed than the one before.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    rows = []
    for chain in range(3):
        text = [f"w{chain}x{k}" for k in range(60)]
        for step in range(50):
            text[(7 * step) % 60] = f"new{chain}y{step}"
            rows.append((1000 * chain + step, " ".join(text)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_similar_documents(documents, shingle_words=1, percent=90).collect()}
    assert got == {k: k // 1000 * 1000 for k, _ in rows}
