import random

from lineworks.llm import decontaminate
from lineworks.llm.decontaminate import Part, best_end, find_benchmark_items, normalised
from lineworks.llm.queries import benchmark_leaks


def plain_distance(pattern, text):
    """Smallest edit distance of the pattern to any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for k, p in enumerate(pattern, 1):
        new = [k]
        for j, c in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != c)))
        row = new
    return min(row), row.index(min(row))


def test_distance_equals_full_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        assert best_end(pattern, text) == plain_distance(pattern, text)


def test_pieces_cover_item():
    for errors in range(9):
        found = list(Part(0, "abcdefghijklmnop", errors).pieces())
        assert "".join(p.text for p in found) == "abcdefghijklmnop"
        assert len(found) == errors + 1


# Items and documents made up for the test.
ITEM = "Which of these seven rivers flows north through the old town before it reaches the sea?"
OTHER = "A train leaves at noon and covers ninety miles; how long does it take at sixty miles an hour?"


def edited(text, edits, seed):
    rng, out = random.Random(seed), list(text)
    for _ in range(edits):
        k = rng.randrange(len(out))
        out[k : k + rng.randrange(2)] = ["#"] * rng.randrange(2)
    return "".join(out)


def test_finds_edited_copies_only(spark, monkeypatch):
    budget = len(ITEM) // 10
    documents = [(k, f"Before  it.\n{edited(ITEM, k, k).upper()}\nAfter.") for k in range(budget + 1)]
    documents += [(90, None), (91, ""), (92, ITEM[:40]), (93, "word " * 100_000 + OTHER), (94, OTHER + " " + ITEM), (None, ITEM), (95, edited(ITEM, 60, 5))]
    frame = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, start int")
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, None), (4, "short"), (5, ITEM)], "item_id long, text string")
    want = {(k, i) for k in [*range(budget + 1), 94, None] for i in (1, 5)} | {(93, 2), (94, 2)}
    for block in (decontaminate.BLOCK_CHARACTERS, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", block)
        got = find_benchmark_items(frame, items).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
        assert len(got) == len(want)
    span = next(r for r in got if r.doc_id == 94 and r.item_id == 1)
    assert (OTHER + " " + ITEM)[span.start : span.end] == ITEM
    assert span.distance == 0


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(documents, items).collect() == []
    assert find_benchmark_items(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items).collect() == []


def test_query_finds_every_whole_item(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    exact = {(d.doc_id, i.item_id) for d in documents for i in items if normalised(i.text) in normalised(d.text or "")}
    got = benchmark_leaks(spark, folder).collect()
    assert exact
    assert exact <= {(r.doc_id, r.item_id) for r in got}
    assert {(r.doc_id, r.item_id) for r in got if r.distance == 0} == exact
    assert len(got) < 2 * len(exact)
