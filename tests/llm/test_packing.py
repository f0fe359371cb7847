import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineworks.llm.packing import bins, best_fit, crossover, evolve, pack_documents, pack_lengths, packed_sequences
from lineworks.llm.queries import packed_documents
from lineworks.llm.tokens import default_tokenizer, encoder


def pieces_of(packing):
    return sum((Counter({k: n * times for k, n in Counter(b).items()}) for b, times in packing), Counter())


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [[*e.ids, 0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def assert_packed(rows, ids, capacity):
    """Every token once, in gapless sequences within the capacity; returns the number of sequences."""
    places = defaultdict(list)
    found = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append(r)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert set(found) == set(ids)
    for doc_id, own in found.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids[doc_id])
        assert all(r.length == capacity for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[doc_id][r.start : r.start + r.length], "<u4").tobytes())
    return len(places)


def test_ids_equal_the_tokenizers_library():
    texts = ["", " ", "a  b\n\n c\t", "É'll don't 123 ۱۲ ¿? 🙂 x" * 50, "<|endoftext|> a<|endoftext|>", "x" * 5000, "   é", "ab" * 3000 + " \r\n"]
    assert [[*encoder(default_tokenizer()).ids(t).tolist(), 0] for t in texts] == expected_ids(texts)


def test_packings_hold_every_piece_once():
    rng = random.Random(4)
    for capacity in (10, 100, 2048):
        pieces = Counter(rng.randrange(1, capacity + 1) for _ in range(700))
        one, two = best_fit(pieces, capacity), best_fit(pieces, capacity, rng)
        child = crossover(one, two, pieces, capacity, rng)
        for packing in (one, two, child):
            assert pieces_of(packing) == pieces
            assert all(sum(b) <= capacity for b, _ in packing)


def test_islands_find_a_packing_without_room(spark):
    rng = random.Random(5)
    pieces = Counter()
    for _ in range(40):  # lengths cut from full bins, so that a perfect packing exists
        cuts = sorted(rng.sample(range(1, 300), rng.randrange(1, 4)))
        pieces.update(b - a for a, b in zip([0, *cuts], [*cuts, 300], strict=True))
    packing = pack_lengths(spark, pieces, 300)
    assert pieces_of(packing) == pieces
    assert bins(packing) <= 41


def fewest_bins(pieces: tuple[int, ...], capacity: int) -> int:
    """By trying every bin for every piece."""
    best = len(pieces)

    def place(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= pieces[k]:
                left = list(rooms)
                left.remove(room)
                place(k + 1, (*left, room - pieces[k]))
        place(k + 1, (*rooms, capacity - pieces[k]))

    place(0, ())
    return best


def test_small_inputs_get_the_fewest_bins():
    rng = random.Random(6)
    for _ in range(150):
        pieces = tuple(sorted((rng.randrange(1, 21) for _ in range(rng.randrange(2, 10))), reverse=True))
        packing = evolve([best_fit(Counter(pieces), 20)], Counter(pieces), 20, seed=1)
        assert pieces_of(packing) == Counter(pieces)
        assert bins(packing) == fewest_bins(pieces, 20), pieces


def test_odd_rows(spark):
    texts = [None, "", "one", "word " * 9000, "word " * 49, "é" * 30, "one"]
    rows = [(k, t, 7) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    ids = dict(enumerate(expected_ids(texts)))
    placed = pack_documents(documents, capacity=50)
    assert_packed(placed.collect(), ids, 50)
    sequences = [r.ids for r in packed_sequences(documents, placed, capacity=50).collect()]
    assert sum(map(len, sequences)) == sum(map(len, ids.values()))
    assert max(map(len, sequences)) <= 50
    repeated = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert pack_documents(repeated).select("sequence_id", "offset").distinct().count() == 4
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_query_packs_all_documents(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = dict(zip([d.doc_id for d in documents], expected_ids([d.text for d in documents]), strict=True))
    used = assert_packed(packed_documents(spark, folder).collect(), ids, 2048)
    assert used <= 1.005 * sum(map(len, ids.values())) / 2048 + 1
