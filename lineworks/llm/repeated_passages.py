"""Passages that repeat across documents, also with a few words changed.

Winnowed runs of words are the seeds.  Each seed that several documents hold links
its places to its place in the first and in the last of these documents, so a
passage in many documents gives two links a place, not one for every pair.  These two
may share no more than the seed, so places of a seed with further holders are also
linked to the first and last document that hold the long run of words from there on.
The long run is as long as the shortest passage leaves room for behind its first seed.
Places of such a seed that are in no passage after that are compared with all its other
places, so an edited passage is found whichever documents hold it (``passage_partners``).

Per pair of documents, linked places on one diagonal are merged into anchors, and
anchors are chained in order in both texts; a Fenwick tree finds each anchor's best
predecessor under a cost for the gap between them.  The words of each chain are then
aligned: along the anchors' diagonals, with one change of diagonal between two
anchors, and a margin beyond both ends.  The longest stretches where enough words agree are the
passages, so one chain through two heavily edited copies can give several.

Of each text the longest chains that together cover its linked words are aligned first.
Others are aligned only where they reach beyond the passages found by then, so a passage
in many documents is not aligned with each of its partners.

An exact run of ``seed_words + window - 1`` words always holds a seed, and there is
one in every ``window`` places, so the chain of an exact passage lacks less than
``window`` words at either end.  A chain can be as short as one seed.  As most of these
are chance finds, each seed carries one bit of every word near it, and a chain on one
diagonal is left out if these bits rule out a passage.

Defined results for odd rows: null texts, null ids and texts with too few words
hold no passages; rows with equal ids are one document, and passages between them
are not reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.passage_partners import closest_partners
from lineworks.llm.storage import stored
from lineworks.llm.words import mix, shingles, words

#: Chain cost for each word of a gap, and score for each word of an anchor.
GAP_COST, WORD_SCORE = 0.25, 1.0
#: Words that are aligned beyond a chain's ends; a longer exact run would hold a seed.
MARGIN = 48
#: Words on either side of a seed of which it carries one bit.
NEAR = 32
#: Size of cut stretches that a task holds before it passes them on.
CUT_BYTES = 1 << 24

_CHAIN_SCHEMA = "id long, low int, high int, other long, other_low int, other_high int, anchors binary, from_word int, to_word int, first boolean"
_RESULT_SCHEMA = "doc_id long, start long, end long, words int, same_words int, other_doc_id long, other_start long, other_end long, from_word int"


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in every window."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def without_runs(places: np.ndarray, hashes: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """One seed a window where the same words go on and on, numbered so that such stretches are linked in order."""
    if not len(places):
        return places, hashes
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (np.diff(places) <= window) & (texts[1:] == texts[:-1])])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(places))))
    number = (places - places[first]) // window
    kept = ~again | (number != np.concatenate([[0], number[:-1]]))
    return places[kept], np.where(number > 0, mix(hashes + number.astype(np.uint64)), hashes)[kept]


def near_bits(hashes: np.ndarray, places: np.ndarray, seed_words: int) -> np.ndarray:
    """One bit of each word near the seeds at ``places``: those before in the low half, nearest first, then those after."""
    bits = np.concatenate([np.zeros(NEAR, np.uint8), (hashes & np.uint64(1)).astype(np.uint8), np.zeros(NEAR, np.uint8)])
    step = np.concatenate([np.arange(NEAR - 1, -1, -1), np.arange(NEAR, 2 * NEAR) + seed_words])
    return np.packbits(bits[places[:, None] + step], axis=1, bitorder="little").view(np.int64).ravel()


def may_hold_passage(length: np.ndarray, before: np.ndarray, after: np.ndarray, least_words: int, least_percent: int) -> np.ndarray:
    """Whether anchors can lie in a passage, by the bits that differ before their first and after their last seed.

    Words without a known bit, up to the margin, count as agreeing.
    """

    def scores(differing: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(np.ascontiguousarray(differing).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        words = np.zeros((len(bits), MARGIN + 1), np.int64)
        words[:, 1 : NEAR + 1] = bits[:, :NEAR]
        return (100 - least_percent) * np.arange(MARGIN + 1) - 100 * words.cumsum(1)

    left, right = scores(before), scores(after >> NEAR)
    right = np.maximum.accumulate(right[:, ::-1], axis=1)[:, ::-1]  # best reach of at least so many words
    needed = least_words - length[:, None] - np.arange(MARGIN + 1)
    best = left + np.take_along_axis(right, np.clip(needed, 0, MARGIN), axis=1) + (100 - least_percent) * length[:, None]
    return ((best >= 0) & (needed <= MARGIN)).any(1)


def _seeds(seed_words: int, window: int, long_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                hashed, whole = shingles(w, seed_words)
                long, long_whole = shingles(w, long_words)
                bounds = w.bounds()
                chosen = winnow(hashed, window)  # over all texts; those that lie in two texts go
                edges = [winnow(hashed[a : max(a, b - seed_words + 1)], window) + a for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a - seed_words < 2 * window]
                chosen = np.unique(np.concatenate([chosen, *edges]).astype(np.int64)) if len(hashed) else chosen
                chosen = chosen[whole[chosen]]
                chosen, seed = without_runs(chosen, hashed[chosen], w.text[chosen], window)
                text = w.text[chosen]
                place = (chosen - bounds[text - w.first]).astype(np.int32)
                ahead = np.zeros(len(chosen), np.int32)
                fits = chosen < len(long)
                ahead[fits] = long[chosen[fits]].astype(np.uint32).view(np.int32)
                fits[fits] = long_whole[chosen[fits]]
                columns = [batch.column(0).take(pa.array(text)), pa.array(place), pa.array(seed.view(np.int64)), pa.array(ahead, mask=~fits), pa.array(near_bits(w.hash, chosen, seed_words))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "place", "seed", "ahead", "near"])

    return run


def anchors(mine: np.ndarray, theirs: np.ndarray, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked places merged along diagonals: rows of place, other place and length, and which links are first and last in each."""
    order = np.lexsort((mine, mine - theirs))
    mine, theirs = mine[order], theirs[order]
    apart = np.flatnonzero((np.diff(mine - theirs) != 0) | (np.diff(mine) > 2 * MARGIN)) + 1
    first, last = np.concatenate([[0], apart]), np.concatenate([apart, [len(mine)]]) - 1
    merged = np.column_stack([mine[first], theirs[first], mine[last] - mine[first] + seed_words])
    by_place = np.lexsort((merged[:, 1], merged[:, 0]))
    return merged[by_place], order[first[by_place]], order[last[by_place]]


class Fenwick:
    """Largest value, with its item, among all places up to a given one."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, item))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while place > 0:
            best = max(best, self.best[place])
            place -= place & -place
        return best


def chains(found: np.ndarray) -> list[list[int]]:
    """Anchors in order in both texts, best chains first; each anchor is in one chain.

    An anchor follows one that ends before it in both texts.  The cost of the gap
    between them is taken as a difference of two terms, one for each anchor, so the
    tree holds one value for each anchor.
    """
    ends = sorted({int(b + n) for _, b, n in found})
    tree, score, before = Fenwick(len(ends)), [0.0] * len(found), [-1] * len(found)
    events = sorted([(int(a), 1, k) for k, (a, _, _) in enumerate(found)] + [(int(a + n), 0, k) for k, (a, _, n) in enumerate(found)])
    for _, starts, k in events:
        a, b, n = (int(x) for x in found[k])
        if starts:
            value, item = tree.up_to(bisect_left(ends, b + 1))
            score[k] = WORD_SCORE * n
            if value - GAP_COST * (a + b) > 0:
                score[k] += value - GAP_COST * (a + b)
                before[k] = item
        else:
            tree.put(bisect_left(ends, b + n), score[k] + GAP_COST * (a + b + 2 * n), k)
    out, used = [], set()
    for k in sorted(range(len(found)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(k)
            k = before[k]
        if chain:
            out.append(chain[::-1])
    return out


def first_to_align(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of a text's chains to align first: the longest ones, as long as each covers further words."""
    covered, chosen = np.zeros(high.max(initial=0), bool), np.zeros(len(low), bool)
    for k in np.argsort(low - high, kind="stable"):
        mine = covered[low[k] : high[k]]
        chosen[k] = not mine.all()
        mine[:] = True
    return chosen


def _chain(seed_words: int, least_words: int, least_percent: int):
    def run(links: pa.Table) -> pa.Table:
        mine, other, theirs, differing = (links.column(c).to_numpy() for c in ("place", "other", "other_place", "differing"))
        rows = []
        for partner in np.unique(other):
            own = other == partner
            found, first, last = anchors(mine[own].astype(np.int64), theirs[own].astype(np.int64), seed_words)
            possible = may_hold_passage(found[:, 2], differing[own][first], differing[own][last], least_words, least_percent)
            if len(found) == 1 and not possible[0]:
                continue
            for chain in chains(found):
                part = found[chain]
                low, high = int(part[0, 0]), int(part[-1, 0] + part[-1, 2])
                if len(chain) > 1 or possible[chain[0]]:
                    rows.append((links.column("id")[0].as_py(), max(0, low - MARGIN), high + MARGIN, int(partner), max(0, int(part[0, 1]) - MARGIN), int(part[-1, 1] + part[-1, 2]) + MARGIN, part.tobytes(), low, high))
        columns = list(zip(*rows, strict=True)) or [[]] * 9
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
        chosen = pa.array(first_to_align(np.array(columns[7], int), np.array(columns[8], int)))
        names = ["id", "low", "high", "other", "other_low", "other_high", "anchors", "from_word", "to_word"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names).append_column("first", chosen)

    return run


def pack_spans(spans: np.ndarray) -> bytes:
    """Rising starts and ends of words in about two bytes a word."""
    return zstandard.compress(np.diff(spans, axis=1, prepend=np.int32(0)).tobytes(), 1)


def unpack_spans(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int32).reshape(2, -1), axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes and character spans of stretches of texts; each text comes once, with all its ``stretches``."""

    def written(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", "low", "high", "hashes", "spans"])

    for batch in batches:
        ids, texts, stretches = (batch.column(c) for c in ("id", "text", "stretches"))
        rows, size = [], 0
        for w in words(texts):
            bounds = w.bounds().tolist()
            for k in range(w.first, w.last):
                a, b = bounds[k - w.first], bounds[k - w.first + 1]
                raw = np.frombuffer(texts[k].as_buffer() or b"", np.uint8)
                characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]).astype(np.int32)
                for stretch in stretches[k].as_py():
                    low, high = stretch["low"], stretch["high"]
                    chosen = slice(min(a + low, b), min(a + high, b))
                    hashes, spans = w.hash[chosen].astype(np.uint32).tobytes(), pack_spans(characters[np.stack([w.start[chosen], w.end[chosen]])])
                    rows.append((ids[k].as_py(), low, high, hashes, spans))
                    size += len(hashes) + len(spans)
                    if size > CUT_BYTES:
                        yield written(rows)
                        rows, size = [], 0
        if rows:
            yield written(rows)


def align(a: np.ndarray, b: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in two word sequences that a chain of anchors aligns, and whether their words agree."""
    path: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def along(x: int, y: int, n: int) -> None:
        step = np.arange(max(0, min(n, len(a) - x, len(b) - y)))
        path.append((x + step, y + step, a[x + step] == b[y + step]))

    x, y, _ = found[0].tolist()
    reach = min(x, y, MARGIN)
    along(x - reach, y - reach, reach)
    for k, (x, y, n) in enumerate(found.tolist()):
        along(x, y, n)
        x, y = x + n, y + n
        if k + 1 == len(found):
            along(x, y, MARGIN)
            break
        next_x, next_y, _ = found[k + 1].tolist()
        gap, more = min(next_x - x, next_y - y), max(next_x - x, next_y - y) - min(next_x - x, next_y - y)
        left, right = a[x : x + gap] == b[y : y + gap], a[next_x - gap : next_x] == b[next_y - gap : next_y]
        turn = int((np.concatenate([[0], np.cumsum(left)]) + np.concatenate([np.cumsum(right[::-1])[::-1], [0]])).argmax())
        along(x, y, turn)
        extra = np.arange(more)
        path.append((np.minimum(x + turn + extra, next_x - 1), np.minimum(y + turn + extra, next_y - 1), np.zeros(more, bool)))
        along(next_x - gap + turn, next_y - gap + turn, gap - turn)
    return tuple(np.concatenate(column) for column in zip(*path, strict=True))


def good_stretches(at: np.ndarray, other_at: np.ndarray, same: np.ndarray, least_words: int, least_percent: int) -> Iterator[tuple[int, int]]:
    """The longest stretch in which enough words agree, then the longest on either side of it, and so on.

    Stretches begin and end with agreeing words.  End parts in which most words differ
    are left off as long as enough words remain.
    """
    starts, ends = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]))).reshape(-1, 2).T

    def size(first: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
        low, high = starts[first], ends[last] - 1
        return np.minimum(at[high] - at[low], other_at[high] - other_at[low]) + 1

    def totals(percent: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])

    total, half = totals(least_percent), totals(min(50, least_percent))
    left = [(0, len(starts))]
    while left:
        low, high = left.pop()
        if low >= high or size(low, high - 1) < least_words:
            continue
        best = np.maximum.accumulate(total[ends[low:high]][::-1])  # from each run of agreeing words on, last run first
        lasts = high - 1 - np.searchsorted(best, total[starts[low:high]])
        sizes = size(np.arange(low, high), lasts)
        first, last = low + int(sizes.argmax()), int(lasts[sizes.argmax()])
        if sizes.max() < least_words:
            continue
        runs = np.arange(first, last + 1)
        runs = runs[size(runs, last) >= least_words]
        first = int(runs[half[starts[runs]].argmin()])
        runs = np.arange(last, first - 1, -1)
        runs = runs[size(first, runs) >= least_words]
        last = int(runs[half[ends[runs]].argmax()])
        yield int(starts[first]), int(ends[last])
        left += [(low, first), (last + 1, high)]


def _align(least_words: int, least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b = (np.frombuffer(r[c], np.uint32) for c in ("hashes", "other_hashes"))
                found = np.frombuffer(r["anchors"], np.int64).reshape(-1, 3) - np.array([r["low"], r["other_low"], 0])
                mine, theirs = (unpack_spans(r[c]) for c in ("spans", "other_spans"))
                at, other_at, same = align(a, b, found)
                for low, high in good_stretches(at, other_at, same, least_words, least_percent):
                    start, end, other_start, other_end = at[low], at[high - 1], other_at[low], other_at[high - 1]
                    rows.append((r["id"], mine[0, start], mine[1, end], end - start + 1, int(same[low:high].sum()), r["other"], theirs[0, other_start], theirs[1, other_end], r["low"] + start))
            columns = list(zip(*rows, strict=True)) or [[]] * 9
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            names = ["doc_id", "start", "end", "words", "same_words", "other_doc_id", "other_start", "other_end", "from_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _with_ends(places: DataFrame, name: str, *key: str) -> DataFrame:
    """Places whose key several documents hold, with the key's number of places and its place in the first and last document."""
    ends = (pick(c, "id").alias(f"{end}_{c}") for end, pick in (("first", F.min_by), ("last", F.max_by)) for c in ("place", "near"))
    shared = stored(
        places.groupBy(*key)
        .agg(F.count("*").alias("places"), F.min("id").alias("first"), F.max("id").alias("last"), *ends)
        .where("first < last"),
        name,
    )
    return places.join(shared, list(key))


def _links(places: DataFrame) -> DataFrame:
    ends = F.explode(F.array(*(F.struct(F.col(k).alias("other"), F.col(f"{k}_place").alias("other_place"), F.col("near").bitwiseXOR(F.col(f"{k}_near")).alias("differing")) for k in ("first", "last"))))
    return places.select("id", "place", ends.alias("end")).select("id", "place", "end.*").where("id != other")


def find_repeated_passages(documents: DataFrame, least_words: int = 50, least_percent: int = 80, seed_words: int = 8, window: int = 16) -> DataFrame:
    """Passages of at least ``least_words`` words that another document holds as well.

    ``documents`` has ``doc_id`` and ``text``.  Each row has a passage as a span of
    characters (``doc_id``, ``start``, ``end``), its ``words``, how many of them
    agree (``same_words``, at least ``least_percent`` in a hundred), and the other
    place (``other_doc_id``, ``other_start``, ``other_end``).  Of a passage in many
    documents every one is listed, each beside the first or last of them.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    long_words = max(seed_words, least_words - window + 1)
    seeds = texts.mapInArrow(_seeds(seed_words, window, long_words), "id long, place int, seed long, ahead int, near long")
    linked = stored(_with_ends(seeds, "shared-seeds", "seed"), "linked-places")
    crowded = linked.where("places > 2 and ahead is not null").select(seeds.columns)
    links = _links(linked).union(_links(_with_ends(crowded, "shared-long-runs", "seed", "ahead")))
    chain = _chain(seed_words, least_words, least_percent)
    found = stored(links.groupBy("id").applyInArrow(chain, _CHAIN_SCHEMA), "passage-chains")
    passages = stored(_align_chains(texts, found.where("first"), least_words, least_percent), "first-passages")
    covers = F.exists("reached", lambda p: (p["from_word"] <= F.col("from_word")) & (p["to_word"] >= F.col("to_word")))
    rest = found.where("not first").join(_reached(passages), "id", "left").where(~F.coalesce(covers, F.lit(False))).select(found.columns)
    passages = passages.union(stored(_align_chains(texts, rest, least_words, least_percent), "further-passages"))

    inside = F.exists("reached", lambda p: (p["from_word"] <= F.col("place")) & (p["to_word"] >= F.col("place") + seed_words))
    common = linked.where("places > 2").join(_reached(passages), "id", "left")
    common = stored(common.select("id", "place", "seed", "places", (~F.coalesce(inside, F.lit(False))).alias("open")), "common-places")
    common = common.join(common.where("open").select("seed").distinct(), "seed", "left_semi")
    partners = closest_partners(texts, common, least_words, least_percent, seed_words)
    edited = stored(partners.groupBy("id").applyInArrow(chain, _CHAIN_SCHEMA), "edited-chains")
    return passages.union(_align_chains(texts, edited, least_words, least_percent)).drop("from_word")


def _reached(passages: DataFrame) -> DataFrame:
    """Per document the stretches of words that its passages cover."""
    return passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("from_word", (F.col("from_word") + F.col("words")).alias("to_word"))).alias("reached"))


def _align_chains(texts: DataFrame, chains: DataFrame, least_words: int, least_percent: int) -> DataFrame:
    """Passages along some chains.  Each text is read once and only its stretches travel on."""
    ends = chains.select("id", "low", "high").union(chains.select("other", "other_low", "other_high"))
    wanted = ends.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("stretches"))  # no more than pairs of the text's seeds
    cut = stored(texts.join(wanted, "id").mapInArrow(_cut, "id long, low int, high int, hashes binary, spans binary"), "passage-words")
    others = cut.select(*(F.col(c).alias(new) for c, new in zip(cut.columns, ("other", "other_low", "other_high", "other_hashes", "other_spans"), strict=True)))
    both = chains.join(cut, ["id", "low", "high"]).join(others, ["other", "other_low", "other_high"])
    return both.mapInArrow(_align(least_words, least_percent), _RESULT_SCHEMA)
