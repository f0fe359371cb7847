"""Partners for places whose seed many documents hold.

A seed that is common, such as a stock phrase, says little about which of its documents
share a passage.  Here the words around each of its places are compared with those around
all the others, and a place gets the document where fewest of them differ.

The number of comparisons grows with the square of a seed's documents.  They are spread
over tasks in blocks, and most are settled by one bit of every word in matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.words import words

#: Places of a seed in one block, and comparisons made at once.
BLOCK_PLACES, COMPARED = 16_000, 1 << 21
#: Comparisons of a seed that are made word by word at once, as the bits would save no time.
FEW = 256
#: Words by which the stretches compared by one matrix product may lie apart, and its rows: few enough for one thread.
STEP, ROWS = 6, 80

_SPOTS_SCHEMA = "id long, place int, seed long, places long, open boolean, around binary"
_PARTNER_SCHEMA = "id long, place int, other long, other_place int, differing long, differing_words int"


def _around(seed_words: int, more: int):
    """One byte of each of the ``more`` words before a place, nearest first, then of those after its seed; 0 where the text ends."""
    step = np.concatenate([-np.arange(1, more + 1), np.arange(more) + seed_words])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spots = (batch.column(c) for c in ("id", "text", "spots"))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(spots).to_numpy(zero_copy_only=False))]).astype(np.int64)
            flat = spots.flatten()
            for w in words(texts):
                mine = slice(int(ends[w.first]), int(ends[w.last]))
                text = np.repeat(np.arange(w.first, w.last), np.diff(ends[w.first : w.last + 1]))
                part, bounds = flat[mine], w.bounds()
                low, high = bounds[text - w.first, None], bounds[text - w.first + 1, None]
                at = low + part.field("place").to_numpy()[:, None] + step
                known = np.append(w.hash % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)
                around = known[np.where((at >= low) & (at < high), at, len(w.hash))]
                column = pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer((np.arange(len(around) + 1) * 2 * more).astype(np.int32)), pa.py_buffer(around.tobytes())])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), *(part.field(c) for c in ("place", "seed", "places", "open")), column], ["id", "place", "seed", "places", "open", "around"])

    return run


def may_agree(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may have a stretch around the seed where at most ``most`` words differ.

    Rows hold 1 or -1 for one bit of each word around a place.  Stretches are taken
    ``STEP`` at a time by the words that they have in common.
    """
    more = a.shape[1] // 2
    possible = np.zeros((len(a), len(b)), bool)
    for low in range(0, max(more, 1), STEP):
        common = np.r_[:low, more : more + max(0, more - low - STEP)]
        x, y, least = a[:, common], b[:, common], len(common) - 2 * most
        for i in range(0, len(a), ROWS):
            for j in range(0, len(b), ROWS):
                possible[i : i + ROWS, j : j + ROWS] |= x[i : i + ROWS] @ y[j : j + ROWS].T >= least
    return np.nonzero(possible)


def fewest_differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least number of differing words in a stretch around a seed, for rows of the words around it."""
    more = a.shape[1] // 2
    differ = (a != b) | (a == 0)
    total = np.zeros((2, len(a), more + 1), np.uint8)
    np.cumsum(differ[:, :more], axis=1, dtype=np.uint8, out=total[0, :, 1:])
    np.cumsum(differ[:, more:], axis=1, dtype=np.uint8, out=total[1, :, 1:])
    return (total[0] + total[1, :, ::-1]).min(1)


def closest(rows: pa.Table, more: int, most: int) -> pa.Table:
    """For each asking place the one of its group in another document where fewest words differ, if at most ``most`` do."""
    ids, places, asks, answers = (rows.column(c).to_numpy() for c in ("id", "place", "asks", "answers"))
    around = np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8).reshape(-1, 2 * more)
    signs = (around & 1).astype(np.float32) * 2 - 1
    keys = np.column_stack([rows.column(c).to_numpy() for c in ("seed", "one", "two")])
    edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
    found = []
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        asking, answering = (first + np.flatnonzero(x[first:last]) for x in (asks, answers))
        size = max(1, COMPARED // max(1, len(answering)))
        for low in range(0, len(asking), size):
            part = asking[low : low + size]
            few = len(part) * len(answering) <= FEW
            a, b = np.indices((len(part), len(answering))).reshape(2, -1) if few else may_agree(signs[part], signs[answering], most)
            a, b = part[a], answering[b]
            apart = ids[a] != ids[b]
            a, b = a[apart], b[apart]
            differing = fewest_differing(around[a], around[b])
            good = differing <= most
            a, b, differing = a[good], b[good], differing[good]
            order = np.lexsort((places[b], ids[b], differing, a))
            best = order[np.unique(a[order], return_index=True)[1]]
            found.append(np.column_stack([a[best], b[best], differing[best]]))
    a, b, differing = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
    columns = [ids[a], places[a], ids[b], places[b], np.zeros(len(a), np.int64), differing.astype(np.int32)]
    return pa.table(columns, ["id", "place", "other", "other_place", "differing", "differing_words"])


def _compare(more: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches are sorted by group; the last group of a batch waits for its further rows."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            if len(rows):
                same = np.logical_and.reduce([rows.column(c).to_numpy() == rows.column(c)[-1].as_py() for c in ("seed", "one", "two")])
                whole = int(same.argmax())
                waiting = rows.slice(whole)
                yield from closest(rows.slice(0, whole), more, most).to_batches() if whole else ()
        if waiting is not None:
            yield from closest(waiting, more, most).to_batches()

    return run


def closest_partners(texts: DataFrame, places: DataFrame, least_words: int, least_percent: int, seed_words: int) -> DataFrame:
    """Links from open places to the most similar place of the same seed in another document.

    ``places`` has ``id``, ``place``, ``seed``, its number of ``places``, and whether the
    place is ``open``.  A link is given where a stretch of ``least_words`` words around
    the seed agrees well enough.
    """
    more, most = max(0, least_words - seed_words), (100 - least_percent) * least_words // 100
    spots = places.groupBy("id").agg(F.collect_list(F.struct("place", "seed", "places", "open")).alias("spots"))  # no more than the text's seeds
    blocks = F.ceil(F.col("places") / BLOCK_PLACES).cast("int")
    own = F.pmod(F.xxhash64("id", "place"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own"))

    def cell(one: F.Column, two: F.Column, asks: F.Column, answers: bool) -> F.Column:
        return F.struct(one.alias("one"), two.alias("two"), asks.alias("asks"), F.lit(answers).alias("answers"))

    mine = F.col("own")
    cells = F.concat(
        F.array(cell(mine, mine, F.col("open"), True)),
        F.when(F.col("open"), F.transform(others, lambda k: cell(mine, k, F.lit(True), False))).otherwise(F.array()),
        F.transform(others, lambda k: cell(k, mine, F.lit(False), True)),
    )
    rows = (
        texts.join(spots, "id")
        .mapInArrow(_around(seed_words, more), _SPOTS_SCHEMA)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("id", "place", "seed", "around", F.explode(cells).alias("cell"))
        .select("id", "place", "seed", "around", "cell.*")
    )
    group = ["seed", "one", "two"]
    found = rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare(more, most), _PARTNER_SCHEMA)
    best = F.min(F.struct("differing_words", "other", "other_place", "differing")).alias("best")
    return found.groupBy("id", "place").agg(best).select("id", "place", "best.other", "best.other_place", "best.differing")
