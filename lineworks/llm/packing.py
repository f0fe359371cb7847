"""Packing of tokenised documents into as few full sequences as possible.

Only a document longer than a sequence is cut.  Where pieces go depends on their
lengths alone, and there are no more different lengths than a sequence has
tokens.  So the packing is worked out on the number of pieces of each length,
a table that stays small however many documents there are, and the pieces then
take their places by their rank among those of equal length.

The packing is a list of bin types: the lengths in a bin, and how many such bins
there are.  A grouping genetic algorithm improves it.  Crossover injects whole
well-filled bins of one parent, keeps the other parent's bins as far as their
pieces are still free, and puts displaced pieces where they fit best.  Islands
evolve as Spark tasks; after each epoch every island receives the elite of its
neighbour.  The search ends early once no packing can be smaller.

Defined results for odd rows: a null or empty text is the end token alone; rows
with equal or null ids are packed like all others.
"""

from __future__ import annotations

import json
import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm.storage import stored
from lineworks.llm.tokens import default_tokenizer, encoder

END_TOKEN = 0
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 3, 6, 4
#: Pieces that are ranked in one group, on average at most.
RANKED_TOGETHER = 100_000

#: A bin type (its lengths, longest first) and the number of such bins.
Packing = list[tuple[tuple[int, ...], int]]

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Starts and ids of a document's pieces; all but the first fill a sequence."""
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield a, ids[a:b]


def _document_ids(text: str | None, tokenizer: str) -> np.ndarray:
    return np.append(encoder(tokenizer).ids(text or ""), np.uint32(END_TOKEN)).astype("<u4")


def _pieces(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, number, start, len(ids), zlib.crc32(ids.tobytes()))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for number, (start, ids) in enumerate(token_pieces(_document_ids(text, tokenizer), capacity))
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(free: Counter, capacity: int, rng: random.Random | None = None) -> Packing:
    """Pack all free pieces: longest first, then what leaves the least room.

    Two lengths that fill the room exactly go before one that does not.  A bin
    type is repeated for as long as its pieces last, so each step uses up a
    length.
    """
    lengths = sorted(k for k, n in free.items() if n > 0)
    left, out = Counter({k: free[k] for k in lengths}), []
    while lengths:
        bin_ = [lengths[-1]]
        used, room = Counter(bin_), capacity - bin_[0]
        while (last := bisect_right(lengths, room)) > 0:
            fits = [k for k in reversed(lengths[max(0, last - 40) : last]) if left[k] > used[k]]
            if not fits:
                fits = [k for k in reversed(lengths[:last]) if left[k] > used[k]][:1]
            if not fits:
                break
            exact = [k for k in fits if k == room or left[room - k] > used[room - k] + (2 * k == room)]
            choice = exact[0] if exact else fits[0]
            if rng and not exact and len(fits) > 1 and rng.random() < 0.3:
                choice = rng.choice(fits[:8])
            bin_.append(choice)
            used[choice] += 1
            room -= choice
        times = min(left[k] // n for k, n in used.items())
        out.append((tuple(sorted(bin_, reverse=True)), times))
        left.subtract({k: n * times for k, n in used.items()})
        lengths = [k for k in lengths if left[k] > 0] if any(left[k] == 0 for k in used) else lengths
    return out


def bins(packing: Packing) -> int:
    return sum(n for _, n in packing)


def quality(packing: Packing) -> tuple[int, int]:
    """Smaller is better: few bins, then fill gathered in few of them."""
    return bins(packing), -sum(n * sum(b) ** 2 for b, n in packing)


def crossover(one: Packing, two: Packing, pieces: Counter, capacity: int, rng: random.Random) -> Packing:
    """Whole well-filled bins of one parent, free bins of the other, displaced pieces by best fit."""
    free, child = Counter(pieces), Counter()

    def take(bin_: tuple[int, ...], times: int) -> None:
        used = Counter(bin_)
        times = min(times, *(free[k] // n for k, n in used.items()))
        if times > 0:
            child[bin_] += times
            free.subtract({k: n * times for k, n in used.items()})

    by_fill = sorted(one, key=lambda x: -sum(x[0]))
    for bin_, n in by_fill[: -(-len(by_fill) // 2)]:
        if rng.random() < 0.8:
            take(bin_, n)
    for bin_, n in sorted(two, key=lambda x: -sum(x[0])):
        if sum(bin_) == capacity or rng.random() < 0.8:
            take(bin_, n)
    for bin_, n in best_fit(free, capacity, rng):
        child[bin_] += n
    return list(child.items())


def evolve(population: list[Packing], pieces: Counter, capacity: int, seed: int) -> Packing:
    """The best packing after some generations on one island."""
    rng = random.Random(seed)
    least = -(-sum(k * n for k, n in pieces.items()) // capacity)
    population = population + [best_fit(pieces, capacity, rng) for _ in range(POPULATION - len(population))]
    for generation in range(GENERATIONS):
        population.sort(key=quality)
        if generation and bins(population[0]) == least:
            break
        children = [crossover(*rng.sample(population, 2), pieces, capacity, rng) for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=quality)[:POPULATION]
    return min(population, key=quality)


def pack_lengths(spark: SparkSession, pieces: Counter, capacity: int) -> Packing:
    """Pack pieces, given as the number of each length, on islands that exchange their elites."""
    least = -(-sum(k * n for k, n in pieces.items()) // capacity)
    elites = [best_fit(pieces, capacity)]

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        guests = [[(tuple(b), n) for b, n in json.loads(x)] for x in rows["elites"]]
        return pd.DataFrame({"elite": [json.dumps(evolve(guests, pieces, capacity, int(rows["seed"].iloc[0])))]})

    for epoch in range(EPOCHS):
        if not pieces or (epoch and bins(min(elites, key=quality)) == least):
            break
        rows = [(k, epoch * ISLANDS + k, json.dumps(elites[(k + shift) % len(elites)])) for k in range(ISLANDS) for shift in range(min(2, len(elites)))]
        islands = spark.createDataFrame(rows, "island int, seed int, elites string")
        elites = [[(tuple(b), n) for b, n in json.loads(r.elite)] for r in islands.groupBy("island").applyInPandas(island, "elite string").collect()] + [min(elites, key=quality)]
    return min(elites, key=quality)


class Places:
    """Where the pieces of each length go, by their rank among pieces of that length."""

    def __init__(self, packing: Packing):
        taken: Counter = Counter()
        rows, sequence = [], 0
        for bin_, times in packing:
            offset = 0
            for length, each in sorted(Counter(bin_).items(), reverse=True):
                rows.append((length, taken[length], each, sequence, offset))
                taken[length] += each * times
                offset += length * each
            sequence += times
        rows.sort()
        self.rows = np.array(rows, np.int64).reshape(-1, 5)
        self.keys = self.key(self.rows[:, 0], self.rows[:, 1])

    @staticmethod
    def key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        _, first, each, sequence, offset = self.rows[np.searchsorted(self.keys, self.key(length, rank), "right") - 1].T
        return sequence + (rank - first) // each, offset + (rank - first) % each * length


def _placed(places: Places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``.  The result has a row per piece:
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(_pieces(tokenizer or default_tokenizer(), capacity), _PIECE_SCHEMA), "token-pieces")
    lengths = Counter({r.length: r["count"] for r in pieces.groupBy("length").count().collect()})
    places = Places(pack_lengths(spark, lengths, capacity))
    groups = -(-lengths.total() // RANKED_TOGETHER) or 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("length", "group").count()
    counts = counts.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("within", within).join(counts, ["length", "group"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("within")).cast("long").alias("rank"))
    return ranked.mapInArrow(_placed(places), f"{_PIECE_SCHEMA}, sequence_id long, offset long")


def packed_sequences(documents: DataFrame, placed: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """The token ids of every sequence: ``sequence_id`` and ``ids``."""
    tokenizer = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [(doc_id, k, ids.tolist()) for k, (_, ids) in enumerate(token_pieces(_document_ids(text, tokenizer), capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)], ["doc_id", "piece", "ids"])

    ids = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, ids array<long>")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return ids.join(placed, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.flatten(in_order["ids"]).alias("ids"))
