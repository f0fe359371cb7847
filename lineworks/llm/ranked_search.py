"""Exact best matches by BM25 for a table of query texts.

Documents are cut into shards, and each shard gets an inverted index.  The most common
words have long postings that most queries share, so the index keeps them as a table of
words by documents, and a product of two matrices adds them up for many queries at once.
The other words are added up posting by posting.  So every document is scored in full.

Word frequencies and the mean length are those of all documents.  Every query has to
meet every shard, so queries travel in compressed blocks that hold each of their
words once.  Blocks stream past a shard's index, so the number of queries is not
bounded by memory.  Shards are searched in growing rounds.  A query takes its ``k``-th
best score so far into the next round, and shards return only what reaches it, so few
rows come back however many shards there are.

Defined results for odd rows: a null text or one without words matches nothing and,
as a query, finds nothing; equal scores are ordered by id; rows with equal ids are
separate documents; rows with a null id are not searched, nor are queries with a null id; texts
of queries with equal ids count as one query.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.storage import stored
from lineworks.llm.words import words

K1, B = 1.2, 0.75
#: Share of a shard's documents that hold its common words, and cells that its table of them has at most.
COMMON_SHARE, TABLE_CELLS = 0.1, 1 << 22
#: Scores that are added up at a time.
SCORE_CELLS = 1 << 19
#: Words that a shard's documents have on average in total.
SHARD_WORDS = 3_000_000
#: Different words per query, added up, after which a block of queries is closed.
QUERY_BLOCK_WORDS = 500_000

#: How many times more shards each round of the search takes than the one before.
ROUND_GROWTH = 4

_RESULT_SCHEMA = "block_id long, query_id long, doc_id long, score double"


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of words, its different words and how often each occurs."""
    for batch in batches:
        sizes, terms, counts = [], [], []
        for w in words(batch.column(1)):
            bounds = w.bounds()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                term, count = np.unique(w.hash[a:b], return_counts=True)
                sizes.append(b - a)
                terms.append(term.view(np.int64))
                counts.append(count)
        offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
        lists = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, t), *x]).astype(t))) for x, t in ((terms, np.int64), (counts, np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "size", "terms", "counts"])


class ShardIndex:
    """Inverted index of one shard; weights lack the words' document frequencies only."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], mean_size: float):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        lengths = np.array([len(terms[k]) for k in order])
        place = np.repeat(np.arange(len(order), dtype=np.int32), lengths)
        all_terms = np.concatenate([np.zeros(0, np.int64), *(terms[k] for k in order)])
        count = np.concatenate([np.zeros(0), *(counts[k] for k in order)])
        weight = count * (K1 + 1) / (count + K1 * (1 - B + B * np.repeat(sizes[order], lengths) / mean_size))
        by_term = np.argsort(all_terms, kind="stable")
        self.place, self.weight = place[by_term], weight[by_term]
        self.terms, self.start = np.unique(all_terms[by_term], return_index=True)
        self.end = np.append(self.start[1:], len(by_term))
        holders = self.end - self.start
        common = np.argsort(-holders, kind="stable")[: TABLE_CELLS // max(1, len(ids))]
        common = common[holders[common] > COMMON_SHARE * len(ids)]
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(ids)))
        for row, k in zip(self.table, common, strict=True):
            row[self.place[self.start[k] : self.end[k]]] = self.weight[self.start[k] : self.end[k]]

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Place of each word in the index, -1 for words that no document has."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def scores(self, sizes: np.ndarray, at: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Scores of all documents for some queries, which have ``sizes`` weighted words given by their ``places``."""
        query, row = np.repeat(np.arange(len(sizes)), sizes), np.where(at < 0, -1, self.row[at] if len(self.row) else -1)
        common, rare = row >= 0, (row < 0) & (at >= 0)
        cells = query[common] * len(self.table) + row[common]
        total = np.bincount(cells, factors[common], len(sizes) * len(self.table)).reshape(len(sizes), -1) @ self.table
        ends = np.searchsorted(query[rare], np.arange(len(sizes) + 1))
        start, end, factors = self.start[at[rare]], self.end[at[rare]], factors[rare]
        for score, a, b in zip(total, ends[:-1], ends[1:], strict=True):
            posting, factor = _ranges(start[a:b], end[a:b], factors[a:b])
            score += np.bincount(self.place[posting], self.weight[posting] * factor, len(score))
        return total

    def best(self, score: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents that reach ``least``."""
        chosen = np.flatnonzero(score >= max(least * (1 - 1e-9), 1e-12))
        if len(chosen) > k:
            chosen = chosen[score[chosen] >= np.partition(score[chosen], -k)[-k] * (1 - 1e-9)]
        score = np.round(score[chosen], 9)
        order = np.lexsort((self.ids[chosen], -score))[:k]
        return self.ids[chosen[order]], score[order]


def _ranges(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, and each range's value at each of its places."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum()), np.repeat(values, sizes)


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries packed into blocks: their different words once, and which of them each query has how often."""

    def block(queries: list[tuple]) -> pa.RecordBatch:
        ids, *columns = zip(*queries, strict=True)
        words, counts, rarity = map(np.concatenate, columns)
        terms, first, place = np.unique(words, return_index=True, return_inverse=True)
        packed = io.BytesIO()
        # differences of ascending places are small numbers, which compress well
        np.savez_compressed(
            packed, ids=np.array(ids), sizes=[len(x) for x in columns[0]], terms=terms, rarity=rarity[first],
            steps=np.diff(place, prepend=0).astype(np.int32), counts=counts,
        )
        return pa.RecordBatch.from_pydict({"block": [packed.getvalue()]})

    held, size = [], 0
    for batch in batches:
        for query, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            columns = (found.values.field(c).to_numpy() for c in ("term", "count", "rarity"))
            held.append((query, *(c.copy() for c in columns)))
            size += len(found.values)
            if size >= QUERY_BLOCK_WORDS:
                yield block(held)
                held, size = [], 0
    if held:
        yield block(held)


def _search_block(index: ShardIndex, block: bytes, bars: dict[int, float], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query of a block with the ids and scores of its best documents in the shard."""
    with np.load(io.BytesIO(block)) as b:
        ids, sizes, places = b["ids"], b["sizes"], np.cumsum(b["steps"], dtype=np.int64)
        at, factors = index.places(b["terms"])[places], b["rarity"][places] * b["counts"]
    ends, step = np.append(0, np.cumsum(sizes)), max(1, SCORE_CELLS // max(1, len(index.ids)))
    for first in range(0, len(ids), step):
        some = slice(first, first + step)
        own = slice(ends[first], ends[min(first + step, len(ids))])
        for query, score in zip(ids[some].tolist(), index.scores(sizes[some], at[own], factors[own]), strict=True):
            yield query, *index.best(score, k, bars.get(query, 0.0))


def _search(mean_size: float, k: int):
    """Rows come by shard, its documents first and then the blocks of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, held = None, None, []
        for batch in batches:
            shards, ids, sizes, bars = (batch.column(c).to_pylist() for c in ("shard", "id", "size", "bars"))
            terms, counts, blocks = (batch.column(c) for c in ("terms", "counts", "block"))
            for row in range(batch.num_rows):
                if shards[row] != shard:
                    shard, index, held = shards[row], None, []
                if not blocks[row].is_valid:
                    held.append((ids[row], sizes[row], terms[row].values.to_numpy().copy(), counts[row].values.to_numpy().copy()))
                    continue
                if index is None:
                    columns = list(zip(*held, strict=True)) or [[]] * 4
                    index = ShardIndex(np.array(columns[0], np.int64), np.array(columns[1]), columns[2], columns[3], mean_size)
                    held, columns = [], []
                found = list(_search_block(index, blocks[row].as_py(), {b["query_id"]: b["score"] for b in bars[row] or []}, k))
                queries = np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)
                results = (np.concatenate([x[c] for x in found]) for c in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(ids[row]), len(queries)), pa.array(queries), *map(pa.array, results)], ["block_id", "query_id", "doc_id", "score"])

    return run


def best_matches(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query, by BM25 over all documents.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``.  The result has ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    A word that a query repeats counts as often.
    """
    schema = "id long, size long, terms array<long>, counts array<int>"
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    vectors = stored(texts.mapInArrow(_vectors, schema), "word-counts")
    total, all_words = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = -(-all_words // SHARD_WORDS) or 1
    asked = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text").mapInArrow(_vectors, schema)
    asked = asked.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("id", F.col("x.terms").alias("term"), F.col("x.counts").alias("count"))
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted = asked.join(holders, "term").select("id", F.struct("term", "count", rarity.alias("rarity")).alias("x"))
    by_query = weighted.groupBy("id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    blocks = stored(by_query.mapInArrow(_query_blocks, "block binary").select(F.monotonically_increasing_id().alias("id"), "block"), "query-blocks")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    indexed = vectors.select(shard, "id", "size", "terms", "counts")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    best, asking, first, count = None, blocks, 0, 1
    while first < shards:
        last = min(first + count, shards) - 1
        spread = asking.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        rows = indexed.where(F.col("shard").between(first, last)).unionByName(spread, allowMissingColumns=True)
        if best is None:
            rows = rows.withColumn("bars", F.lit(None).cast("array<struct<query_id: long, score: double>>"))
        in_order = rows.repartitionById(last - first + 1, F.col("shard") - first).sortWithinPartitions("shard", F.col("block").isNotNull())
        found = in_order.mapInArrow(_search(all_words / max(total, 1), k), _RESULT_SCHEMA)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", rank).where(F.col("rank") <= k), "best-matches")
        bars = best.where(F.col("rank") == k).groupBy(F.col("block_id").alias("id")).agg(F.collect_list(F.struct("query_id", "score")).alias("bars"))
        asking = blocks.join(bars, "id", "left")  # a bar for each query of a block
        first, count = last + 1, ROUND_GROWTH * count
    return best.select("query_id", "rank", "doc_id", "score")
