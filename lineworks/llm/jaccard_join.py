"""Documents linked by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and a document is the point of its counts per
group.  For two documents the summed coordinate minima of their points are an
upper bound of the shingles they share, so points can be searched through a tree
of boxes: a box whose bound is too small holds no partner.

One tree over all documents would not be distributed, so the points are first
cut into parts.  Two sets that are similar enough differ in at most ``d``
shingles; with more than ``d`` parts, their counts are equal in at least one
part.  A few parts more make them equal in several, so a document that agrees with
others in fewer parts has no partner.  The rest are joined into clusters where they
agree; these hold every pair over the threshold and little else.  Each cluster is then searched with a
count tree, and the pairs that survive the bound are verified on their shingles.
A cluster too large for one task is searched in pairs of blocks.

Equal sets are one point however many documents hold them, and within a cluster
only links that join two groups are verified, so a large group of copies costs
no table of all its pairs.  The components are those of all pairs at or above
the threshold.

Defined results for odd rows: a null text or one without words has no shingles
and is linked with nothing; rows with equal ids are one node; a row with a null
id gets the component of the documents with its shingles, or null.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.components import connected_components
from lineworks.llm.storage import stored
from lineworks.llm.words import mix, shingle_sets

#: Groups that each part's shingles are counted in.
PART_GROUPS = 1 << 20
#: Coordinates of the points in a count tree, and points in each of its leaves.
TREE_GROUPS, LEAF_POINTS = 128, 32
#: Bytes of shingles that one block of a cluster holds on average at most.
BLOCK_BYTES = 32 << 20
#: Different sets that one block of a cluster holds on average at most, as time grows with their square.
BLOCK_SETS = 2000
#: Up to so many differences, or where parts would hold too few shingles, documents must agree in two parts.
PAIRED_DIFFERENCES = 4


@dataclass(frozen=True)
class Level:
    """How sets are cut into parts when the smaller one has ``first`` to ``last`` shingles.

    Similar sets agree in ``agree + spare`` parts.  Parts of fewer than ``least``
    shingles are too common to be keys; a set with at most ``spare`` of them
    does without.
    """

    first: int
    last: int
    parts: int
    agree: int
    spare: int
    least: int


class Levels:
    """The levels for a similarity of ``percent`` in a hundred."""

    def __init__(self, percent: int):
        if not 67 <= percent <= 99:
            raise ValueError("the similarity must be from 67 to 99 percent")
        self.percent = percent
        self._levels: list[Level] = []

    def _differences(self, smaller: int) -> int:
        return smaller * (100 - self.percent) // self.percent

    def _next(self) -> Level:
        first = self._levels[-1].last + 1 if self._levels else -(-self.percent // (100 - self.percent))
        last = math.ceil(first * 1.5) - 1
        differences = self._differences(last)
        if differences > PAIRED_DIFFERENCES:
            for least in (3, 2, 1):
                for spare in range((differences + 8) // 4 if least > 1 else differences + 1):
                    parts = differences + 1 + spare
                    mean = first / parts
                    light = parts * math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(least))
                    if spare >= light + 2.5 * math.sqrt(light):
                        return Level(first, last, parts, 1, spare, least)
        return Level(first, last, differences + 2, 2, 0, 0)

    def of(self, size: int) -> list[int]:
        """Levels that a set of this size can meet a partner in: its own and perhaps the one below."""
        while not self._levels or self._levels[-1].last < size:
            self._levels.append(self._next())
        least = -(-size * self.percent // 100)
        return [k for k, x in enumerate(self._levels) if x.first <= size and x.last >= least]

    def keys(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys of a set of shingles, and how many of them a similar but different set has too."""
        out, common = [], []
        for k in self.of(len(hashes)):
            level = self._levels[k]
            group = hashes % np.uint64(level.parts * PART_GROUPS)
            part = (group // np.uint64(PART_GROUPS)).astype(np.int64)
            counts = np.zeros(level.parts, np.uint64)  # one hash of all of a part's counts
            np.add.at(counts, part, mix(group + np.uint64(1)))
            numbers = np.arange(level.parts, dtype=np.uint64) + np.uint64(k << 32)
            key = mix(counts + mix(numbers))
            if level.agree == 2:
                one, two = np.array(list(itertools.combinations(range(level.parts), 2))).T
                key = mix(key[one] * np.uint64(3) + key[two])
                common.append(1)
            else:
                heavy = np.bincount(part, minlength=level.parts) >= level.least
                light = level.parts - int(heavy.sum())
                if light <= level.spare:
                    key = key[heavy]
                common.append(max(1, level.spare + 1 - light))
            out.append(key)
        return np.concatenate([np.zeros(0, np.uint64), *out]), min(common, default=0)


def _profiles(size: int, percent: int):
    """Per document: number of shingles, hash of their set, and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(percent)
        for batch in batches:
            counts, sets, keys, common = [], [], [], []
            for hashes in shingle_sets(batch.column(1), size):
                counts.append(len(hashes))
                sets.append(mix(hashes + np.uint64(1)).sum(dtype=np.uint64))
                own, least = levels.keys(hashes)
                keys.append(own)
                common.append(least)
            offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(np.array(sets, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(common, pa.int32())],
                ["id", "n_shingles", "set", "keys", "common"],
            )

    return run


def _sets(size: int):
    """Per document: its sorted shingle hashes as bytes, after the columns that it came with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([x.tobytes() for x in shingle_sets(batch.column(0), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], hashes], [*batch.schema.names[1:], "shingles"])

    return run


class CountTree:
    """Points of group counts under boxes, searched by the summed coordinate minima."""

    def __init__(self, sets: list[np.ndarray]):
        self.points = np.zeros((len(sets), TREE_GROUPS), np.int32)
        for row, hashes in zip(self.points, sets, strict=True):
            row += np.bincount((hashes % np.uint64(TREE_GROUPS)).astype(np.int64), minlength=TREE_GROUPS).astype(np.int32)
        self.sizes = np.array([len(x) for x in sets])
        spread = self.points[:, np.argmax(self.points.var(0))]
        self.order = np.lexsort((spread, self.sizes))
        starts = np.arange(0, len(sets), LEAF_POINTS)
        self.box_top = np.maximum.reduceat(self.points[self.order], starts)
        self.box_least = np.minimum.reduceat(self.sizes[self.order], starts)

    def near(self, k: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Points among ``wanted`` that may share enough shingles with point ``k``."""
        point, size = self.points[k], self.sizes[k]

        def enough(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return (100 + percent) * shared >= percent * (size + sizes)

        boxes = enough(np.minimum(self.box_top, point).sum(1), self.box_least)
        inside = self.order[np.repeat(boxes, LEAF_POINTS)[: len(self.order)]]
        inside = inside[wanted[inside]]
        return inside[enough(np.minimum(self.points[inside], point).sum(1), self.sizes[inside])]


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links between sets that connect all that similar pairs connect."""
    tree, group, links = CountTree(sets), np.arange(len(sets)), []
    for k, hashes in enumerate(sets):
        for other in tree.near(k, group != group[k], percent):
            if group[other] != group[k]:
                shared = len(np.intersect1d(hashes, sets[other], assume_unique=True))
                if 100 * shared >= percent * (len(hashes) + len(sets[other]) - shared):
                    links.append((k, int(other)))
                    group[group == group[other]] = group[k]
    return links


def _search(percent: int):
    def run(cluster: pa.Table) -> pa.Table:
        ids = cluster.column("node").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in cluster.column("shingles").to_pylist()]
        links = joining_links(sets, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def link_similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Number of shingles and component of every document.

    Two documents are linked when the shingles they share are at least
    ``percent`` in a hundred of the shingles that either has.  The result has
    ``id_column``, ``n_shingles`` and ``component_id``, the smallest id that the
    document reaches through links, itself included.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = stored(texts.mapInArrow(_profiles(shingle_words, percent), "id long, n_shingles long, set long, keys array<long>, common int"), "shingle-profiles")
    by_set = profiles.where("n_shingles > 0").groupBy("set", "n_shingles")
    classes = stored(by_set.agg(F.min("id").alias("node")), "shingle-sets")
    keyed = by_set.agg(F.min("id").alias("node"), F.first("keys").alias("keys"), F.first("common").alias("common"))
    same_key = Window.partitionBy("key").orderBy("node")
    shared = stored(
        keyed.where("node is not null")
        .select("node", "common", F.explode("keys").alias("key"))
        .withColumn("others", F.coalesce(F.lag("node").over(same_key), F.lead("node").over(same_key)))
        .where("others is not null")
        .drop("others"),
        "shared-keys",
    )
    paired = shared.groupBy("node").agg((F.count("*") >= F.first("common")).alias("enough")).where("enough").select("node")
    candidates = (
        shared.join(paired, "node", "left_semi")
        .select("node", F.first("node").over(same_key).alias("leader"))
        .where("node != leader")
        .distinct()
    )
    clusters = connected_components(candidates)
    clusters = stored(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    sizes = (
        clusters.join(classes.select("node", "n_shingles"), "node")
        .groupBy("component")
        .agg(F.ceil(F.greatest(F.sum("n_shingles") * 8 / BLOCK_BYTES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    )
    placed = stored(clusters.join(sizes, "component"), "cluster-members")  # of known size, so a short list goes to the texts
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        texts.join(placed, F.col("id") == F.col("node"))
        .select("text", "node", "component", "blocks")
        .mapInArrow(_sets(shingle_words), "node long, component long, blocks int, shingles binary")
        .select("*", own.alias("own"), other.alias("other"))
        .select("node", "shingles", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    links = members.groupBy("component", "one", "two").applyInArrow(_search(percent), "a long, b long")
    linked = connected_components(links)
    reached = classes.join(linked, "node", "left").select("set", "n_shingles", F.coalesce("component", "node").alias("component"))
    return profiles.drop("keys", "common").join(reached, ["set", "n_shingles"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
