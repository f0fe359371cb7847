"""Toxicity of texts by how well they compress with toxic and with ordinary text at hand.

Two zstandard dictionaries share what is common in ordinary text.  The toxic one
ends with the word beginnings that set toxic texts apart, the ordinary one with as
many blanks, so that windows of text differ in compressed length only by what they
share with toxic texts.  The bytes that a text's windows save, counted against a few
thresholds, give its score through a logistic curve.

Learning uses a bounded sample: of each class the different texts with the smallest
hashes, at most ``texts_per_class``.  Half of them make the dictionaries, the other half
fits the curve, weighted by how common the classes are.  Every text is then scored whole.

Defined results for odd rows: null and empty texts are one empty window; labels other
than 0 and 1 are ignored.  Without labelled texts of both classes every text gets the
share of toxic ones, or 0 without any.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.storage import stored

WINDOW_WORDS = 8
SHARED_BYTES = 8192
#: Saved bytes from which a window counts, in three degrees.
SAVED_BYTES = (2, 4, 6)
#: Lengths of the word beginnings that are compared between the classes.
BEGINNINGS = (4, 5, 6, 7, 8, 9, 10, 12, 16)
#: Likelihood ratio from which a word beginning is typical of toxic texts.
LEAST_EVIDENCE = 35
TYPICAL_BEGINNINGS = 100
DICTIONARY_WINDOWS = 4000


def _windows(text: str | None, size: int = WINDOW_WORDS) -> Iterator[bytes]:
    words = (text or "").lower().split()
    for k in range(0, max(len(words), 1), size):
        yield f" {' '.join(words[k : k + size])} ".encode()


@functools.lru_cache(4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=6, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class Dictionaries:
    """Dictionaries of equal length that differ only in what is typical of toxic text."""

    toxic: bytes
    ordinary: bytes

    def savings(self, text: str | None) -> list[float]:
        """What the toxic dictionary saves over a text's windows: mean, largest, and windows from each threshold on."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(text)])
        over = [int((saved >= least).sum()) for least in SAVED_BYTES]
        return [float(saved.mean()), float(saved.max()), *np.log1p(over).tolist(), *(n / len(saved) for n in over)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class Curve:
    """Logistic regression on scaled savings."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, savings: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> Curve:
        """Fit by Newton's method, with a small penalty on steepness."""
        centre, scale = savings.mean(0), savings.std(0) + 1e-9
        x = np.column_stack([np.ones(len(savings)), (savings - centre) / scale])
        w, penalty = np.zeros(x.shape[1]), 1e-3 * weight.sum()
        for _ in range(50):
            p = _logistic(x @ w)
            slope = x.T @ (weight * (p - toxic)) + penalty * w
            w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        return cls(centre, scale, w)

    def scores(self, savings: np.ndarray) -> np.ndarray:
        return _logistic(self.weights[0] + (savings - self.centre) / self.scale @ self.weights[1:])


@dataclass(frozen=True)
class ToxicityModel:
    """``share`` is that of toxic texts, and the score of all where nothing could be learnt."""

    share: float
    dictionaries: Dictionaries | None = None
    curve: Curve | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.curve is None or not len(texts):
            return np.full(len(texts), self.share)
        return self.curve.scores(np.array([self.dictionaries.savings(t.as_py()) for t in texts]))


def _typical_beginnings(sample: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """Word beginnings held by more toxic texts than chance allows, the most telling first, none part of another."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    starts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*(F.substring(w, 1, k) for k in BEGINNINGS)))))
    held = sample.select("toxic", F.explode(starts).alias("start")).where(F.length("start") >= min(BEGINNINGS))
    held = held.groupBy("start").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    both, total = F.col("a") + F.col("b"), toxic + ordinary

    def part(seen: Column, size: int) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * total / (both * size))).otherwise(0)

    evidence = F.round(2 * (part(F.col("a"), toxic) + part(F.col("b"), ordinary)))
    telling = held.where(F.col("a") * ordinary > F.col("b") * toxic).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    found: list[str] = []
    for row in telling.orderBy(F.desc("evidence"), F.desc(F.length("start")), "start").limit(20 * TYPICAL_BEGINNINGS).collect():
        if not any(row.start.startswith(x) or x.startswith(row.start) for x in found):
            found.append(row.start)
    return found[:TYPICAL_BEGINNINGS]


def _common_text(ordinary: DataFrame) -> bytes:
    """Dictionary content trained on windows of ordinary texts; the driver receives at most ``DICTIONARY_WINDOWS`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array([w for w in _windows(text.as_py(), 40) if len(w) < 2000], pa.binary())], ["window"])

    windows = [bytes(r.window) for r in ordinary.select("text").mapInArrow(run, "window binary").orderBy(F.xxhash64("window"), "window").limit(DICTIONARY_WINDOWS).collect()]
    try:
        content = zstandard.train_dictionary(SHARED_BYTES + 1000, windows).as_bytes()
    except zstandard.ZstdError:  # too few windows to train on
        content = b"".join(windows)
    return content[-SHARED_BYTES:]


def learn_toxicity(documents: DataFrame, labels: DataFrame, texts_per_class: int = 2000) -> ToxicityModel:
    """Learn from ``doc_id`` and ``text`` of documents and ``doc_id`` and ``toxic`` (0 or 1) of labels.

    Only hashes of texts are joined to the labels; the texts of the sample, which is
    small enough to broadcast its ids, are read afterwards.
    """
    hashed = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long"))
    texts = hashed.drop("text").join(marked, "doc_id").groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = stored(texts, "labelled-texts")
    sizes = {r.toxic: r.size for r in texts.groupBy("toxic").agg(F.sum("copies").alias("size")).collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    if len(sizes) < 2:
        return ToxicityModel(share)
    by_hash = Window.partitionBy("toxic").orderBy("hash")
    chosen = texts.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= texts_per_class).select("doc_id", "hash", "toxic")
    sample = stored(hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(["toxic", "hash"]), "toxicity-sample")
    halves = sample.groupBy("toxic", F.pmod("hash", F.lit(2)).alias("half")).count().collect()
    count = {(r.toxic, r.half): r["count"] for r in halves}
    if len(count) < 4:
        return ToxicityModel(share)
    first, second = sample.where("pmod(hash, 2) = 0"), sample.where("pmod(hash, 2) = 1")
    typical = f" {' '.join(reversed(_typical_beginnings(first, count[1, 0], count[0, 0])))} ".encode()
    common = _common_text(first.where("toxic = 0"))
    dictionaries = Dictionaries(common + typical, common + bytes(len(typical)))
    measured = second.select("toxic", "text").mapInArrow(_measure(dictionaries), "toxic long, savings array<double>").collect()
    toxic = np.array([r.toxic for r in measured])
    weight = np.where(toxic == 1, sizes[1] / count[1, 1], sizes[0] / count[0, 1])
    return ToxicityModel(share, dictionaries, Curve.fit(np.array([r.savings for r in measured]), toxic, weight))


def _measure(dictionaries: Dictionaries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            savings = [dictionaries.savings(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(savings, pa.list_(pa.float64()))], ["toxic", "savings"])

    return run


def _score(model: ToxicityModel, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(text_at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1, which replaces an input column of that name."""
    documents = documents.drop("score")
    schema = T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(_score(model, documents.columns.index(text_column)), schema)
