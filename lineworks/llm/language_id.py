"""Language of a text from the languages that hold its n-grams.

Texts are lower-cased, everything but letters becomes a space, and windows of
four bytes are the n-grams.  Each language keeps its most frequent ones.  All
languages share one Bloom filter that is sliced by bit: every slot holds a mask
with one bit per language, and the masks of an n-gram's slots, and-ed, name all
languages that contain it.  Counting the bits over a text gives each language's
share of the text's n-grams; the share that a filter of its fill grants by chance
is taken off, and the largest one decides.

The filter is learnt from a bounded sample: the texts of each language with the
smallest hashes, at most ``texts_per_language`` different ones.  Every text is
then scored whole.  More than 64 languages use one filter for each 64.

Defined results for odd rows: a null text or one without letters is ``und`` with
score 0; a text with letters but without any known n-gram gets the language with
the most sampled texts, with score 0, as does every text when the sample has no
n-grams; without any labelled text all are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.words import SLICE_BYTES, slices, text_bytes

UNDETERMINED = "und"
SLOT_BITS = 16
#: Odd multipliers; each takes an n-gram to one slot.
SLOT_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: number of the first, where each text's n-grams begin, and the n-grams."""
    offsets, data = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    for first, last in slices(offsets, SLICE_BYTES):
        size = np.diff(offsets[first : last + 1])
        edges = np.concatenate([[0], np.cumsum(size + 4)])  # spaces around each text keep texts apart
        padded = np.full(int(edges[-1]), 0x20, np.uint8)
        raw = data[int(offsets[first]) : int(offsets[last])]
        padded[np.arange(len(raw)) + np.repeat(4 * np.arange(len(size)) + 2, size)] = _LETTER[raw]
        four = padded[:-3].astype(np.uint32) if len(padded) else np.zeros(0, np.uint32)
        for k in (1, 2, 3):
            four |= padded[k : len(padded) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
        at = np.flatnonzero((padded[1:-2] != 0x20) & (padded[2:-1] != 0x20))
        yield first, np.searchsorted(at, edges), four[at]


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: for each 64 languages, one mask per slot."""

    languages: tuple[str, ...]
    masks: tuple[np.ndarray, ...]
    usual: str

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], usual: str) -> LanguageFilter:
        languages = tuple(sorted(grams))
        masks = tuple(np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(languages), 64))
        for k, language in enumerate(languages):
            for slot in cls.slots(grams[language]):
                np.bitwise_or.at(masks[k // 64], slot, np.uint64(1 << k % 64))
        return cls(languages, masks, usual)

    @staticmethod
    def slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * np.uint32(f)) >> np.uint32(32 - SLOT_BITS) for f in SLOT_FACTORS]

    def shares(self, bounds: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams that the language holds, without false positives."""
        slots, total = self.slots(grams), np.maximum(np.diff(bounds), 1)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            masks, bit = self.masks[k // 64], np.uint64(k % 64)
            if k % 64 == 0:
                holders = masks[slots[0]] & masks[slots[1]] & masks[slots[2]]
            count = np.concatenate([[0], np.cumsum((holders >> bit) & np.uint64(1))])
            chance = float(((masks >> bit) & np.uint64(1)).mean()) ** len(SLOT_FACTORS)
            out[:, k] = (np.diff(count[bounds].astype(np.int64)) / total - chance) / (1 - chance)
        return np.clip(out, 0, 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for first, bounds, grams in _grams(batch.column(1)):
            mine = languages[first : first + len(bounds) - 1]
            for language in set(mine):
                chosen = np.repeat(mine == language, np.diff(bounds))
                gram, count = np.unique(grams[chosen], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(count)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, texts_per_language: int = 2000, grams_per_language: int = 5000) -> LanguageFilter:
    """Learn a filter from the columns ``text`` and ``lang``.

    The driver receives at most ``grams_per_language`` numbers per language.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        rows.select("lang", "hash")
        .distinct()
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= texts_per_language)
        .groupBy("lang")
        .agg(F.max("hash").alias("last"), F.max("rank").alias("texts"))
        .collect()
    )
    sizes = {r.lang: r.texts for r in chosen}
    sampled = reduce(or_, ((F.col("lang") == r.lang) & (F.col("hash") <= r.last) for r in chosen), F.lit(False))
    sample = rows.where(sampled).dropDuplicates(["lang", "hash"]).select("lang", "text")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams: dict[str, list[int]] = {x: [] for x in sizes}
    for r in counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= grams_per_language).select("lang", "gram").collect():
        grams[r.lang].append(r.gram)
    usual = max(sizes, key=lambda x: (sizes[x], x), default=UNDETERMINED)
    return LanguageFilter.build({k: np.array(v, np.uint32) for k, v in grams.items()}, usual)


def _predict(model: LanguageFilter, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, languages, scores = batch.column(text_at), [], []
            for first, bounds, grams in _grams(column):
                shares = model.shares(bounds, grams)
                if not shares.shape[1]:
                    shares = np.zeros((len(shares), 1))
                for k, (best, score) in enumerate(zip(shares.argmax(1).tolist(), shares.max(1).tolist(), strict=True)):
                    if not _has_letter(column[first + k].as_py()):  # symbols can meet the filter by chance
                        languages.append(UNDETERMINED)
                        scores.append(0.0)
                    else:
                        languages.append(model.languages[best] if score else model.usual)
                        scores.append(score)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, which replace input columns of those names."""
    documents = documents.drop("lang_pred", "score")
    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(_predict(model, documents.columns.index(text_column)), schema)
