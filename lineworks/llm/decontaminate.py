"""Benchmark items that documents hold, word for word or with a few edits.

An item may differ from its copy by ``error_percent`` edits in a hundred
characters.  It is split into one piece more than those edits, so every copy
holds at least one piece unchanged.  An Aho-Corasick automaton finds all pieces in
one pass over a text, and each hit is verified with Myers' bit-parallel edit
distance, first on the piece and its neighbour, then on ever larger parts of the
item up to the whole.  Case and white space don't count.

The items are taken in blocks of bounded size, one pass over the documents for
each; a benchmark of a few megabytes is one block.  Documents never leave their
task.

Defined results for odd rows: null texts and items hold and are nothing; items
shorter than ``min_length`` characters are too common to prove a leak and are
left out; equal items are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of items that one automaton holds on average.
BLOCK_CHARACTERS = 2_000_000

_HIT_SCHEMA = "doc_id long, item_id long, start long, end long, distance int"


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


@dataclass(frozen=True)
class Part:
    """A stretch of an item, the edits it may hold, and the stretch that it is a part of."""

    at: int
    text: str
    errors: int
    whole: Part | None = None

    def pieces(self) -> Iterator[Part]:
        """Parts that may hold no edit: one more than this part's edits.

        Halving the pieces again and again shares out the edits so that in
        every copy some piece and all that it is a part of keep to theirs.
        """
        if not self.errors:
            yield self
            return
        left = (self.errors + 1) // 2
        cut = len(self.text) * left // (self.errors + 1)
        yield from Part(self.at, self.text[:cut], left - 1, self).pieces()
        yield from Part(self.at + cut, self.text[cut:], self.errors - left, self).pieces()


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any part of the text, and where the first such part ends."""
    mask = (1 << len(pattern)) - 1
    top = 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for k, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << k
    up, down, distance = mask, 0, len(pattern)
    best, end = distance, 0
    for k, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus = down | ~(diagonal | up) & mask
        minus = up & diagonal
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
            if distance < best:
                best, end = distance, k
        plus, minus = plus << 1 & mask, minus << 1 & mask
        up = minus | ~(diagonal | plus) & mask
        down = plus & diagonal
    return best, end


def find_copy(item: str, text: str, errors: int) -> tuple[int, int, int] | None:
    """Start, end and distance of the best copy of the item in the text, if it is close enough."""
    distance, end = best_end(item, text)
    if distance > errors:
        return None
    _, length = best_end(item[::-1], text[:end][::-1])
    return end - length, end, distance


def _words_around(text: str, clean: str, start: int, end: int) -> tuple[int, int]:
    """Where the words that hold a span of the normalised text lie in the text itself."""
    first, last = clean.count(" ", 0, start), clean.count(" ", 0, max(end - 1, start))
    spans = [m.span() for m in re.finditer(r"\S+", text)]
    return spans[min(first + (clean[start : start + 1] == " "), last)][0], spans[last][1]


def _copy_around(piece: Part, text: str, at: int) -> tuple[int, int, int] | None:
    """The copy of an item around a piece found at a place of the text, if there is one."""
    part = piece
    while part.whole:
        part = part.whole
        begins = at - piece.at + part.at
        low, high = max(0, begins - part.errors), begins + len(part.text) + part.errors
        if part.whole and best_end(part.text, text[low:high])[0] > part.errors:
            return None  # most chance hits end at the first, short part
    low = max(0, at - piece.at - part.errors)
    copy = find_copy(part.text, text[low : at - piece.at + len(part.text) + part.errors], part.errors)
    return copy and (low + copy[0], low + copy[1], copy[2])


def _hits(items: list[tuple[int, str]], error_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, list[tuple[int, Part]]] = {}
        for item_id, item in items:
            for piece in Part(0, item, len(item) * error_percent // 100).pieces():
                places.setdefault(piece.text, []).append((item_id, piece))
        automaton = ahocorasick.Automaton()
        for text, found in places.items():
            automaton.add_word(text, (len(text), found))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                clean = normalised(text or "")
                best: dict[int, tuple[int, int, int]] = {}
                for last, (length, found) in automaton.iter(clean):
                    at = last + 1 - length
                    for item_id, piece in found:
                        known = best.get(item_id)
                        if known and known[0] <= at < known[1]:
                            continue
                        copy = _copy_around(piece, clean, at)
                        if copy and (not known or copy[2] < known[2]):
                            best[item_id] = copy
                rows += [(doc_id, item_id, *_words_around(text, clean, start, end), distance) for item_id, (start, end, distance) in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "start", "end", "distance"])

    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, error_percent: int = 10, min_length: int = 40) -> DataFrame:
    """The best copy of every benchmark item in every document that holds one.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  The result has ``doc_id``, ``item_id``, the span of whole words
    in the document (``start``, ``end`` in characters) and the edit ``distance``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS) or 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        long_enough = [(r.item_id, x) for r in rows if len(x := normalised(r.text)) >= min_length]
        if long_enough:
            found.append(texts.mapInArrow(_hits(long_enough, error_percent), _HIT_SCHEMA))
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], _HIT_SCHEMA)
