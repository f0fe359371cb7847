"""How the tokens of two tokenizers overlap in the same texts.

Both tokenizers cut a text into stretches of bytes.  Where a token of each ends at
the same byte, a group of tokens ends; tokens of the two sides that share bytes are
linked.  Groups and links come from merging the two sorted lists of token ends.
The merge is cut into pieces of equal work: a binary search along each diagonal of
the merge path finds where a piece starts in both lists, so every piece is merged on
its own, and groups that cross a cut are put together from the pieces' common ends.

How often an id of one side is linked to an id of the other is counted over the
whole corpus.  Texts are tokenised once and stored in chunks of bounded size.  A
chunk's pairs of ids are counted before they are shuffled, and the corpus-wide counts
come back to the chunk for just the pairs that it holds.

Defined results for odd rows: a text that is null or empty, or whose tokens do not
spell a space and the text, has no tokens, counts of zero and empty ``groups``.
Repeated rows are documents of their own.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.storage import stored
from lineworks.llm.tokens import Encoder, character_bytes, default_tokenizer
from lineworks.llm.words import slices

#: Tokens of both sides in a chunk, unless one text has more.
CHUNK_TOKENS = 1 << 22
#: Steps of the merge that are taken at once.
PIECE_STEPS = 1 << 20


def default_pieces() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _ByteSide:
    """A byte-level tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.encoder = Encoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        vocabulary, letters = self.encoder.tokenizer.get_vocab(), character_bytes()
        self.spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.spelled[k] = bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()

    def ids(self, text: str) -> list[int]:
        if self.encoder.fast is None:
            return self.encoder.tokenizer.encode(" " + text, add_special_tokens=False).ids
        return self.encoder.fast.encode_ordinary(" " + text)


class _PieceSide:
    """A piece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelled = []
        for k in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(k)
            self.spelled.append(bytes([int(piece[3:-1], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode())

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@dataclass(frozen=True)
class _Side:
    """A tokenizer and, for each id, its length in bytes and its number as text before each separator."""

    tokenizer: _ByteSide | _PieceSide
    lengths: np.ndarray
    numbers: np.ndarray
    stored_as: str

    def pack(self, ids: list[int]) -> bytes:
        return zstandard.compress(np.array(ids, self.stored_as).tobytes(), 1)

    def unpack(self, stored_ids: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(stored_ids), self.stored_as)


@functools.cache
def _side(path: str) -> _Side:
    """The tokenizer of a file, loaded once per Python process."""
    tokenizer = _PieceSide(path) if path.endswith(".model") else _ByteSide(path)
    count = len(tokenizer.spelled)
    numbers = np.array([f"{k}{separator}".encode() for separator in ",|;" for k in range(count)])
    return _Side(tokenizer, np.array([len(x) for x in tokenizer.spelled]), numbers.reshape(3, count), "<u2" if count <= 1 << 16 else "<u4")


def merge_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``steps`` merge steps start in two sorted lists; of equal values that of ``a`` comes first."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(a) - 1)
        later = (low < high) & (a[middle] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        high = np.where((low < high) & ~later, middle, high)
        low = np.where(later, middle + 1, low)
    return low, diagonal - low


@dataclass
class Overlap:
    """Tokens of two sides by their ends, which agree at the end of each text."""

    a: np.ndarray
    b: np.ndarray

    def __post_init__(self) -> None:
        self.ends_a, self.ends_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)

    def links(self, steps: int = PIECE_STEPS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of linked tokens, piece by piece; marks the tokens that end groups."""
        cut_a, cut_b = merge_cuts(self.a, self.b, steps)
        for i, i_next, j, j_next in zip(cut_a, cut_a[1:], cut_b, cut_b[1:], strict=False):
            a, b = self.a[i:i_next], self.b[j:j_next]
            before = i + np.searchsorted(a, b, "right")
            common = (before > 0) & (self.a[before - 1] == b)  # the equal end may lie in the piece before
            self.ends_b[j:j_next] = common
            self.ends_a[before[common] - 1] = True
            yield np.append(np.arange(i, i_next), before[~common]), np.append(j + np.searchsorted(b, a, "left"), np.arange(j, j_next)[~common])


def _written_groups(overlap: Overlap, a: np.ndarray, b: np.ndarray, sides: tuple[_Side, _Side], last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """Per text, its groups as ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` count the tokens up to each text's end."""
    group_a = np.cumsum(overlap.ends_a) - overlap.ends_a
    group_b = np.cumsum(overlap.ends_b) - overlap.ends_b
    first_b = np.append(0, np.flatnonzero(overlap.ends_b) + 1)
    past_a = np.flatnonzero(overlap.ends_a) + 1
    width = max(s.numbers.dtype.itemsize for s in sides)
    out = np.zeros(len(a) + len(b), f"S{width}")
    out[np.arange(len(a)) + first_b[group_a]] = sides[0].numbers[overlap.ends_a.astype(int), a]
    out[np.arange(len(b)) + past_a[group_b]] = sides[1].numbers[2 * overlap.ends_b.astype(int), b]
    digits = out.view(np.uint8)
    used = digits != 0
    ends = np.cumsum(used.reshape(-1, width).sum(1))[last_a + last_b - 1]
    written = digits[used].tobytes()
    return [written[start : end - 1].decode() for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _tokenise(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _side(path_a), _side(path_b)
        chunk, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            chunks, packed = [], ([], [])
            for text in batch.column(1):
                text = text.as_py()
                found = [s.tokenizer.ids(text) if text else [] for s in sides]
                spelled = (" " + text).encode() if text else b""
                if any(b"".join(map(s.tokenizer.spelled.__getitem__, ids)) != spelled for s, ids in zip(sides, found, strict=True)):
                    found = [[], []]
                if size > CHUNK_TOKENS:
                    chunk, size = chunk + 1, 0
                size += len(found[0]) + len(found[1])
                chunks.append(chunk)
                for s, ids, to in zip(sides, found, packed, strict=True):
                    to.append(s.pack(ids))
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), batch.column(0), *(pa.array(p, pa.binary()) for p in packed)], ["chunk", "doc_id", "a", "b"])

    return run


@dataclass
class _Texts:
    """The tokens of some texts in a row; ``last_a`` and ``last_b`` count the tokens up to each text's end."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    overlap: Overlap

    @classmethod
    def read(cls, sides: tuple[_Side, _Side], a: pa.Array, b: pa.Array) -> Iterator[_Texts]:
        """Texts from their packed ids, as many at once as fit in a slice."""
        packed = pc.add(pc.binary_length(a), pc.binary_length(b)).to_numpy(zero_copy_only=False)
        for first, last in slices(np.append(0, np.cumsum(packed, dtype=np.int64))):
            ids = [[s.unpack(x) for x in column[first:last].to_pylist()] for s, column in zip(sides, (a, b), strict=True)]
            counts = [np.cumsum([len(x) for x in side]) for side in ids]
            joined = [np.concatenate(side).astype(np.int64) for side in ids]
            yield cls(*joined, *counts, Overlap(*(np.cumsum(s.lengths[x]) for s, x in zip(sides, joined, strict=True))))

    def pairs(self, sides: tuple[_Side, _Side]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Per link, the number of its first token and the pair of ids as one number."""
        for a, b in self.overlap.links():
            yield a, pa.array(self.a[a] * len(sides[1].lengths) + self.b[b])


def _count_pairs(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _side(path_a), _side(path_b)
        for batch in batches:
            for chunk in pc.unique(batch.column(0)):
                mine = batch.filter(pc.equal(batch.column(0), chunk))
                counts = [pc.value_counts(p).flatten() for texts in _Texts.read(sides, mine.column(1), mine.column(2)) for _, p in texts.pairs(sides)]
                if not counts:
                    continue
                counted = pa.concat_tables([pa.table(c, ["pair", "n"]) for c in counts]).group_by("pair").aggregate([("n", "sum")]).combine_chunks()
                yield from counted.select(["pair", "n_sum"]).add_column(0, "chunk", pa.repeat(chunk, len(counted))).rename_columns(["chunk", "pair", "n"]).to_batches()

    return run


def _align(path_a: str, path_b: str):
    def measured(sides: tuple[_Side, _Side], texts: _Texts, known: pa.Array, count: np.ndarray, is_best: np.ndarray) -> list:
        n_a, n_b = np.diff(texts.last_a, prepend=0), np.diff(texts.last_b, prepend=0)
        document = np.repeat(np.arange(len(n_a)), n_a)
        n_links, n_best, count_sum = np.zeros((3, len(n_a)), np.int64)
        for a, pairs in texts.pairs(sides):
            at, of = pc.index_in(pairs, known).to_numpy(), document[a]
            n_links += np.bincount(of, minlength=len(n_a))
            n_best += np.bincount(of[is_best[at]], minlength=len(n_a))
            for shift in (0, 32):  # halves, so that sums stay exact in doubles
                half = (count[at] >> shift) & 0xFFFFFFFF
                count_sum += np.bincount(of, half, len(n_a)).astype(np.int64) << shift
        n_groups = np.bincount(document[texts.overlap.ends_a], minlength=len(n_a))
        groups = np.full(len(n_a), "", object)
        full = n_a > 0
        if full.any():
            groups[full] = _written_groups(texts.overlap, texts.a, texts.b, sides, texts.last_a[full], texts.last_b[full])
        return [*(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links, n_best, count_sum)), pa.array(groups, pa.string())]

    def run(key: tuple, documents: pa.Table, pairs: pa.Table) -> pa.Table:
        sides = _side(path_a), _side(path_b)
        a, b, known = (t[c].combine_chunks() for t, c in ((documents, "a"), (documents, "b"), (pairs, "pair")))
        count, is_best = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
        columns = [measured(sides, texts, known, count, is_best) for texts in _Texts.read(sides, a, b)]
        figures = [pa.chunked_array(c) for c in zip(*columns, strict=True)]
        return pa.table([documents["doc_id"], *figures], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run


def align_tokenizers(documents: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None) -> DataFrame:
    """Per document of ``doc_id`` and ``text``, how its tokens by two tokenizer files overlap.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    ``count_sum`` sums, over the links, how often their two ids are linked in all
    documents; ``n_best`` counts the links whose ids are linked as often as any of their
    second id.  ``groups`` lists the ids of each group.  Files ending in ``.model`` are piece
    models, others byte-level tokenizers.
    """
    paths = tokenizer_a or default_tokenizer(), tokenizer_b or default_pieces()
    key = documents.schema["doc_id"].dataType.simpleString()
    tokens = stored(documents.select("doc_id", "text").mapInArrow(_tokenise(*paths), f"chunk long, doc_id {key}, a binary, b binary"), "tokens")
    pairs = stored(tokens.select("chunk", "a", "b").mapInArrow(_count_pairs(*paths), "chunk long, pair long, n long"), "token-pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count"))
    of_second = Window.partitionBy(F.col("pair") % len(_side(paths[1]).lengths))
    counts = counts.withColumn("is_best", F.col("count") == F.max("count").over(of_second))
    known = pairs.select("chunk", "pair").join(counts, "pair")
    schema = f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return tokens.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_align(*paths), schema)
