"""Removal of lines that repeat across documents.

Texts are split at newlines.  Each line's key is the line without ASCII white
space at its ends, lower-cased in A-Z.  Keys are hashed to 128 bits, the
documents holding each hash are counted, and a key held by too many documents
loses its lines everywhere but in the document with the smallest id.  The other
lines are joined again in their order.

Only hashes and line numbers are shuffled for the counts, reduced on the map
side, so a line held by a third of all documents is one row per task.  The
repeated hashes are stored before they meet the lines again, which leaves Spark
free to broadcast them or to split the partition of a very common line.  The
texts move once, to meet the numbers of their dropped lines.

Defined results for odd rows: a null or empty text is one empty line; a row
with a null id counts as a document but keeps all its lines; rows that share an
id count as documents of their own and either all lose a line or all keep it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.storage import stored

ASCII_SPACE = b" \t\n\x0b\x0c\r"

_LINE_SCHEMA = "id long, line int, high long, low long, once int"


def _line_keys(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, lines, digests, once = [], [], [], []
            for text in batch.column(1).to_pylist():
                before, seen = len(lines), set()
                for number, line in enumerate((text or "").encode().lower().split(b"\n")):
                    key = line.strip(ASCII_SPACE)
                    if len(key) < min_length or len(key) < 4 * min_length and len(key.decode()) < min_length:
                        continue
                    digest = xxhash.xxh3_128_digest(key)
                    lines.append(number)
                    digests.append(digest)
                    once.append(digest not in seen)
                    seen.add(digest)
                counts.append(len(lines) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lines, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(once, pa.bool_()).cast(pa.int32())],
                ["id", "line", "high", "low", "once"],
            )

    return run


def _without_lines(text_at: int):
    """Drop the numbered lines, given in the last column, from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, numbers in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                text = text or ""
                totals.append(text.count("\n") + 1)
                gone.append(len(numbers or ()))
                if numbers:
                    drop = set(numbers)
                    text = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in drop)
                texts.append(text)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                [*batch.schema.names[:-1], "n_lines", "n_dropped"],
            )

    return run


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them hold.

    Keys shorter than ``min_length`` code points never count as repeated.  The
    result has the columns of ``documents`` with the new text, then ``n_lines``
    (before dropping) and ``n_dropped``, which replace input columns of those
    names.
    """
    documents = documents.drop("n_lines", "n_dropped")
    lines = documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(_line_keys(min_length), _LINE_SCHEMA)
    repeated = stored(
        lines.groupBy("high", "low")
        .agg(F.sum("once").alias("holders"), F.min("id").alias("first"))
        .where(F.col("holders") >= min_documents)
        .drop("holders"),
        "repeated-lines",
    )
    dropped = (
        lines.join(repeated, ["high", "low"])
        .where(F.col("id") > F.col("first"))
        .groupBy(F.col("id").alias("_dropped_id"))
        .agg(F.collect_set("line").alias("_dropped_lines"))
    )
    joined = documents.join(dropped, F.col(id_column) == F.col("_dropped_id"), "left").drop("_dropped_id")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(_without_lines(documents.columns.index(text_column)), schema)
