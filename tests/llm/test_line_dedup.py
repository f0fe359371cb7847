import hashlib
import re

import pytest

from lineworks.llm.line_dedup import drop_repeated_lines
from lineworks.llm.queries import line_dedup

SPACE = " \t\n\x0b\x0c\r"


def expected(rows, min_length=10):
    """Line removal over (id, text) rows in plain Python."""
    lower = {c: c + 32 for c in range(65, 91)}
    keys = {i: [x.strip(SPACE).translate(lower) for x in (t or "").split("\n")] for i, t in rows}
    holders = {}
    for i, ks in keys.items():
        for k in ks:
            holders.setdefault(k, set()).add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i], strict=True) if len(k) < min_length or len(holders[k]) < 2 or min(holders[k]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


# Texts made up for the test.
ROWS = [
    (1, "A shared line here\nown line of one\nshort"),
    (2, "\ta SHARED line here \x0b\nown line of two\nshort\nshort"),
    (3, None),
    (4, ""),
    (5, "twice in one document\ntwice in one document"),
    (6, "ÉÉÉÉÉ ééé\nÉÉÉÉÉ éééé"),
    (7, "ÉÉÉÉÉ ééé\nÉÉÉÉÉ éééé\nééééé éééé\r"),
    (8, "a shared line here"),
    (9, "long " * 50_000 + "\n" + "a shared line here\n" * 2000),
    (10, " a shared line here\n\n\n"),
]


def test_equals_plain_python(spark):
    got = drop_repeated_lines(spark.createDataFrame(ROWS, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(ROWS)


def test_carries_other_columns_and_null_ids(spark):
    rows = [(None, "the repeated line", 1, "x"), (2, "the repeated line", 2, None), (3, "the repeated line", None, "y"), (3, "the repeated line", 4, "z")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, line string"))
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.line or "") for r in got.collect()) == [(0, "the repeated line", "x"), (2, "the repeated line", ""), (3, "", "y"), (3, "", "z")]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_query_on_documents(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, gone) in expected(rows).items()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup(spark, folder).collect()}
    assert got == want
    assert any(re.search("[1-9]", str(n)) for _, n, _ in want.values())
