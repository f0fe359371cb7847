"""Repairs of made-up product codes."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lineworks import jobs
from lineworks.operators.current import current_batches
from lineworks.plans.code_repairs import code_repairs
from lineworks.sources.tables import output_root, read_line_tables
from lineworks.streaming.snapshots import read_version


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_equals_all_pairs(spark, data_dir):
    pick = random.Random(7)
    listed = sorted({"".join(pick.choices("ab", k=pick.randint(0, 6))) for _ in range(40)} | {"Ünal-1", "x" * 51})
    logged = sorted({"".join(pick.choices("abAB ", k=pick.randint(0, 8))) for _ in range(200)} | {"ünla-1", "x" * 49, "y" * 3000})
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    rows = [(k, None, code, None, None, None, "p/1/x", dt.datetime(2025, 5, 1)) for k, code in enumerate(logged)]
    products = spark.createDataFrame([(c, None, None) for c in listed], t.products.schema)
    got = {r.product: (r.distance, r.candidates, r.repaired_product) for r in code_repairs(spark.createDataFrame(rows, t.batches.schema), products).collect()}
    assert set(got) == set(logged) - set(listed)
    for code, found in got.items():
        distances = {c: edits(code.strip(" ").upper(), c.strip(" ").upper()) for c in listed}
        least = min(distances.values())
        near = [c for c in listed if distances[c] == least] if least <= 2 else []
        assert found == (least if near else None, near, near[0] if len(near) == 1 else None), code


def test_only_clear_codes_are_changed_in_the_written_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clear = {r.product: r.repaired_product for r in jobs.code_repairs(spark, folder).collect() if r.repaired_product}
    written = read_version(spark, output_root(spark, folder, "repaired_batches"))
    assert clear and written.count() == current_batches(read_line_tables(spark, folder).batches).count()
    for r in written.where(F.col("logged_product").isNotNull()).select("logged_product", "product").distinct().collect():
        assert r.product == clear.get(r.logged_product, r.logged_product)
