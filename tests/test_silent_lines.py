"""Silences on made-up loads that arrive in any order, over several runs of the stream."""

import datetime as dt

from lineworks.sources.tables import read_line_tables
from lineworks.streaming.silence import silent_lines


def test_late_loads_split_close_and_withdraw_silences(spark, data_dir, tmp_path):
    schema = read_line_tables(spark, f"{data_dir}/sf0.001").batches.schema
    source, root = f"{tmp_path}/loads", f"{tmp_path}/state"

    def load(*loads: tuple[str, int]) -> set:
        rows = [(1, None, None, None, None, None, f"p/{line}/week.xlsx", dt.datetime(2025, 1, 1) + dt.timedelta(day)) for line, day in loads]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        first = dt.datetime(2025, 1, 1)
        return {(r.line, (r.silent_from - first).days, r.silent_to and (r.silent_to - first).days) for r in silent_lines(spark, source, root).collect()}

    assert load(("a", 0), ("b", 0), ("b", 11), ("b", 11)) == {("p/a", 0, None), ("p/b", 0, 11)}
    assert load(("a", 30)) == {("p/a", 0, 30), ("p/b", 0, 11), ("p/b", 11, None)}
    assert load(("b", 5), ("a", 12)) == {("p/a", 0, 12), ("p/a", 12, 30), ("p/b", 11, None)}
    assert load(("b", 20)) == {("p/a", 0, 12), ("p/a", 12, 30)}
