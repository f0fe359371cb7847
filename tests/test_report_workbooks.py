"""Report workbooks of made-up lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lineworks.plans.report_books import read_report_workbooks, sheet_rows, write_report_workbooks
from lineworks.sources.tables import read_line_tables
from lineworks.streaming.snapshots import committed_paths

DETAILS = "batch_id long, source_file string, production_date date, operator string, stop_count long, downtime_minutes double"


def made_up(spark, lines):
    rows = [(k, f"{line}/x.xlsx", dt.date(2025, 3, 1), operator, 1, 2.5) for k, (line, operator) in enumerate(lines)]
    return spark.createDataFrame(rows, DETAILS), spark.createDataFrame([(k, 1, 2.5) for k in range(len(rows))], "batch_id long, factor_id int, downtime_minutes double")


def files(folder):
    return sorted(os.path.relpath(f"{d}/{f}", folder) for d, _, names in os.walk(folder) for f in names if not f.startswith((".", "_")))


def test_a_failed_run_leaves_nothing_and_a_rerun_replaces(spark, data_dir, tmp_path):
    factors = read_line_tables(spark, f"{data_dir}/sf0.001").factors
    details, stops = made_up(spark, [("p/1", "a"), ("p/2", "b"), ("p/3", "c")])
    rows = sheet_rows(details, stops, factors)
    broken = rows.withColumn("stop_count", F.when(F.col("line") == "p/3", F.raise_error(F.lit("made to fail"))).otherwise(F.col("stop_count")))
    with pytest.raises(Exception, match="made to fail"):
        write_report_workbooks(spark, broken, str(tmp_path))
    assert files(tmp_path) == [] and committed_paths(spark, str(tmp_path)) == {}
    write_report_workbooks(spark, rows, str(tmp_path))
    newest = write_report_workbooks(spark, rows.where("line != 'p/2'"), str(tmp_path))
    current = committed_paths(spark, str(tmp_path))
    assert current[max(current)].endswith(newest.rsplit("/", 1)[1])
    assert files(newest) == ["p/1.xlsx", "p/3.xlsx"]
