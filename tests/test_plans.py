"""Physical plans stay JVM-side, prune columns and avoid pair explosions."""

import itertools
import math
import re

import pytest

from lineworks import jobs
from lineworks.operators import current
from lineworks.operators.facts import batch_details, batch_facts
from lineworks.plans import operators
from lineworks.sources.tables import read_line_tables

REPORTS = [
    "operator_summary",
    "daily_summary",
    "flavor_summary",
    "product_summary",
    "line_summary",
    "next_day_forecast",
    "factor_pareto",
    "operator_error_summary",
    "workbook_reconciliation",
    "conflicting_batch_versions",
    "changeover_gaps",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pair_explosion(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_reads_only_needed_columns(spark, data_dir):
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(operators.operator_activity(batch_facts(t.batches, t.downtime_wide)))
    batches_scan = [line for line in plan.splitlines() if "batches.parquet" in line]
    assert batches_scan and all("source_file" not in line for line in batches_scan)


def test_prepared_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.operator_activity(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("ReadSchema: struct<operator:string>" in line for line in scans)


def test_conflicting_versions_drop_copies_before_any_shuffle(spark, data_dir):
    lines = _plan(jobs.conflicting_batch_versions(spark, f"{data_dir}/sf0.001")).splitlines()
    first_shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("HashAggregate" in line for line in lines[first_shuffle + 1:])


def test_downtime_copies_collapse_before_any_shuffle(spark, data_dir):
    from lineworks.operators.current import latest_downtime_rows

    # any shuffle but the one into parts of a bounded size: tasks that read files must not collect their rows
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    lines = _plan(latest_downtime_rows(t.downtime_wide, parts=8)).splitlines()
    # the plan prints leaves last
    shuffles = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(batch_id" in lines[shuffles[0]]
    collapsed = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    windows = [i for i, line in enumerate(lines) if "Window" in line]
    assert windows and collapsed and max(windows) < min(collapsed) and max(collapsed) < shuffles[0]


def test_current_versions_are_chosen_in_parts_of_a_bounded_size(spark, data_dir, monkeypatch):
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(current, "ROWS_A_PART", 1000)
    parts = math.ceil(max(t.batches.count(), t.downtime_wide.count()) / 1000)
    lines = _plan(batch_details(t.batches, t.downtime_wide)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange" in line and "BroadcastExchange" not in line]
    assert parts > 1 and len(shuffles) == 2
    for i in shuffles:  # nothing between a file and its shuffle holds rows
        assert re.search(rf"hashpartitioning\(batch_id#\d+L?, {parts}\)", lines[i])
        below = list(itertools.takewhile(lambda line: "FileScan" not in line, lines[i + 1:]))
        assert not any(re.search("Aggregate|Sort|Window", line) for line in below)


def test_clock_texts_are_parsed_once(spark, data_dir):
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    assert _plan(batch_details(t.batches, t.downtime_wide)).count("RLIKE(") == 2  # start and end


def test_changeover_windows_never_span_a_whole_line_day_of_batches(spark, data_dir):
    lines = _plan(jobs.changeover_gaps(spark, f"{data_dir}/sf0.001")).splitlines()
    # a Window line ends with its partition keys and its ordering, each in brackets
    keys = [
        re.search(r"\], \[([^\]]*)\], \[[^\]]*\]$", line).group(1)
        for line in lines
        if "Window [lag(" in line
    ]
    names = sorted(tuple(k.split("#")[0] for k in spec.split(", ")) for spec in keys)
    # the batch-level lag runs per start minute; only the per-minute rows are
    # ordered over a whole line-day
    assert names == [
        ("line_key", "production_date"),
        ("line_key", "production_date", "start_minute"),
    ]
    scans = [line for line in lines if "FileScan" in line]
    assert scans and all("operator" not in line.split("ReadSchema:")[1] for line in scans)


def test_changeover_join_reuses_the_window_partitioning(spark, data_dir):
    # without a broadcast, as when both sides are large
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.changeover_gaps(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    # batch rows: one exchange for the window; per-minute rows: partial
    # aggregate, the line-day window and the join side
    assert plan.count("Exchange hashpartitioning(line_key") == 4
    assert "coalesce(line_key" not in plan


@pytest.mark.parametrize("name", ["changeover_gaps", "changeover_matrix", "line_utilisation", "line_week_summary"])
def test_line_reports_read_the_prepared_table_only(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "FileScan" in plan and "batches.parquet" not in plan and "loaded_at" not in plan
