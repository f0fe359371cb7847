import datetime as dt

import pytest
from pyspark.sql import functions as F

from lineworks import jobs
from lineworks.operators.current import current_batches
from lineworks.plans.monthly import batches_by_month, month_index, refresh_months
from lineworks.sources.tables import read_line_tables
from tests.compare import compare


def until(df, day: dt.date):
    return df.where(F.col("loaded_at") < F.lit(dt.datetime(day.year, day.month, day.day)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshes_in_steps_equal_one_refresh(spark, data_dir, tmp_path, folder):
    t = read_line_tables(spark, f"{data_dir}/{folder}")
    whole = refresh_months(spark, t.batches, t.downtime_wide, f"{tmp_path}/whole")
    for day in (dt.date(2020, 1, 1), dt.date(2025, 8, 7), dt.date(2025, 8, 8), dt.date(2026, 3, 1), dt.date(2040, 1, 1)):
        steps = refresh_months(spark, until(t.batches, day), until(t.downtime_wide, day), f"{tmp_path}/steps")
    assert compare(steps.collect(), steps.columns, whole.collect(), whole.columns) is None

    stored = batches_by_month(spark, f"{tmp_path}/steps")
    columns = ["batch_id", "production_date", "product", "operator", "start_time", "end_time", "source_file"]
    want = current_batches(t.batches).select(columns)
    assert compare(stored.select(columns).collect(), columns, want.collect(), columns) is None
    figures = stored.groupBy(F.trunc("production_date", "month").alias("month")).agg(
        F.count("*"), F.sum(F.coalesce(F.size("stops"), F.lit(0))), F.sum(F.aggregate(F.coalesce("stops", F.array()), F.lit(0.0), lambda x, s: x + s["downtime_minutes"]))
    )
    last = whole.groupBy("month").agg(*(F.max_by(c, "run_date") for c in whole.columns[2:])).where("`max_by(batch_count, run_date)` > 0")
    assert compare(figures.collect(), ["a"], last.collect(), ["a"]) is None


def batch(number: int, day: str, loaded: int) -> tuple:
    return number, dt.date.fromisoformat(day), "ABC-1", "OP-1", "08:00:00", "09:00:00", "p/1/x.xlsx", dt.datetime(2025, 5, loaded, 12)


def test_only_touched_months_are_written(spark, data_dir, tmp_path):
    t = read_line_tables(spark, f"{data_dir}/sf0.001")
    none = t.downtime_wide.limit(0)
    first = [batch(1, "2025-03-03", 1), batch(2, "2025-04-04", 1), batch(3, "2025-04-05", 1), batch(4, "2025-02-01", 1)]

    def refreshed(rows):
        log = refresh_months(spark, spark.createDataFrame(rows, t.batches.schema), none, str(tmp_path)).collect()
        return log, {r.part: r.refresh for r in month_index(spark, str(tmp_path)).collect()}

    log, before = refreshed(first)
    assert refreshed(first) == (log, before)
    log, after = refreshed([*first, batch(1, "2025-04-30", 2)])
    assert after["2025-02-01"] == before["2025-02-01"] and after["2025-04-01"] != before["2025-04-01"]
    assert "2025-03-01" not in after
    moved = {r.month.month: r.batch_count for r in log if r.run_date == dt.date(2025, 5, 2)}
    assert moved == {3: 0, 4: 3}


def test_registered_log_survives_a_rerun(spark, data_dir):
    first = jobs.refresh_by_month(spark, f"{data_dir}/sf0.001").collect()
    assert jobs.refresh_by_month(spark, f"{data_dir}/sf0.001").collect() == first
