"""Tables that jobs publish: what each holds after one run and after more."""

import datetime as dt

import pytest

from lineworks import jobs, schemas
from lineworks.operators.facts import batch_details, prepare_batches
from lineworks.plans import table_rules
from lineworks.plans.operators import operator_overlaps
from lineworks.plans.refresh import prepared_batches, refresh_prepared_batches
from lineworks.sources.tables import output_root, read_line_tables
from lineworks.streaming.snapshots import read_version
from tests.compare import compare

DAY = dt.date(2024, 3, 1)


def _load(batch_id, loaded_at, end="09:00:00", operator="op_a"):
    return (batch_id, DAY, "A", operator, "08:00:00", end, "p1/l1/w.xlsx", dt.datetime(2024, 3, loaded_at, 6))


def _same(a, b) -> bool:
    return compare(a.collect(), a.columns, b.collect(), b.columns) is None


def test_refresh_in_steps_equals_one_refresh_and_repeats_change_nothing(spark, tmp_path):
    loads = [
        _load(1, 4), _load(2, 4), _load(2, 4), _load(3, 4, operator=None),
        _load(1, 5, end="09:30:00"), _load(2, 5), _load(3, 5, operator=None), _load(4, 5),
        _load(2, 6, operator=None),
    ]
    frames = [spark.createDataFrame(rows, schemas.BATCHES) for rows in (loads[:4], loads, loads)]
    stepwise, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    for frame in frames:
        log = refresh_prepared_batches(spark, frame, stepwise)
    expected = [(dt.date(2024, 3, 4), 3, 0, 0, 3), (dt.date(2024, 3, 5), 1, 1, 2, 4), (dt.date(2024, 3, 6), 0, 1, 0, 4)]
    assert sorted(map(tuple, log.collect())) == expected
    assert sorted(map(tuple, refresh_prepared_batches(spark, frames[1], whole).collect())) == expected
    assert _same(prepared_batches(spark, stepwise), prepare_batches(frames[1]))
    assert _same(prepared_batches(spark, whole), prepare_batches(frames[1]))
    refresh_prepared_batches(spark, frames[0], whole, rebuild=True)
    assert _same(prepared_batches(spark, whole), prepare_batches(frames[0]))


def test_sound_and_withheld_rows_are_all_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    broken = jobs.enforce_table_rules(spark, folder)
    for name, checked in table_rules.checked_rows(read_line_tables(spark, folder)).items():
        sound = read_version(spark, output_root(spark, folder, f"sound_tables/{name}"))
        withheld = read_version(spark, output_root(spark, folder, f"withheld_rows/{name}"))
        assert _same(sound.unionByName(withheld.drop("reasons")), checked)
        of_table = broken.where(broken.table_name == name)
        assert withheld.count() == sum(r.row_count for r in of_table.collect())
        assert table_rules.broken_keys({name: sound}).count() == 0


def test_strict_rules_publish_nothing(spark, tmp_path):
    folder = str(tmp_path / "line")
    tables = {
        "batches": [_load(1, 4)], "downtime_wide": [], "factors": [(1, "f1", "No")],
        "products": [("A", "Apple", 60.0), ("A", "Apple", 70.0), ("x" * 51, "Berry", 60.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.LINE_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="2 in products"):
        jobs.enforce_table_rules(spark, folder, strict=True)
    assert read_version(spark, output_root(spark, folder, "sound_tables/products")) is None


def test_dashboard_minutes_count_each_batch_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    flat = jobs.dashboard_data_model(spark, folder)
    facts = jobs.LineInputs(spark, folder).facts
    assert flat.agg({"production_minutes": "sum"}).first()[0] == pytest.approx(facts.agg({"batch_minutes": "sum"}).first()[0])
    dimension = read_version(spark, output_root(spark, folder, "dashboard/products"))
    assert dimension.count() == dimension.select("product").distinct().count()


def test_overlaps_of_an_operators_batches(spark):
    rows = [
        (1, DAY, "A", "op_a", "08:00:00", "10:00:00"), (2, DAY, "A", "op_a", "09:00:00", "11:00:00"),
        # touching batches do not overlap, equal times never run, and 90 seconds are 1.5 minutes
        (3, DAY, "A", "op_b", "23:00:00", "00:00:00"), (4, DAY, "A", "op_b", "22:58:30", "23:00:00"),
        (5, DAY, "A", "op_b", "05:00:00", "05:00:00"), (6, DAY, "A", "op_c", "05:00:00", "05:00:00"),
        (7, DAY, "A", "op_c", None, "05:00:00"),
    ]
    batches = spark.createDataFrame([r + ("p1/l1/w.xlsx", dt.datetime(2024, 3, 4)) for r in rows], schemas.BATCHES)
    details = batch_details(batches, spark.createDataFrame([], schemas.DOWNTIME_WIDE))
    assert sorted(map(tuple, operator_overlaps(details).collect())) == [
        ("op_a", DAY, 2, 2, 180.0, 60.0), ("op_b", DAY, 3, 1, 61.5, 0.0), ("op_c", DAY, 1, 0, 0.0, 0.0),
    ]


def test_checks_read_tables_as_stored(spark, tmp_path):
    folder = str(tmp_path / "line")
    for name, schema in schemas.LINE_TABLES.items():
        if name != "factors":
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    stored = spark.createDataFrame([(1.5, "f1", 7), (2.0, None, None)], "factor_id double, description string, extra int")
    stored.write.parquet(f"{folder}/factors.parquet")
    checks = {r.table_name: r.uncastable_rows for r in jobs.check_column_contracts(spark, folder).collect()}
    assert checks == {"products": 0, "factors": 1, "batches": 0}
    profile = [tuple(r)[1:] for r in jobs.profile_tables(spark, folder).collect() if r.table_name == "factors"]
    assert profile == [("factor_id", "double", 2, 2), ("description", "string", 1, 2), ("extra", "int", 1, 2)]
