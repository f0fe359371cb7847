"""The report run writes every report, and each equals the report computed directly."""

from lineworks.operators.current import stops_of
from lineworks.operators.facts import batch_facts
from lineworks.plans.report_run import line_reports, run_line_reports
from lineworks.sources.tables import read_line_tables
from tests.compare import compare


def test_report_run_matches_direct_reports(spark, data_dir, tmp_path):
    tables = read_line_tables(spark, f"{data_dir}/odd")
    prepared = batch_facts(tables.batches, tables.downtime_wide), stops_of(tables.downtime_wide)
    manifest = {r["report"]: r for r in run_line_reports(spark, *prepared, tables, str(tmp_path / "run")).collect()}
    direct = line_reports(*prepared, tables)
    assert set(manifest) == set(direct)
    for name, build in direct.items():
        expected = build()
        stored = spark.read.parquet(manifest[name]["path"])
        assert manifest[name]["row_count"] == stored.count()
        assert compare(stored.collect(), stored.columns, expected.collect(), expected.columns) is None, name
