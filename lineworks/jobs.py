"""Entry points: each job takes a SparkSession and a folder of line tables.

The folder holds ``batches``, ``downtime_wide``, ``products`` and ``factors``
as Parquet.  Jobs that write tables put them under the cluster's shared
``spark.checkpoint.dir``, each run into a new folder (see
``sources.tables.run_folder``), and return the stored result, so a rerun
neither appends duplicates nor removes an earlier run's output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import schemas
from lineworks.operators.current import stops_of
from lineworks.operators.facts import FACT_COLUMNS, batch_details, flavor_pairs
from lineworks.operators.facts import batch_facts as _batch_facts
from lineworks.operators.facts import prepare_batches as _prepare_batches
from lineworks.plans import approx, dashboard, effectiveness, factors, forecast, line, models, operators, products
from lineworks.plans import bottles, drivers, effects, monthly, quality, recurrence, refresh, season, shift_points, table_rules
from lineworks.plans import code_repairs as _code_repairs
from lineworks.plans import report_books
from lineworks.sources.prepared import input_fingerprint, materialize, replace_table
from lineworks.sources.tables import (
    LineTables,
    output_root,
    read_line_tables,
    run_folder,
    scan_table,
    shared_folder,
    stored_tables,
    table_path,
    write_and_reload,
    write_table,
)


class LineInputs:
    """The raw tables of one folder and the frames derived from them.

    With a shared folder configured, ``stops`` and ``details`` are read from
    prepared tables written once per version of the input (see
    ``sources.prepared``); without one they are derived on the fly.
    """

    def __init__(self, spark: SparkSession, folder: str, reuse_prepared: bool = True):
        self.spark = spark
        self.folder = folder
        self.tables: LineTables = read_line_tables(spark, folder)
        self.reuse_prepared = reuse_prepared

    @cached_property
    def prepared_root(self) -> str | None:
        if not self.reuse_prepared or not shared_folder(self.spark):
            return None
        paths = [table_path(self.folder, name) for name in ("batches", "downtime_wide")]
        return output_root(self.spark, self.folder, f"prepared/{input_fingerprint(self.spark, paths)}")

    def _prepared(self, name: str, build) -> DataFrame:
        if self.prepared_root is None:
            return build()
        return materialize(self.spark, build, f"{self.prepared_root}/{name}")

    @cached_property
    def stops(self) -> DataFrame:
        return self._prepared("stops", lambda: stops_of(self.tables.downtime_wide))

    @cached_property
    def details(self) -> DataFrame:
        return self._prepared(
            "batch_details", lambda: batch_details(self.tables.batches, self.tables.downtime_wide)
        )

    @cached_property
    def facts(self) -> DataFrame:
        return self.details.select(*FACT_COLUMNS)

    @cached_property
    def pairs(self) -> DataFrame:
        return flavor_pairs(self.tables.products)


# -- preparation -------------------------------------------------------------


def prepare_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared batch table (current versions, minutes, shift); a rerun replaces it."""
    t = read_line_tables(spark, folder)
    return replace_table(spark, _prepare_batches(t.batches), output_root(spark, folder, "prepared_batches"))


def prepare_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long stops table unpivoted from the downtime sheet; a rerun replaces it."""
    stops = stops_of(read_line_tables(spark, folder).downtime_wide)
    return replace_table(spark, stops, output_root(spark, folder, "stops"))


def batch_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the batch facts table, one row per current batch."""
    t = read_line_tables(spark, folder)
    return write_and_reload(spark, _batch_facts(t.batches, t.downtime_wide), run_folder(spark, folder, "batch_facts"))


def batch_clock_figures(spark: SparkSession, folder: str) -> DataFrame:
    return line.batch_clock_figures(read_line_tables(spark, folder).batches)


# -- line, day and shift -------------------------------------------------------


def batch_count(spark: SparkSession, folder: str) -> DataFrame:
    return line.batch_count(read_line_tables(spark, folder).batches)


def line_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return line.line_summary(i.facts, i.stops)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return line.daily_summary(LineInputs(spark, folder).facts)


def daily_summary_once(spark: SparkSession, folder: str) -> DataFrame:
    return line.daily_summary(LineInputs(spark, folder).facts, once=True)


def top_production_day(spark: SparkSession, folder: str) -> DataFrame:
    return line.top_production_day(LineInputs(spark, folder).facts)


def top_day_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return line.top_day_by_downtime(LineInputs(spark, folder).facts)


def busiest_day(spark: SparkSession, folder: str) -> DataFrame:
    return line.busiest_day(LineInputs(spark, folder).facts)


def busiest_day_by_stops(spark: SparkSession, folder: str) -> DataFrame:
    return line.busiest_day_by_stops(LineInputs(spark, folder).facts)


def most_active_day(spark: SparkSession, folder: str) -> DataFrame:
    return line.most_active_day(LineInputs(spark, folder).facts)


def line_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard per plant, line and production week."""
    return line.line_week_summary(LineInputs(spark, folder).details)


def changeover_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Changeovers, idle and mean gap minutes per pair of consecutive products."""
    return line.changeover_matrix(LineInputs(spark, folder).details)


def line_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Production, downtime and run minutes per plant, line and day against the calendar day."""
    return line.line_utilisation(LineInputs(spark, folder).details)


def changeover_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle minutes between consecutive batches per plant, line and day, by product change."""
    return line.changeover_gaps(LineInputs(spark, folder).details)


def shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return line.shift_summary(LineInputs(spark, folder).facts)


def daily_shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return line.daily_shift_summary(LineInputs(spark, folder).facts)


def top_shift_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return line.top_shift_by_downtime(LineInputs(spark, folder).facts)


def top_batch_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return line.top_batch_by_downtime(LineInputs(spark, folder).facts)


def daily_factor_downtime(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return line.daily_factor_downtime(i.facts, i.stops)


def _output_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Bottle counts, scheduled time and rated speeds."""
    return [scan_table(spark, table_path(folder, name), schema) for name, schema in schemas.OUTPUT_TABLES.items()]


def equipment_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Availability, performance and quality per line and day."""
    output, calendar, speeds = _output_tables(spark, folder)
    return effectiveness.equipment_effectiveness(LineInputs(spark, folder).details, output, calendar, speeds)


def line_season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's batches, stops and downtime for the coming week, with its past error."""
    return season.line_season_forecast(LineInputs(spark, folder).details)


def downtime_shift_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady downtime per batch, per line."""
    return shift_points.downtime_shift_points(LineInputs(spark, folder).details)


def downtime_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and month, how batches, products and lost minutes per batch changed its downtime."""
    return drivers.downtime_change_drivers(LineInputs(spark, folder).details)


def duration_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Batch minutes per operator, product, shift and line, each cleared of the others."""
    shared_folder(spark)  # names a checkpoint folder for a local session without one
    return effects.duration_effects(LineInputs(spark, folder).details)


def lost_bottles(spark: SparkSession, folder: str) -> DataFrame:
    """Bottles that each cause costs a line, not filled or spoiled."""
    i = LineInputs(spark, folder)
    output, _, speeds = _output_tables(spark, folder)
    return bottles.lost_bottles(i.details, i.stops, i.tables.factors, output, speeds)


# -- causes --------------------------------------------------------------------


def batches_between_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curves: batches that a line runs until the same cause strikes again."""
    i = LineInputs(spark, folder)
    return recurrence.batches_between_stops(i.details, i.stops, i.tables.factors)


def factor_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.factor_summary(i.stops, i.tables.factors)


def top_factor(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.top_factor(i.stops, i.tables.factors)


def longest_stop_factors(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.longest_stop_factors(i.stops, i.tables.factors)


def top_factors_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return factors.top_factors_labelled(LineInputs(spark, folder).stops)


def factor_frequency(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.factor_frequency(i.stops, i.tables.factors)


def downtime_by_description(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.downtime_by_description(i.stops, i.tables.factors)


def forecast_top_cause(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.forecast_top_cause(i.stops, i.tables.factors)


def factor_week_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes and stops per cause and production week, beside the week before."""
    i = LineInputs(spark, folder)
    return factors.factor_week_trend(i.facts, i.stops, i.tables.factors)


def factor_pareto(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return factors.factor_pareto(i.stops, i.tables.factors)


def cause_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Causes that strike the same batch, and how much more often than by chance."""
    i = LineInputs(spark, folder)
    return factors.cause_pairs(i.facts, i.stops, i.tables.factors)


# -- operators -----------------------------------------------------------------


def distinct_operators(spark: SparkSession, folder: str) -> DataFrame:
    return operators.distinct_operators(LineInputs(spark, folder).facts)


def operator_activity(spark: SparkSession, folder: str) -> DataFrame:
    return operators.operator_activity(LineInputs(spark, folder).facts)


def top_operator_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return operators.top_operator_by_time(LineInputs(spark, folder).facts)


def top_operator_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return operators.top_operator_by_downtime(LineInputs(spark, folder).facts)


def operator_summary(spark: SparkSession, folder: str) -> DataFrame:
    return operators.operator_summary(LineInputs(spark, folder).facts)


def operator_week_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly operator scorecard beside the operator's week before."""
    return operators.operator_week_trend(LineInputs(spark, folder).facts)


def operator_performance(spark: SparkSession, folder: str) -> DataFrame:
    return operators.operator_performance(LineInputs(spark, folder).facts)


def operator_flavor_stops(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return operators.operator_flavor_stops(i.facts, i.pairs)


def operator_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return operators.operator_error_breakdown(i.facts, i.stops, i.tables.factors)


def operator_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return operators.operator_error_summary(i.facts, i.stops, i.tables.factors)


def operator_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.operator_efficiency(i.facts, i.tables.products)


def operator_error_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Own-error downtime per operator beside what is normal for their products and shifts."""
    i = LineInputs(spark, folder)
    return operators.operator_error_benchmark(i.facts, i.stops, i.tables.factors)


def operator_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many batches each operator ran at once per day, and for how long."""
    return operators.operator_overlaps(LineInputs(spark, folder).details)


# -- products and flavors ------------------------------------------------------


def product_flavors(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_flavors(read_line_tables(spark, folder).products)


def flavor_production(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.flavor_production(i.facts, i.pairs)


def top_product_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_by_time(LineInputs(spark, folder).facts)


def top_flavor_by_time(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.top_flavor_by_time(i.facts, i.pairs)


def top_flavor_by_time_once(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.top_flavor_by_time(i.facts, i.pairs, once=True)


def top_product_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.top_product_by_downtime(i.facts, i.tables.products)


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_summary(LineInputs(spark, folder).facts)


def product_summary_once(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_summary(LineInputs(spark, folder).facts, once=True)


def flavor_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.flavor_summary(i.facts, i.pairs)


def flavor_summary_once(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.flavor_summary(i.facts, i.pairs, once=True)


def batch_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.efficiency_rows(i.facts, i.tables.products)


def product_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.product_efficiency(i.facts, i.tables.products)


def downtime_by_flavor(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.downtime_by_flavor(i.facts, i.pairs)


def downtime_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.downtime_by_product(LineInputs(spark, folder).facts)


def top_flavor_by_downtime(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.top_flavor_by_downtime(i.facts, i.pairs)


def most_produced_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.most_produced_product(LineInputs(spark, folder).facts)


def most_produced_flavor(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.most_produced_flavor(i.facts, i.pairs)


def unknown_product_batches(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return products.unknown_product_batches(i.facts, i.tables.products)


def unusual_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches far longer than is usual for their product, each with its costliest cause."""
    i = LineInputs(spark, folder)
    return products.unusual_batches(i.facts, i.stops)


# -- forecasts -----------------------------------------------------------------


def forecast_batches(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_batches(LineInputs(spark, folder).facts)


def forecast_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_downtime(LineInputs(spark, folder).stops)


def forecast_stops(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_stops(LineInputs(spark, folder).stops)


def forecast_downtime_daily(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_downtime_daily(LineInputs(spark, folder).facts)


def forecast_stops_daily(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_stops_daily(LineInputs(spark, folder).facts)


def forecast_batches_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_batches_adjusted(LineInputs(spark, folder).facts)


def forecast_batches_adjusted_once(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_batches_adjusted(LineInputs(spark, folder).facts, once=True)


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return forecast.next_day_forecast(i.facts, i.stops, i.tables.factors)


def downtime_smoothed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.downtime_smoothed_forecast(LineInputs(spark, folder).facts)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Write each past day's forecast beside its actual figures; return the errors per line."""
    days = forecast.past_forecasts(LineInputs(spark, folder).details)
    return forecast.forecast_errors(write_and_reload(spark, days, run_folder(spark, folder, "past_forecasts")))


# -- data quality --------------------------------------------------------------


def audit_nulls(spark: SparkSession, folder: str) -> DataFrame:
    t = read_line_tables(spark, folder)
    return quality.audit_nulls(t.batches, t.downtime_wide, t.factors, t.products)


def check_column_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the key values that break their declared type, as the tables are stored."""
    return quality.check_column_contracts(stored_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_line_tables(spark, folder)
    return quality.check_primary_keys(t.products, t.factors, t.batches)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Type and filled values of every stored column, declared or not."""
    return quality.profile_tables(stored_tables(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.preview_rows(read_line_tables(spark, folder).batches)


def conflicting_batch_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_batch_versions(read_line_tables(spark, folder).batches)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(read_line_tables(spark, folder).batches)


def orphan_downtime(spark: SparkSession, folder: str) -> DataFrame:
    i = LineInputs(spark, folder)
    return quality.orphan_downtime(i.stops, i.tables.batches)


def reload_edit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reloaded workbook, the edits between its first and latest load."""
    return quality.reload_edit_summary(read_line_tables(spark, folder).batches)


def operator_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.operator_spelling_variants(read_line_tables(spark, folder).batches)


def quarantine_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the batch rows once, sound and quarantined ones apart; return the quarantined ones."""
    checked = quality.with_quarantine_reasons(read_line_tables(spark, folder).batches)
    checked = checked.withColumn("sound", F.size("reasons") == 0)
    root = run_folder(spark, folder, "batch_quarantine")
    write_table(checked, root, partition_by=["sound"])
    return spark.read.schema(checked.schema).parquet(root).where("not sound").drop("sound")


def workbook_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the per-load reconciliation of batch and downtime sheets."""
    t = read_line_tables(spark, folder)
    return write_and_reload(
        spark,
        quality.workbook_reconciliation(t.batches, t.downtime_wide),
        run_folder(spark, folder, "workbook_reconciliation"),
    )


def enforce_table_rules(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Publish the rows that keep the key rules, withhold the others; return the broken keys.

    The newest published and withheld tables lie under ``sound_tables`` and
    ``withheld_rows`` of the job's output.  With ``strict``, a broken rule
    raises ``ValueError`` before anything is published.
    """
    checked = table_rules.checked_rows(read_line_tables(spark, folder))
    scratch = run_folder(spark, folder, "checked_tables")
    checked = {name: write_and_reload(spark, df, f"{scratch}/{name}") for name, df in checked.items()}
    broken = write_and_reload(spark, table_rules.broken_keys(checked), f"{scratch}/broken_keys")
    if strict:
        table_rules.require_no_broken_keys(broken)
    for name, df in checked.items():
        sound, withheld = table_rules.split_rows(df, name, broken)
        replace_table(spark, sound, output_root(spark, folder, f"sound_tables/{name}"))
        replace_table(spark, withheld, output_root(spark, folder, f"withheld_rows/{name}"))
    return broken


# -- published tables ----------------------------------------------------------


def dashboard_data_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's fact and dimension tables and return its flat table."""
    i = LineInputs(spark, folder)
    model = dashboard.data_model(i.facts, i.stops, i.tables.products, i.tables.factors)
    stored = {name: replace_table(spark, df, output_root(spark, folder, f"dashboard/{name}")) for name, df in model.items()}
    return replace_table(spark, dashboard.flat_table(**stored), output_root(spark, folder, "dashboard/flat"))


def refresh_prepared_batches(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """Bring the prepared batch table up to date with the loads; return the log of runs."""
    root = output_root(spark, folder, "refreshed_batches")
    return refresh.refresh_prepared_batches(spark, read_line_tables(spark, folder).batches, root, rebuild)


def report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a workbook per line with its downtime per day, cause and operator; return the rows read back.

    The newest workbooks lie in the newest complete folder under ``report_workbooks`` of the job's output.
    """
    i = LineInputs(spark, folder)
    rows = report_books.sheet_rows(i.details, i.stops, i.tables.factors)
    return report_books.read_report_workbooks(spark, report_books.write_report_workbooks(spark, rows, output_root(spark, folder, "report_workbooks")))


def code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write all current batches with clear product-code repairs applied; return the repairs.

    The newest table lies under ``repaired_batches`` of the job's output.
    """
    t = read_line_tables(spark, folder)
    repairs = write_and_reload(spark, _code_repairs.code_repairs(t.batches, t.products), run_folder(spark, folder, "code_repairs"))
    replace_table(spark, _code_repairs.repaired_batches(t.batches, repairs), output_root(spark, folder, "repaired_batches"))
    return repairs


def refresh_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store current batches and stops by month, rewriting only months with new loads; return the log of runs."""
    t = read_line_tables(spark, folder)
    return monthly.refresh_months(spark, t.batches, t.downtime_wide, output_root(spark, folder, "batches_by_month"))


# -- approximate aggregates and models -----------------------------------------


def approx_operators_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_operators_per_day(LineInputs(spark, folder).facts)


def approx_stop_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_stop_minutes_quantiles(LineInputs(spark, folder).stops)


def approx_batch_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_batch_minutes_quantiles(LineInputs(spark, folder).facts)


def downtime_minutes_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.downtime_minutes_model(LineInputs(spark, folder).facts)


def stop_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.stop_risk_model(LineInputs(spark, folder).facts)


# -- streaming -----------------------------------------------------------------


def _stream_job(spark: SparkSession, folder: str, job: str, table: str, fn) -> DataFrame:
    from lineworks.streaming.merge import source_root

    source = table_path(folder, table)
    return fn(spark, source, source_root(spark, source, output_root(spark, folder, job)))


def merge_batch_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the batch sheet's loads into the current batch table."""
    from lineworks.streaming import merge

    return _stream_job(spark, folder, "merge_batch_loads", "batches", merge.merge_batch_loads)


def merge_downtime_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the downtime sheet's loads into the current downtime table."""
    from lineworks.streaming import merge

    return _stream_job(spark, folder, "merge_downtime_loads", "downtime_wide", merge.merge_downtime_loads)


def stream_daily_production(spark: SparkSession, folder: str) -> DataFrame:
    """Stream batch loads into daily production totals, dropping late rows."""
    from lineworks.streaming import merge

    return _stream_job(spark, folder, "stream_daily_production", "batches", merge.stream_daily_production)


def stream_factor_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Stream downtime loads into per-cause totals."""
    from lineworks.streaming import merge

    return _stream_job(spark, folder, "stream_factor_downtime", "downtime_wide", merge.stream_factor_downtime)


def silent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the loads and report lines that sent nothing for more than ten days."""
    from lineworks.streaming import silence

    return _stream_job(spark, folder, "silent_lines", "batches", silence.silent_lines)


def line_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all line reports from the prepared tables; return the report manifest."""
    from lineworks.plans.report_run import run_line_reports

    i = LineInputs(spark, folder)
    return run_line_reports(spark, i.facts, i.stops, i.tables, run_folder(spark, folder, "line_reports"))
