"""Each exact report against its DuckDB reference SQL, on clean and odd tables.

A query's reference SQL is the ``<QUERY>_SQL`` constant beside its plan code.
"""

import pytest

from lineworks import jobs
from lineworks.operators import current, facts
from lineworks.plans import (
    bottles,
    code_repairs,
    dashboard,
    drivers,
    effectiveness,
    factors,
    forecast,
    line,
    monthly,
    operators,
    products,
    quality,
    recurrence,
    refresh,
    report_books,
    season,
    table_rules,
)
from lineworks.streaming import silence
from tests.compare import compare, duckdb_rows

FOLDERS = ["sf0.01", "odd"]
SQL_MODULES = [
    bottles, code_repairs, current, dashboard, drivers, effectiveness, facts, factors, forecast, line, monthly, operators,
    products, quality, recurrence, refresh, report_books, season, silence, table_rules,
]
REFERENCE_SQL = {
    name.removesuffix("_SQL").lower(): getattr(module, name)
    for module in SQL_MODULES
    for name in vars(module)
    if name.endswith("_SQL") and isinstance(getattr(module, name), str)
}


def test_every_reference_sql_names_a_job():
    assert len(REFERENCE_SQL) >= 70
    assert all(callable(getattr(jobs, name, None)) for name in REFERENCE_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(path, REFERENCE_SQL[name])
    assert compare(rows, df.columns, ref_rows, ref_cols) is None
