"""One workbook per line for people to open: downtime per day, cause and operator."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE
from lineworks.sources.workbook_writer import WorkbookFolder, workbook_bytes
from lineworks.sources.workbooks import read_named_sheet, workbook_files
from lineworks.streaming.snapshots import VERSION_PREFIX, committed_paths

SHEETS = {"Days": "Date", "Causes": "Cause", "Operators": "Operator"}
_FIGURES = {"Batches": "batch_count", "Stops": "stop_count", "Downtime minutes": "downtime_minutes"}


def sheet_rows(details: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """The rows of all sheets: line, ``sheet_name``, ``day`` or ``label``, and the figures."""
    batches = details.select("batch_id", line_of().alias("line"), "production_date", F.nullif("operator", F.lit("")).alias("operator"), "stop_count", F.coalesce("downtime_minutes", F.lit(0.0)).alias("downtime_minutes"))
    figures = [F.count(F.lit(1)).alias("batch_count"), F.sum("stop_count").alias("stop_count"), F.sum("downtime_minutes").alias("downtime_minutes")]
    days = batches.groupBy("line", F.col("production_date").alias("day")).agg(*figures).withColumn("sheet_name", F.lit("Days"))
    operators = batches.groupBy("line", F.col("operator").alias("label")).agg(*figures).withColumn("sheet_name", F.lit("Operators"))
    causes = stops.join(factors.select("factor_id", F.nullif("description", F.lit("")).alias("label")), "factor_id", "left")
    causes = causes.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("stop_count"), F.sum("downtime_minutes").alias("downtime_minutes"))
    causes = causes.join(batches.select("batch_id", "line"), "batch_id").groupBy("line", "label").agg(*figures).withColumn("sheet_name", F.lit("Causes"))
    return days.unionByName(operators, allowMissingColumns=True).unionByName(causes, allowMissingColumns=True)


def _file_name(line: str) -> str:
    """A path below the folder; names that a path cannot hold are encoded after a tilde."""
    return f"{line if re.fullmatch(r'[\w-]+(/[\w-]+)?', line) else '~' + quote(line, safe='')}.xlsx"


def _workbook(rows: pa.Table) -> pa.Table:
    held = rows.to_pylist()
    sheets = []
    for sheet, header in SHEETS.items():
        mine = [(r["day"] if sheet == "Days" else r["label"], *(r[c] for c in _FIGURES.values())) for r in held if r["sheet_name"] == sheet]
        mine.sort(key=lambda r: (r[0] is not None, r[0]) if r[0] is not None else (False,))
        sheets.append((sheet, [header, *_FIGURES], mine))
    return pa.table({"name": [_file_name(held[0]["line"])], "content": pa.array([workbook_bytes(sheets)], pa.binary())})


def write_report_workbooks(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Write a workbook per line into a new folder under ``root`` and return it; the newest complete folder counts.

    A workbook has a row per day, cause and operator of its line, which fit in one task.
    """
    spark.dataSource.register(WorkbookFolder)
    version = max(committed_paths(spark, root), default=-1) + 1
    folder = f"{root}/{VERSION_PREFIX}{version:012d}-{uuid.uuid4().hex[:12]}"
    books = rows.groupBy("line").applyInArrow(_workbook, "name string, content binary")
    books.write.format("workbook_folder").mode("append").save(folder)
    return folder


def read_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all sheets, read back from the workbooks."""
    files = workbook_files(spark, folder)
    sheets = [read_named_sheet(files, sheet) for sheet in SHEETS]
    rows = sheets[0].union(sheets[1]).union(sheets[2])
    name = F.regexp_replace("source_file", r"\.xlsx$", "")
    line = F.when(name.startswith("~"), F.url_decode(F.substr(name, F.lit(2)))).otherwise(name)
    kinds = {"batch_count": "long", "stop_count": "long", "downtime_minutes": "double"}
    figures = [F.get("cells", F.lit(k)).cast(kind).alias(column) for k, (column, kind) in enumerate(kinds.items(), 1)]
    return rows.select(line.alias("line"), "sheet_name", F.get("cells", F.lit(0)).alias("label"), *figures)


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the workbooks hold; tests compare the Spark results with it.

REPORT_WORKBOOKS_SQL = f"""{BASE},
        b AS (SELECT batch_id, regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, CAST(production_date AS VARCHAR) AS day, nullif(operator, '') AS operator FROM cur),
        s AS (SELECT b.*, st.factor_id, nullif(f.description, '') AS cause, st.downtime_minutes AS m FROM b LEFT JOIN stops st USING (batch_id) LEFT JOIN factors f ON f.factor_id = st.factor_id),
        r AS (SELECT line, 'Days' AS sheet_name, day AS label, batch_id, factor_id, m FROM s UNION ALL SELECT line, 'Operators', operator, batch_id, factor_id, m FROM s
              UNION ALL SELECT line, 'Causes', cause, batch_id, factor_id, m FROM s WHERE factor_id IS NOT NULL)
        SELECT line, sheet_name, label, count(DISTINCT batch_id) AS batch_count, count(factor_id) AS stop_count, coalesce(sum(m), 0.0) AS downtime_minutes FROM r GROUP BY 1, 2, 3"""
