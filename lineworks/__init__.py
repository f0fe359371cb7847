"""lineworks: Spark analytics for the batch logs of bottling lines.

Every analysis takes Spark DataFrames and returns a lazy DataFrame, so the same
code serves one week of one line or years of logs from many plants.  The
``jobs`` module wraps them as ``(spark, folder)`` entry points that read the
four line tables from a folder of Parquet files.
"""

__all__ = ["jobs"]
