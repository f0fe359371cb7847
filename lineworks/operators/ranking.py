"""Top-k selection with explicit tie-breaks.

Ranking is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so no full sort or single-task collect happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_rows(df: DataFrame, measure: str, keys: Sequence[str], k: int = 1) -> DataFrame:
    """The k rows with the largest ``measure``; null measures rank last.

    Ties go to the smallest keys, nulls first.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def sort_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """All rows, largest ``measure`` first, ties by keys ascending."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order)
