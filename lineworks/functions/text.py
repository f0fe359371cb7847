"""Formatted text columns: percentages and code labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_floor_div(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for non-negative decimals, exactly.

    A decimal quotient is rounded to its result scale, which can lift a value a
    hair below an integer onto it; one exact multiply-back corrects that.
    """
    q = F.floor(numerator / denominator)
    return F.when(q * denominator > numerator, q - 1).otherwise(q)


def percent_hundredths(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole in hundredths, rounded half away from zero, exactly.

    Null when part or whole is null or whole is 0.
    """
    p, w = _col(part), _col(whole)
    abs_part = F.abs(p).cast("decimal(30,6)")
    abs_whole = F.abs(w).cast("decimal(30,0)")
    # round-half-up of x/y in hundredths is floor((20000*x + y) / (2*y)) for x, y >= 0
    magnitude = _exact_floor_div(abs_part * F.lit(20000) + abs_whole, abs_whole * 2)
    return F.when(w != 0, (F.signum(p) * F.signum(w) * magnitude).cast("bigint"))


def format_hundredths(h: Column) -> Column:
    """Render hundredths as text with two decimals: 1250 -> '12.50', -5 -> '-0.05'."""
    mag = F.abs(h)
    body = F.concat(
        F.floor(mag / 100).cast("string"),
        F.lit("."),
        F.lpad((mag % 100).cast("string"), 2, "0"),
    )
    return F.when(h < 0, F.concat(F.lit("-"), body)).otherwise(body)


def percent_text(part: Column | str, whole: Column | str, style: str = "spaced") -> Column:
    """Percentage text in one of the two report styles.

    ``spaced``: '12.50 %', or just ' %' when part is null or whole is 0 or null.
    ``compact``: '12.50%', '0.00%' when part is null (no downtime), '0%' when
    whole is 0 and '%' when whole is null.
    """
    p, w = _col(part), _col(whole)
    if style == "spaced":
        return F.concat_ws("", format_hundredths(percent_hundredths(p, w)), F.lit(" %"))
    if style == "compact":
        value = format_hundredths(percent_hundredths(F.coalesce(p, F.lit(0.0)), w))
        return (
            F.when(w.isNull(), F.lit("%"))
            .when(w == 0, F.lit("0%"))
            .otherwise(F.concat(value, F.lit("%")))
        )
    raise ValueError(f"unknown percent style: {style!r}")


def relabel_codes(code: Column | str, labels: Mapping[int | str, str]) -> Column:
    """Replace codes by labels from a mapping; unmapped codes become their own text."""
    c = _col(code)
    if not labels:
        return c.cast("string")
    pairs = []
    for key, label in labels.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c.cast("string"))
