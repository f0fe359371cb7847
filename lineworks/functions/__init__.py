"""Column expressions: clock parsing, durations, shifts and formatted text."""

from lineworks.functions.clock import (
    batch_minutes,
    clock_seconds,
    elapsed_minutes,
    half_day_of,
    shift_of,
    utc_date,
)
from lineworks.functions.text import percent_text, relabel_codes

__all__ = [
    "batch_minutes",
    "clock_seconds",
    "elapsed_minutes",
    "half_day_of",
    "percent_text",
    "relabel_codes",
    "shift_of",
    "utc_date",
]
