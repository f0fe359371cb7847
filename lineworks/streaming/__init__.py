"""Streaming merges of workbook loads into current tables and running totals."""

from lineworks.streaming.merge import (
    merge_batch_loads,
    merge_downtime_loads,
    stream_daily_production,
    stream_factor_downtime,
)

__all__ = ["merge_batch_loads", "merge_downtime_loads", "stream_daily_production", "stream_factor_downtime"]
