"""Relational building blocks shared by every report."""

from lineworks.operators.current import current_batches, latest_downtime_rows, stops_of, unpivot_stops
from lineworks.operators.facts import (
    batch_facts,
    flavor_pairs,
    prepare_batches,
    stops_per_batch,
)
from lineworks.operators.ranking import top_rows

__all__ = [
    "batch_facts",
    "current_batches",
    "flavor_pairs",
    "latest_downtime_rows",
    "prepare_batches",
    "stops_of",
    "stops_per_batch",
    "top_rows",
    "unpivot_stops",
]
