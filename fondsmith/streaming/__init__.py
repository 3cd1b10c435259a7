"""Structured Streaming jobs that process files as they arrive.

Each job checkpoints to its output directory and resumes when restarted with the same directory.
Late rows are never dropped.
"""

from fondsmith.streaming.arrivals import catalog_arrivals_stream
from fondsmith.streaming.deadlines import (
    arrival_start_delay_stream,
    stalled_runs_stream,
)
from fondsmith.streaming.registers import (
    accession_numbering_stream,
    agent_catalog_stream,
)
from fondsmith.streaming.statuses import (
    daily_outcomes_stream,
    package_status_stream,
    status_dedup_stream,
)

__all__ = [
    "accession_numbering_stream",
    "agent_catalog_stream",
    "arrival_start_delay_stream",
    "catalog_arrivals_stream",
    "daily_outcomes_stream",
    "package_status_stream",
    "stalled_runs_stream",
    "status_dedup_stream",
]
