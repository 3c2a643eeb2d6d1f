"""Structured Streaming versions of the incremental trip and word jobs.

Every stream reads files as they land in a folder (optionally filtered by
name), keeps its progress -- and, for aggregations, its state -- in a
checkpoint folder, and so resumes after a stop without losing or repeating
input.  Totals that replace their whole table after each batch are read with
``read_published``.  ``run_available`` processes whatever has arrived and returns.
"""

from tripscope.streaming.jobs import (
    read_published,
    read_stream,
    run_available,
    stream_distinct_trips,
    stream_hourly_trip_counts,
    stream_merge_counts,
    stream_score_trips,
    stream_transform_trips,
    stream_word_count,
)

__all__ = [
    "read_published",
    "read_stream",
    "run_available",
    "stream_distinct_trips",
    "stream_hourly_trip_counts",
    "stream_merge_counts",
    "stream_score_trips",
    "stream_transform_trips",
    "stream_word_count",
]
