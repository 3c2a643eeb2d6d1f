"""Raw trips to the cleaned 35-column trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.cleaning import clean_trips, quarantine_trips
from tripscope.operators.features import derive_trip_columns
from tripscope.schema import RAW_TRIP_COLUMNS, TRIP_COLUMNS
from tripscope.sources.files import conform_raw_trips
from tripscope.sources.published import read_parts, replace_part
from tripscope.sources.sinks import sink_parquet

FIRST_BATCH = "first"


def transform_trips(raw: DataFrame, key_cols: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw trips and derive the trip table; lazy, a single narrow stage.

    ``raw`` may carry either spelling of the airport fee column and any of the
    drifted types; it is conformed to the standard schema first.  ``key_cols``
    name the columns that ids derive from; without them ids are random.
    Those of them in ``keep`` stay in the table.
    """
    extra = [c for c in key_cols or () if c not in RAW_TRIP_COLUMNS]
    return derive_trip_columns(clean_trips(conform_raw_trips(raw, extra)), key_cols, keep)


def write_batch(rows: DataFrame, table: str, batch: str, replace_table: bool = False) -> None:
    """Write ``rows`` as batch ``batch`` of the trip table at ``table``.

    Every writer uses this, so all see each other's rows.  Only the same batch
    is replaced, or with ``replace_table`` the whole table; a stop before the
    end leaves what was there.
    """
    replace_part(rows, table, batch, alone=replace_table)


def read_trip_table(spark: SparkSession, table: str) -> DataFrame:
    """All batches of the trip table."""
    return read_parts(spark, table).select(*TRIP_COLUMNS)


def write_trip_table(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    key_cols: Sequence[str] | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write the trip table at ``path`` (replacing it) and return it read back.

    Reading back pins the random ids: every later step sees the stored ones.
    Rejected rows, when asked for, are written beside it and never reach it.
    """
    write_batch(transform_trips(raw, key_cols), path, FIRST_BATCH, replace_table=True)
    if quarantine_path:
        sink_parquet(quarantine_trips(conform_raw_trips(raw)), quarantine_path)
    return read_trip_table(spark, path)
