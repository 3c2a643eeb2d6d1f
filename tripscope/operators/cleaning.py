"""Cleaning rules for raw trip records.

A trip is kept when it has no null or NaN in any column, a positive
distance and passenger count, and a dropoff strictly after pickup.  Every
rule is a plain predicate, so it is pushed into the Parquet scan where the
format allows and the whole cleaning runs in one narrow stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schema import DROPOFF, PICKUP, RAW_TRIP_COLUMNS


def complete_predicate(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when none of ``cols`` is null and no floating column is NaN."""
    cols = list(cols or df.columns)
    conds = []
    for c in cols:
        conds.append(F.col(c).isNotNull())
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            conds.append(~F.isnan(F.col(c)))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column; infinities are kept.

    Same rows as ``df.na.drop()``, written as one predicate per column: a
    single many-column null test multiplies the optimizer's constraint set
    with every alias of a later projection.
    """
    return df.where(complete_predicate(df))


def valid_predicate() -> Column:
    """Positive distance and passengers, and a dropoff different from pickup.

    A null in any test fails it; NaN compares greater than every number, so a
    NaN distance passes (as it does in Spark SQL).
    """
    return (F.col("trip_distance") > 0) & (F.col("passenger_count") > 0) & (F.col(DROPOFF) != F.col(PICKUP))


def filter_valid_trips(df: DataFrame) -> DataFrame:
    """Keep trips with positive distance and passengers and dropoff != pickup."""
    return df.where(valid_predicate())


def positive_duration_predicate() -> Column:
    """Dropoff strictly after pickup, compared as wall-clock times."""
    return F.col(DROPOFF) > F.col(PICKUP)


def drop_negative_durations(df: DataFrame) -> DataFrame:
    """Remove trips that end before or when they start; null times drop the row."""
    return df.where(positive_duration_predicate())


def clean_trips(raw: DataFrame) -> DataFrame:
    """All three cleaning steps: complete, valid, positive duration."""
    return drop_negative_durations(filter_valid_trips(drop_incomplete_rows(raw)))


# Rejection reasons, in the order the rules are applied.
REJECT_REASONS = ["incomplete", "no_distance", "no_passengers", "zero_duration", "negative_duration"]


def reject_reason(df: DataFrame) -> Column:
    """The first cleaning rule a raw row fails, or null when it is kept."""
    cols = [c for c in RAW_TRIP_COLUMNS if c in df.columns]
    return (
        F.when(~complete_predicate(df, cols), F.lit("incomplete"))
        .when(~(F.col("trip_distance") > 0), F.lit("no_distance"))
        .when(~(F.col("passenger_count") > 0), F.lit("no_passengers"))
        .when(F.col(DROPOFF) == F.col(PICKUP), F.lit("zero_duration"))
        .when(F.col(DROPOFF) < F.col(PICKUP), F.lit("negative_duration"))
    )


def quarantine_trips(raw: DataFrame) -> DataFrame:
    """Raw rows rejected by cleaning, unchanged, with the first rule they fail."""
    return raw.withColumn("reason", reject_reason(raw)).where(F.col("reason").isNotNull())
