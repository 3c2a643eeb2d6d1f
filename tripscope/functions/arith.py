"""Guarded ratios of the amount charged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` when ``b`` is greater than 0, else 0.0.

    A zero, negative or NaN divisor gives 0.0 (in Spark NaN compares greater
    than every number, so it is tested explicitly).  A null operand gives
    null.  The division sits inside the guarded branch, so ANSI mode never
    sees a zero divisor.
    """
    bd = b.cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((bd > 0) & ~F.isnan(bd), a.cast("double") / bd)
        .otherwise(F.lit(0.0))
    )


def fare_ratios(
    total: Column, passengers: Column, distance: Column, duration: Column
) -> dict[str, Column]:
    """Amount charged per passenger, per mile and per second, unrounded."""
    return {
        "fare_per_passenger": safe_divide(total, passengers),
        "fare_per_distance": safe_divide(total, distance),
        "fare_per_duration": safe_divide(total, duration),
    }
