"""Deriving the 35-column trip table from cleaned raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.arith import fare_ratios
from tripscope.functions.codes import encode_flag, one_hot
from tripscope.functions.ids import keyed_id, random_id
from tripscope.functions.time import calendar_parts, duration_seconds
from tripscope.schema import (
    AMOUNT_COLUMNS,
    DROPOFF,
    PAYMENT_CODES,
    PICKUP,
    RATE_CODES,
    TRIP_COLUMNS,
    TRIP_TYPES,
    VENDOR_CODES,
)


def assign_row_id(df: DataFrame, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Prepend ``id``: a random UUID per row, or the MD5 of ``key_cols`` in UUID layout.

    Random ids differ between exact repeats and carry no relation to input
    order; persist the table once written, as a recomputation from scratch
    draws new ids.
    """
    ident = keyed_id(key_cols) if key_cols else random_id()
    return df.select(ident.alias("id"), *[F.col(f"`{c}`") for c in df.columns])


def encode_trip_codes(df: DataFrame) -> DataFrame:
    """Add the 13 vendor, rate-code and payment-type indicators."""
    cols = {}
    cols.update(one_hot(F.col("VendorID"), VENDOR_CODES))
    cols.update(one_hot(F.col("RatecodeID"), RATE_CODES))
    cols.update(one_hot(F.col("payment_type"), PAYMENT_CODES))
    return df.withColumns(cols)


def trip_expressions() -> dict:
    """The 34 non-id trip columns as expressions over a raw record."""
    duration = duration_seconds(F.col(PICKUP), F.col(DROPOFF))
    exprs = {}
    exprs.update(one_hot(F.col("VendorID"), VENDOR_CODES))
    exprs.update(one_hot(F.col("RatecodeID"), RATE_CODES))
    exprs.update(one_hot(F.col("payment_type"), PAYMENT_CODES))
    exprs["passenger_count"] = F.col("passenger_count").cast("long")
    exprs["trip_distance"] = F.col("trip_distance").cast("double")
    exprs["store_and_fwd_flag"] = encode_flag(F.col("store_and_fwd_flag"))
    exprs["pu_location"] = F.col("PULocationID").cast("long")
    exprs["do_location"] = F.col("DOLocationID").cast("long")
    for c in AMOUNT_COLUMNS:
        exprs[c] = F.col(c).cast("double")
    exprs["airport_fee"] = F.col("Airport_fee").cast("double")
    exprs.update(calendar_parts(F.col(PICKUP)))
    exprs["duration"] = duration
    exprs.update(fare_ratios(F.col("total_amount"), F.col("passenger_count"), F.col("trip_distance"), duration))
    return exprs


def derive_trip_columns(clean: DataFrame, key_cols: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One ``select`` from cleaned raw records to the 35 trip columns, alphabetical, after those of ``keep``."""
    exprs = trip_expressions()
    exprs["id"] = keyed_id(key_cols) if key_cols else random_id()
    return clean.select(*keep, *[exprs[c].cast(TRIP_TYPES[c]).alias(c) for c in TRIP_COLUMNS])
