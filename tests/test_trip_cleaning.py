"""Cleaning and derivation rules on hand-built raw trips, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tripscope.operators import cleaning, quality
from tripscope.plans.trips import transform_trips
from tripscope.schema import RAW_TRIP_SCHEMA, TRIP_COLUMNS

BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=dt.datetime(2023, 7, 4, 8, 15),
    tpep_dropoff_datetime=dt.datetime(2023, 7, 4, 8, 25),
    passenger_count=2,
    trip_distance=2.5,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=100,
    DOLocationID=200,
    payment_type=1,
    fare_amount=20.0,
    extra=0.0,
    mta_tax=0.0,
    tip_amount=10.0,
    tolls_amount=0.0,
    improvement_surcharge=0.0,
    total_amount=30.0,
    congestion_surcharge=0.0,
    Airport_fee=0.0,
)


def raw(spark, *changes):
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def one(spark, **change):
    out = transform_trips(raw(spark, change)).collect()
    return out[0] if out else None


def test_base_row(spark):
    r = one(spark)
    assert (r.month, r.day, r.hour, r.duration) == (7, 4, 8, 600.0)
    assert (r.fare_per_passenger, r.fare_per_distance, r.fare_per_duration) == (15.0, 12.0, 0.05)
    assert r.vendor__cmt == 1 and r.vendor__vf == 0 and r.rate__standard_rate == 1
    assert r.payment_type__credit_card == 1 and r.store_and_fwd_flag == 0
    assert (r.pu_location, r.do_location, r.airport_fee) == (100, 200, 0.0)
    assert len(r.id) == 36 and r.id == r.id.lower()


def test_columns_alphabetical_and_typed(spark):
    df = transform_trips(raw(spark, {}))
    assert df.columns == TRIP_COLUMNS == sorted(TRIP_COLUMNS)
    types = dict(df.dtypes)
    assert types["passenger_count"] == "bigint" and types["duration"] == "double" and types["id"] == "string"


@pytest.mark.parametrize(
    "change",
    [
        {"Airport_fee": None},
        {"trip_distance": float("nan")},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0},
        {"passenger_count": 0},
        {"passenger_count": None},
        {"tpep_dropoff_datetime": dt.datetime(2023, 7, 4, 8, 15)},
        {"tpep_dropoff_datetime": dt.datetime(2023, 7, 4, 8, 5)},
    ],
)
def test_rejected(spark, change):
    assert one(spark, **change) is None


def test_fractional_and_long_durations(spark):
    r = one(spark, tpep_dropoff_datetime=dt.datetime(2023, 7, 4, 8, 15, 0, 500000))
    assert r.duration == 0.5 and r.fare_per_duration == 60.0
    r = one(spark, tpep_dropoff_datetime=dt.datetime(2023, 7, 5, 8, 25))
    assert r.duration == 87000.0 and r.day == 4


def test_clock_change_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = one(
                spark,
                tpep_pickup_datetime=dt.datetime(2023, 11, 5, 0, 30),
                tpep_dropoff_datetime=dt.datetime(2023, 11, 5, 2, 30),
            )
            assert r.duration == 7200.0 and r.hour == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_refund_kept_with_negative_ratios(spark):
    r = one(spark, total_amount=-30.0)
    assert (r.fare_per_passenger, r.fare_per_distance, r.fare_per_duration) == (-15.0, -12.0, -0.05)


def test_unlisted_codes_give_zero_indicators(spark):
    r = one(spark, VendorID=6, RatecodeID=99, payment_type=0)
    assert sum(r[c] for c in TRIP_COLUMNS if "__" in c) == 0


def test_flag_is_case_sensitive(spark):
    assert one(spark, store_and_fwd_flag="Y").store_and_fwd_flag == 1
    assert one(spark, store_and_fwd_flag="y").store_and_fwd_flag == 0
    assert one(spark, store_and_fwd_flag=" Y").store_and_fwd_flag == 0


def test_repeated_rows_get_distinct_ids(spark):
    rows = transform_trips(raw(spark, {}, {})).collect()
    assert len(rows) == 2 and rows[0].id != rows[1].id


def test_infinity_is_kept_by_the_null_drop(spark):
    df = raw(spark, {"tip_amount": float("inf")}, {"tip_amount": float("nan")}, {"tip_amount": None})
    kept = cleaning.drop_incomplete_rows(df).collect()
    assert len(kept) == 1 and math.isinf(kept[0].tip_amount)


def test_nan_distance_passes_validity_filter(spark):
    df = raw(spark, {"trip_distance": float("nan")})
    assert cleaning.filter_valid_trips(df).count() == 1


def test_quarantine_and_kept_rows_partition_the_input(spark):
    df = raw(
        spark,
        {},
        {"Airport_fee": None},
        {"trip_distance": 0.0},
        {"passenger_count": 0},
        {"tpep_dropoff_datetime": dt.datetime(2023, 7, 4, 8, 15)},
        {"tpep_dropoff_datetime": dt.datetime(2023, 7, 4, 8, 5)},
    )
    reasons = sorted(r.reason for r in cleaning.quarantine_trips(df).collect())
    assert reasons == sorted(cleaning.REJECT_REASONS)
    assert transform_trips(df).count() == 1


def test_ratio_guard(spark):
    from pyspark.sql import functions as F

    from tripscope.functions.arith import safe_divide

    df = spark.createDataFrame(
        [(6.0, 3.0), (6.0, 0.0), (6.0, -3.0), (6.0, float("nan")), (None, 0.0), (6.0, None)], "a double, b double"
    )
    got = [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()]
    assert got == [2.0, 0.0, 0.0, 0.0, None, None]


def test_plan_has_no_python_and_pushes_filters(spark, sf001):
    import contextlib
    import io

    df = transform_trips(spark.read.parquet(f"{sf001}/yellow_trips.parquet"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "Python" not in plan and "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(VendorID)" in plan


def test_repeated_rows_are_counted_without_holding_the_single_ones(spark, capsys):
    nan = float("nan")
    rows = [(1, None, nan), (1, None, nan), (1, "a", 0.0), (1, "a", -0.0), (1, "a", 0.0), (2, "a", 0.0), (None, None, None)]
    found = quality.duplicate_rows(spark.createDataFrame(rows, "digest int, name string, amount double"))
    assert sorted((r.digest, r.name or "", str(r.amount), r.copies) for r in found.collect()) == [(1, "", "nan", 2), (1, "a", "0.0", 3)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
