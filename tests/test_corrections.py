"""Corrected, withdrawn and late trip records applied to the trip table."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tripscope.plans import catalog, corrections
from tripscope.schema import RAW_TRIP_SCHEMA, TRIP_COLUMNS


def versions(spark, *rows):
    """Rows of (record, version, withdrawn, distance) as trip records made up for the test."""
    schema = "record_id bigint, version bigint, withdrawn boolean, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA
    )
    start = dt.datetime(2023, 7, 1, 8)
    return spark.createDataFrame(
        [
            (record, version, gone, 1, start, start + dt.timedelta(minutes=9), 1, miles, 1, "N", 1, 2, 1,
             5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 6.5, 0.0, 0.0)
            for record, version, gone, miles in rows
        ],
        schema,
    )


def after(arrivals):
    trips = ledger = None
    for arrived in arrivals:
        changes = corrections.news(arrived, ledger)
        trips, ledger = corrections.updated_trips(changes, trips), corrections.updated_ledger(changes, ledger)
    return sorted((r.id, r.trip_distance) for r in trips.collect())


def test_the_latest_version_counts_in_any_order_of_arrival(spark):
    arrivals = [
        versions(spark, (1, 1, False, 1.0), (2, 1, False, 2.0), (3, 1, False, 3.0), (3, 1, False, 3.0)),
        versions(spark, (1, 2, False, 1.5), (2, 2, True, 2.0)),
        versions(spark, (2, 3, False, 2.5), (3, 2, False, 0.0), (1, 1, False, 1.0)),
    ]
    want = [("c4ca4238-a0b9-2382-0dcc-509a6f75849b", 1.5), ("c81e728d-9d4c-2f63-6f06-7f89cc14862c", 2.5)]
    for order in itertools.permutations(arrivals):
        assert after(order) == want


def test_only_parts_with_changes_are_written(spark, tmp_path):
    table = str(tmp_path / "trips")
    now = lambda: sorted(r.trip_distance for r in corrections.corrected_trips(spark, table).collect())
    files = lambda: {str(f) for f in tmp_path.rglob("*.parquet") if "/trips/part=" in str(f)}
    corrections.apply_arrival(versions(spark, (5, 1, False, 1.0), (6, 1, False, 2.0), (15, 1, False, 3.0), (25, 1, True, 4.0)), table, 10)
    assert now() == [1.0, 2.0, 3.0]
    earlier, first = corrections.corrected_trips(spark, table), files()
    corrections.apply_arrival(versions(spark, (15, 2, True, 3.0), (25, 2, False, 4.5), (5, 1, False, 9.0)), table, 10)
    assert now() == [1.0, 2.0, 4.5]
    assert {f.split("part=")[1].split("/")[0] for f in files() - first} == {"2"}
    assert earlier.count() == 3
    second = files()
    corrections.apply_arrival(versions(spark, (25, 1, False, 7.0)), table, 10)
    assert now() == [1.0, 2.0, 4.5] and files() == second
    corrections.apply_arrival(versions(spark, (5, 2, True, 1.0), (6, 2, True, 1.0), (25, 3, True, 1.0)), table, 10)
    assert now() == [] and corrections.corrected_trips(spark, table).columns == TRIP_COLUMNS


def test_all_records_of_a_table(spark, sf001):
    rows = catalog.read_table(spark, sf001, "trip_versions")
    newest = corrections.latest_versions(rows).where("NOT withdrawn")
    got = catalog.apply_trip_corrections(spark, sf001)
    assert got.columns == TRIP_COLUMNS and got.select("id").distinct().count() == got.count()
    assert got.count() == catalog.cleaning.clean_trips(catalog.conform_raw_trips(newest)).count()
    assert got.where(F.length("id") != 36).isEmpty()
