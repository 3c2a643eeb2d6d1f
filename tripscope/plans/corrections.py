"""Keeping the trip table up to date with corrected and withdrawn records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripscope.plans.trips import transform_trips
from tripscope.schema import TRIP_COLUMNS, TRIP_TYPES
from tripscope.sources.published import read_published, replace_published
from tripscope.sources.sinks import saved, sink_parquet

RECORD = "record_id"
RECORDS_PER_PART = 10_000_000


def latest_versions(versions: DataFrame) -> DataFrame:
    """The row with the highest ``version`` of each record; copies count once."""
    others = [c for c in versions.columns if c != RECORD]
    newest = versions.groupBy(RECORD).agg(F.max_by(F.struct(*others), "version").alias("newest"))
    return newest.select(RECORD, "newest.*")


def news(arrived: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The latest arrived version of each record, if it is newer than the one in ``ledger``."""
    newest = latest_versions(arrived)
    if ledger is None:
        return newest
    known = ledger.select(RECORD, F.col("version").alias("known_version"))
    return newest.join(known, RECORD, "left").where("known_version IS NULL OR version > known_version").drop("known_version")


def updated_ledger(changes: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``record_id, version``: the version that counts for every record seen so far, withdrawn ones included."""
    changed = changes.select(RECORD, "version")
    return changed if ledger is None else ledger.join(changed.select(RECORD), RECORD, "left_anti").unionByName(changed)


def updated_trips(changes: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """The trips with their ``record_id`` after ``changes`` (see ``news``).

    A changed record gets the row of its new version, or none if that is
    withdrawn or fails cleaning.  Rows of other records pass unchanged.  The id
    derives from the record, so a correction keeps it.
    """
    rows = transform_trips(changes.where(~F.coalesce(F.col("withdrawn"), F.lit(False))), [RECORD], keep=[RECORD])
    return rows if trips is None else trips.join(changes.select(RECORD), RECORD, "left_anti").unionByName(rows)


def _parts(spark: SparkSession, table: str) -> dict[int, Row]:
    """For each part of the table, the arrival that wrote it last and whether it has trips."""
    try:
        return {row["part"]: row for row in read_published(spark, f"{table}/parts").collect()}
    except FileNotFoundError:
        return {}


def _read(spark: SparkSession, table: str, name: str, parts: Iterable[Row]) -> DataFrame | None:
    folders = [f"{table}/arrival-{p['arrival']}/{name}/part={p['part']}" for p in parts if name != "trips" or p["has_trips"]]
    return spark.read.parquet(*folders) if folders else None


def apply_arrival(arrived: DataFrame, table: str, width: int = RECORDS_PER_PART) -> None:
    """Bring the trip table at ``table`` up to date with the versions that arrived.

    The table is kept in parts of ``width`` neighbouring record numbers, always
    the same for one table.  Corrections mostly concern recent records, and only
    parts in which a record changes are written anew, each to a new place.  A
    small list of the current parts is replaced last, so readers find the table
    before or after the arrival, also if the job stops halfway; it can then run
    again.  The list is what reaches the driver.
    """
    spark = arrived.sparkSession
    part = F.expr(f"{RECORD} DIV {width}")
    numbers = lambda rows: [row[0] for row in rows.select(part).distinct().collect()]
    held = _parts(spark, table)
    of = lambda wanted: [held[p] for p in wanted if p in held]

    changes = saved(news(arrived, _read(spark, table, "versions", of(numbers(arrived)))), "trip-changes")
    changed = numbers(changes)
    if not changed:
        return
    arrival = max((row["arrival"] for row in held.values()), default=-1) + 1
    results = {
        "trips": updated_trips(changes, _read(spark, table, "trips", of(changed))),
        "versions": updated_ledger(changes, _read(spark, table, "versions", of(changed))),
    }
    for name, rows in results.items():  # by range, so that a task writes to few parts
        sink_parquet(rows.repartitionByRange(RECORD).withColumn("part", part), f"{table}/arrival-{arrival}/{name}", ["part"])
    written = spark.read.schema(f"part bigint, {RECORD} bigint").parquet(f"{table}/arrival-{arrival}/trips")
    with_trips = {row["part"] for row in written.select("part").distinct().collect()}
    listed = [tuple(row) for p, row in held.items() if p not in changed] + [(p, arrival, p in with_trips) for p in changed]
    replace_published(spark.createDataFrame(listed, "part bigint, arrival bigint, has_trips boolean"), f"{table}/parts")


def corrected_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trip table that ``apply_arrival`` keeps up to date."""
    trips = _read(spark, table, "trips", _parts(spark, table).values())
    if trips is None:
        trips = spark.createDataFrame([], ", ".join(f"{c} {TRIP_TYPES[c].simpleString()}" for c in TRIP_COLUMNS))
    return trips.select(*TRIP_COLUMNS)
