"""How many rides could be shared on each route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("pu_location", "do_location")


def _runs(rows: DataFrame, by: tuple[str, ...], gap_seconds: int) -> DataFrame:
    """Joins rows (``first``, ``last``, ``trips``) of a group that follow each other within ``gap_seconds``."""
    order = Window.partitionBy(*by).orderBy("first")
    apart = F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    numbered = rows.withColumn("run", F.sum(F.when(apart, 1).otherwise(0)).over(order))
    return numbered.groupBy(*by, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))


def shared_rides(trips: DataFrame, pickup: Column, gap_seconds: int = 600) -> DataFrame:
    """``pu_location, do_location, trips, shared_rides`` for each route on which rides can be shared.

    Two trips of a route can share a ride if their pickups are at most
    ``gap_seconds`` apart, each trip with one other.  Sorted by pickup, trips
    form runs without a longer gap, and a run of n trips holds n / 2 pairs,
    rounded down.

    Trips are counted by pickup time before the shuffle.  Runs are found within
    each day and then across days, where a route has at most a few for each
    hour, so a route with a third of all trips is spread over many tasks.
    """
    times = trips.groupBy(*ROUTE, pickup.alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    times = times.withColumn("last", F.col("first")).withColumn("day", F.to_date("first"))
    runs = _runs(_runs(times, (*ROUTE, "day"), gap_seconds).drop("run", "day"), ROUTE, gap_seconds)
    pairs = F.sum(F.floor(F.col("trips") / 2)).cast("long").alias("shared_rides")
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), pairs).where(F.col("shared_rides") > 0)
