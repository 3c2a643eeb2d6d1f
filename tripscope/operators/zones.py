"""What is usual in a zone, and how much traffic reaches it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.quality import hour_start

def unusual_zone_hours(trips: DataFrame, pickup: Column, first_day: dt.date, last_day: dt.date, limit: float = 6.0) -> DataFrame:
    """Hours in which a pickup zone had far more or fewer trips than usual there at that time of the week.

    Columns ``pu_location``, ``window_start``, ``trips``, ``expected``, the mean
    of the zone over all hours of the period with the same weekday and hour of
    day, and ``score``, their difference over the root of ``expected``, which
    lies beyond ``limit`` on either side.  Hours without trips count as 0.

    Only counts for each zone and hour are shuffled; the hours of the period are
    then laid out for each zone, at most days x 24 rows each.
    """
    begin, end = dt.datetime.combine(first_day, dt.time()), dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    wall = lambda time: F.lit(time.isoformat(" ")).cast("timestamp_ntz")
    counts = trips.where((pickup >= wall(begin)) & (pickup < wall(end)))
    counts = counts.groupBy("pu_location", hour_start(pickup).alias("window_start")).agg(F.count(F.lit(1)).alias("trips"))
    slot = lambda: (F.weekday("window_start").alias("weekday"), F.hour("window_start").alias("hour"))

    hours = F.sequence(wall(begin), wall(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    per_slot = trips.sparkSession.range(1).select(F.explode(hours).alias("window_start")).groupBy(*slot()).agg(F.collect_list("window_start").alias("hours"))
    usual = counts.groupBy("pu_location", *slot()).agg(F.sum("trips").alias("total")).join(F.broadcast(per_slot), ["weekday", "hour"])  # 168 rows
    usual = usual.select("pu_location", (F.col("total") / F.size("hours")).alias("expected"), F.explode("hours").alias("window_start"))
    found = usual.join(counts, ["pu_location", "window_start"], "left").select(
        "pu_location", "window_start", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "expected"
    )
    return found.withColumn("score", (F.col("trips") - F.col("expected")) / F.sqrt("expected")).where(F.abs("score") > limit)


def importance(flows: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """The share of all traffic that each zone receives in the long run.

    ``flows[y, z]`` counts trips from ``y`` to ``z``.  Traffic follows the trips
    with probability ``damping`` and goes anywhere otherwise, as it does from
    zones in which no trip starts.
    """
    out = flows.sum(axis=1, keepdims=True)
    shares = np.where(out > 0, flows / np.maximum(out, 1), 1 / max(len(flows), 1))
    return np.linalg.solve(np.eye(len(flows)) - damping * shares.T, np.full(len(flows), (1 - damping) / max(len(flows), 1)))


def zone_importance(trips: DataFrame) -> DataFrame:
    """``zone, trips_out, trips_in, importance`` for every zone in which a trip starts or ends.

    The trips are counted by route on the cluster.  What reaches the driver is
    one count for each pair of zones, a few ten thousand for a city.
    """
    spark = trips.sparkSession
    routes = trips.groupBy("pu_location", "do_location").count().toPandas()
    zones = np.union1d(routes["pu_location"], routes["do_location"]).astype(np.int64)
    flows = np.zeros((len(zones), len(zones)))
    flows[np.searchsorted(zones, routes["pu_location"]), np.searchsorted(zones, routes["do_location"])] = routes["count"]
    rows = zip(zones.tolist(), flows.sum(axis=1).astype(int).tolist(), flows.sum(axis=0).astype(int).tolist(), importance(flows).tolist())
    return spark.createDataFrame(list(rows), "zone bigint, trips_out bigint, trips_in bigint, importance double")
