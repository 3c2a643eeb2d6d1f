"""Shared rides, unusual hours, zone importance and the audit sample, against worked values and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators import rides, zones
from tripscope.plans import catalog
from tripscope.schema import PICKUP

TRIPS = "pu_location bigint, do_location bigint, pickup timestamp_ntz"


def at(*minutes: float) -> list[dt.datetime]:
    return [dt.datetime(2023, 7, 31, 23, 30) + dt.timedelta(minutes=m) for m in minutes]


@pytest.mark.parametrize(
    "minutes, shared",
    [((0, 8, 16), 1), ((0, 8, 16, 24), 2), ((0, 10), 1), ((0, 10.1), 0), ((25, 32, 39, 60, 61), 2), ((5, 5, 5), 1), ((0, 8, 16, 24, 32, 40), 3)],
)
def test_shared_rides_of_one_route(spark, minutes, shared):
    trips = spark.createDataFrame([(1, 2, t) for t in at(*minutes)], TRIPS)
    found = [tuple(r) for r in rides.shared_rides(trips, F.col("pickup")).collect()]
    assert found == ([(1, 2, len(minutes), shared)] if shared else [])


def test_shared_rides_pair_trips_greedily(spark, sf001):
    trips = catalog.located_trips(spark, sf001).where("passenger_count <= 2").distinct().select("pu_location", "do_location", PICKUP).collect()
    routes: dict[tuple, list] = {}
    for pu, do, pickup in sorted(trips):
        routes.setdefault((pu, do), []).append(pickup)
    expected = set()
    for route, times in routes.items():
        pairs, i = 0, 0
        while i + 1 < len(times):
            close = times[i + 1] - times[i] <= dt.timedelta(minutes=10)
            pairs, i = pairs + close, i + 1 + close
        if pairs:
            expected.add((*route, len(times), pairs))
    assert {tuple(r) for r in catalog.shared_rides(spark, sf001).collect()} == expected


def test_unusual_hours_count_hours_without_trips(spark):
    monday = dt.datetime(2023, 7, 3, 8)
    rows = [(7, 1, monday + dt.timedelta(weeks=w, minutes=i)) for w in range(4) for i in range(0 if w == 2 else 60)]
    rows += [(7, 1, dt.datetime(2023, 6, 26, 8))] * 500 + [(8, 1, monday)]  # before the period; another zone
    found = zones.unusual_zone_hours(spark.createDataFrame(rows, TRIPS), F.col("pickup"), dt.date(2023, 7, 1), dt.date(2023, 7, 30))
    assert [tuple(r) for r in found.collect()] == [(7, monday + dt.timedelta(weeks=2), 0, 45.0, pytest.approx(-(45**0.5)))]


def test_unusual_hours_match_a_plain_version(spark, sf001):
    trips = [(r[0], r[1].replace(minute=0, second=0, microsecond=0)) for r in catalog.located_trips(spark, sf001).select("pu_location", PICKUP).collect()]
    hours = [dt.datetime(2023, 7, 1) + dt.timedelta(hours=h) for h in range(4416)]
    counts = Counter(t for t in trips if hours[0] <= t[1] <= hours[-1])
    slots = Counter((t.weekday(), t.hour) for t in hours)
    totals = Counter()
    for (zone, hour), n in counts.items():
        totals[zone, hour.weekday(), hour.hour] += n
    expected = {}
    for zone in {z for z, _ in counts}:
        for hour in hours:
            usual = totals[zone, hour.weekday(), hour.hour] / slots[hour.weekday(), hour.hour]
            if usual and abs(counts[zone, hour] - usual) / usual**0.5 > 6:
                expected[zone, hour] = (counts[zone, hour], pytest.approx(usual))
    assert {(r.pu_location, r.window_start): (r.trips, r.expected) for r in catalog.unusual_zone_hours(spark, sf001).collect()} == expected


def test_zone_importance_solves_its_equation(spark, sf001):
    assert np.allclose(zones.importance(np.array([[0, 1.0], [1, 0]])), [0.5, 0.5])
    rows = {r.zone: r for r in catalog.zone_importance(spark, sf001).collect()}
    flows = catalog.located_trips(spark, sf001).groupBy("pu_location", "do_location").count().collect()
    value = dict.fromkeys(rows, 1 / len(rows))
    for _ in range(150):  # the same by repeated steps
        idle = sum(v for z, v in value.items() if not rows[z].trips_out) / len(rows)
        new = dict.fromkeys(rows, 0.15 / len(rows) + 0.85 * idle)
        for pu, do, n in flows:
            new[do] += 0.85 * value[pu] * n / rows[pu].trips_out
        value = new
    assert all(np.isclose(r.importance, value[z], rtol=1e-8) for z, r in rows.items())
    assert np.isclose(sum(value.values()), 1) and sum(r.trips_in for r in rows.values()) == sum(n for *_, n in flows)


def test_no_trips(spark):
    none = spark.createDataFrame([], TRIPS)
    period = dt.date(2023, 7, 1), dt.date(2023, 7, 2)
    for found in (rides.shared_rides(none, F.col("pickup")), zones.zone_importance(none), zones.unusual_zone_hours(none, F.col("pickup"), *period)):
        assert found.count() == 0


def test_audit_sample_stands_for_all_amounts(spark, sf001):
    drawn = catalog.audit_sample(spark, sf001).toPandas()
    total = catalog.cleaned_raw_trips(spark, sf001).where("total_amount > 0").agg(F.sum("total_amount")).first()[0]
    assert len(drawn) == drawn["id"].nunique() == 1000 and abs(drawn["estimated_amount"].sum() / total - 1) < 0.13
