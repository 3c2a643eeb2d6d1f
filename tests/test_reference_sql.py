"""Entry points with reference SQL agree with DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck
from tests.helpers import same_rows
from tripscope.plans import catalog
from tripscope.plans.sql import available, reference_sql

# Entry points whose result the SQL of another name states.
SQL_OF = {
    "stream_hourly_trip_counts": "hourly_trip_counts",
    "stream_word_count": "word_count",
    "stream_merge_counts": "merge_counts",
}

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    got = getattr(catalog, name)(spark, sf001).collect()
    want = duck(sf001).execute(reference_sql(name)).fetchall()
    assert same_rows(got, want), name


@pytest.mark.parametrize(
    "name",
    [n for n in NAMES if n not in ("check_raw_schema",)],
)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows")
    got = getattr(catalog, name)(spark, folder).collect()
    want = duck(folder).execute(reference_sql(name)).fetchall()
    assert same_rows(got, want), name
