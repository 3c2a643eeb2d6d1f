"""Streams resume from their checkpoints without losing or repeating input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope import streaming
from tripscope.plans import catalog
from tripscope.plans.trips import read_trip_table
from tripscope.schema import RAW_TRIP_SCHEMA
from tripscope.sources import published


def trips(spark, hour: int, n: int):
    rows = [
        (1, dt.datetime(2023, 7, 1, hour, i), dt.datetime(2023, 7, 1, hour, i, 30), 1, 1.0, 1, "N", 1, 2, 1,
         5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 6.5, 0.0, 0.0)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def land(df, folder, name):
    """Drop one Parquet file into the folder a stream watches."""
    import os

    os.makedirs(folder, exist_ok=True)
    df.toPandas().to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_trip_stream_appends_once_across_restarts(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "trips"), str(tmp_path / "ck")
    land(trips(spark, 8, 4), src, "a")
    streaming.run_available(streaming.stream_transform_trips(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
    land(trips(spark, 9, 3), src, "b")
    streaming.run_available(streaming.stream_transform_trips(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
    streaming.run_available(streaming.stream_transform_trips(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
    out = read_trip_table(spark, table)
    assert out.count() == 7 and out.select("id").distinct().count() == 7


def test_hourly_stream_counts_late_rows_in_their_hour(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "hourly"), str(tmp_path / "ck")
    land(trips(spark, 10, 2), src, "a")
    land(trips(spark, 12, 3), src, "b")
    streaming.run_available(streaming.stream_hourly_trip_counts(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
    land(trips(spark, 10, 5), src, "c")
    streaming.run_available(streaming.stream_hourly_trip_counts(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
    got = {r.window_start.hour: r.trips for r in streaming.read_published(spark, table).collect()}
    assert got == {10: 7, 12: 3}


def test_word_stream_threshold_uses_running_totals(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "wc"), str(tmp_path / "ck")
    schema = "value string"
    land(spark.createDataFrame([("apple pear",)], schema), src, "a")
    streaming.run_available(streaming.stream_word_count(streaming.read_stream(spark, src, None, schema), table, ck))
    assert streaming.read_published(spark, table).count() == 0
    land(spark.createDataFrame([("Apple, fig",)], schema), src, "b")
    streaming.run_available(streaming.stream_word_count(streaming.read_stream(spark, src, None, schema), table, ck))
    streaming.run_available(streaming.stream_word_count(streaming.read_stream(spark, src, None, schema), table, ck))
    assert [(r.word, r["count"]) for r in streaming.read_published(spark, table).collect()] == [("apple", 2)]


def test_merge_stream_skips_bad_lines_and_resumes(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "m"), str(tmp_path / "ck")
    schema = "shard string, value string"
    land(spark.createDataFrame([("s1", "a\t1"), ("s1", "bad")], schema), src, "a")
    streaming.run_available(streaming.stream_merge_counts(streaming.read_stream(spark, src, None, schema), table, ck))
    land(spark.createDataFrame([("s2", "a\t1"), ("s2", "b\tx")], schema), src, "b")
    streaming.run_available(streaming.stream_merge_counts(streaming.read_stream(spark, src, None, schema), table, ck))
    got = streaming.read_published(spark, table).select("word", F.col("count")).collect()
    assert [(r.word, r["count"]) for r in got] == [("a", 2)]


def test_readers_keep_the_old_content_until_the_new_is_whole(spark, tmp_path):
    table = str(tmp_path / "totals")
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, table)
    for number in range(4):
        published.replace_published(spark.range(number + 1), table, f"batch {number}")
        assert published.read_published(spark, table).count() == number + 1
    published.replace_published(spark.range(99), table, "batch 3")  # the same batch run again
    assert published.read_published(spark, table).count() == 4

    fails = spark.range(50).select(F.raise_error(F.lit("stopped half-way")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped half-way"):
        published.replace_published(fails, table, "batch 4")
    assert published.read_published(spark, table).count() == 4
    published.replace_published(spark.range(5), table, "batch 4")
    assert published.read_published(spark, table).count() == 5


def test_records_are_kept_once_however_late_a_copy_comes(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "records"), str(tmp_path / "ck")
    rows = trips(spark, 8, 3).collect()
    odd = [rows[0][:4] + (x, None, flag) + rows[0][7:] for x, flag in ((0.0, "N"), (-0.0, "N"), (float("nan"), "N "), (float("nan"), "N "), (None, ""), (None, None))]
    first = spark.createDataFrame([*rows, rows[1], *odd], RAW_TRIP_SCHEMA)

    def run():
        streaming.run_available(streaming.stream_distinct_trips(streaming.read_stream(spark, src, None, RAW_TRIP_SCHEMA), table, ck))
        return spark.read.parquet(table).count()

    first.write.parquet(src)
    assert run() == 3 + 4  # equal: the two zeros, the two NaNs
    first.union(trips(spark, 20, 2)).write.mode("append").parquet(src)
    assert run() == 7 + 2
    assert run() == 9


def test_stream_of_distinct_trips_equals_grouping(spark, sf0001):
    found, raw = catalog.stream_distinct_trips(spark, sf0001), catalog.raw_trips(spark, sf0001)
    assert found.count() == raw.distinct().count() and found.exceptAll(raw).isEmpty()
