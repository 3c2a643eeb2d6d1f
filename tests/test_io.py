"""Sources and sinks: monthly files, landing, overwrite, TSV, month append, model round trip."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.plans import catalog, segments
from tripscope.plans import trips as trips_plan
from tripscope.schema import RAW_TRIP_SCHEMA
from tripscope.sources import files, sinks
from tripscope.streaming import jobs as streaming


def raw_month(spark, month: int, n: int = 3):
    rows = [
        (1, dt.datetime(2023, month, 2, 8, i), dt.datetime(2023, month, 2, 9, i), 1, 1.5, 1, "N", 1, 2, 1,
         10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 12.5, 0.0, 0.0)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_scan_monthly_dataset_reports_a_missing_month_and_conforms_drift(spark, tmp_path):
    base = str(tmp_path)
    raw_month(spark, 7).write.parquet(f"{base}/yellow_tripdata_2023-07.parquet")
    drift = raw_month(spark, 9, 2).select(
        F.col("VendorID").cast("bigint").alias("VendorID"),
        *[c for c in RAW_TRIP_SCHEMA.fieldNames()[1:3]],
        F.col("passenger_count").cast("double").alias("passenger_count"),
        *[c for c in RAW_TRIP_SCHEMA.fieldNames()[4:18]],
        F.col("Airport_fee").alias("airport_fee"),
    )
    drift.write.parquet(f"{base}/yellow_tripdata_2023-09.parquet")
    df, missing = files.scan_monthly_dataset(spark, base, ["yellow_tripdata_"], [2023], [7, 8, 9])
    assert missing == ["yellow_tripdata_2023-08"]
    assert df.schema == RAW_TRIP_SCHEMA or [f.dataType for f in df.schema] == [f.dataType for f in RAW_TRIP_SCHEMA]
    assert df.columns == RAW_TRIP_SCHEMA.fieldNames() and df.count() == 5


def test_instants_become_utc_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP'2024-01-05 12:00:00 UTC' AS ts")
        from tripscope.functions.time import utc_wall_clock

        assert df.select(utc_wall_clock(F.col("ts")).alias("w")).first().w == dt.datetime(2024, 1, 5, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_standard_column_stops_the_load(spark):
    with pytest.raises(ValueError, match="Airport_fee"):
        files.conform_raw_trips(raw_month(spark, 7).drop("Airport_fee"))


def test_check_raw_schema_flags_the_drift(spark, sf001):
    rows = {(r.source_table, r.column_name): r for r in catalog.check_raw_schema(spark, sf001).collect()}
    assert len(rows) == 38
    assert all(r.matches for (t, _), r in rows.items() if t == "yellow_trips")
    assert rows[("yellow_trips_drift", "Airport_fee")].found_name == "airport_fee"
    assert rows[("yellow_trips_drift", "tpep_pickup_datetime")].found_type == "timestamp"
    assert not rows[("yellow_trips_drift", "VendorID")].matches


def single_file(df, path):
    """Write ``df`` as one Parquet file, the way month files are published."""
    df.toPandas().to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_parquet_sink_replaces(spark, tmp_path):
    p = str(tmp_path / "t")
    sinks.sink_parquet(spark.range(5), p)
    sinks.sink_parquet(spark.range(2), p)
    assert spark.read.parquet(p).count() == 2


def test_tsv_sink_writes_sorted_word_tab_count_and_refuses_existing(spark, tmp_path):
    p = str(tmp_path / "wc")
    df = spark.createDataFrame([("b", 3), ("a", 2)], "word string, count bigint").orderBy("word")
    sinks.sink_tsv(df, p)
    lines = [r.value for r in spark.read.text(p).collect()]
    assert sorted(lines) == ["a\t2", "b\t3"]
    with pytest.raises(Exception):
        sinks.sink_tsv(df, p)


def test_quoted_table_names():
    assert sinks.quote_table("elbow-score") == '"elbow-score"'


def test_segment_model_round_trip(spark, sf001, tmp_path):
    trips = catalog.derived_trips(spark, sf001)
    model = segments.with_centers(segments.fit_reduction(trips), np.arange(10.0).reshape(2, 5))
    model.save(spark, str(tmp_path / "m"))
    back = segments.SegmentModel.load(spark, str(tmp_path / "m"))
    assert back.n_components == model.n_components
    assert np.allclose(back.pca.components, model.pca.components) and np.allclose(back.centers, model.centers)
    assert np.allclose(back.moments.mean, model.moments.mean) and np.allclose(back.moments.std, model.moments.std)


def fails(df):
    """``df`` with a row on which writing stops."""
    return df.withColumn("total_amount", F.when(F.col("total_amount") > 0, F.raise_error(F.lit("stop"))).cast("double"))


def test_streams_with_their_own_checkpoints_share_a_table(spark, tmp_path):
    table = str(tmp_path / "trips")
    for name, n in (("a", 4), ("b", 3)):
        raw_month(spark, 9, n).write.parquet(str(tmp_path / name))
        stream = streaming.read_stream(spark, str(tmp_path / name))
        streaming.run_available(streaming.stream_transform_trips(stream, table, str(tmp_path / f"checkpoint-{name}")))
    assert trips_plan.read_trip_table(spark, table).count() == 7


def test_a_saved_model_never_mixes_with_an_older_one(spark, sf0001, tmp_path):
    model = segments.fit_reduction(catalog.derived_trips(spark, sf0001))
    segments.with_centers(model, np.ones((2, 5))).save(spark, str(tmp_path / "m"))
    model.save(spark, str(tmp_path / "m"))
    assert segments.SegmentModel.load(spark, str(tmp_path / "m")).centers is None


def test_an_earlier_kmeans_result_stays_readable(spark, sf0001):
    first = catalog.kmeans_fit(spark, sf0001)
    catalog.kmeans_fit(spark, sf0001)
    assert first.count() == 5


@pytest.mark.parametrize("name", ["ingest_to_lake", "stream_word_count", "stream_transform_trips"])
def test_tables_stored_as_folders_are_read(spark, sf0001, tmp_path, name):
    for table in ("yellow_trips", "book_lines"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    job = getattr(catalog, name)
    assert job(spark, str(tmp_path)).count() == job(spark, sf0001).count()


def test_word_with_a_carriage_return_survives(spark, tmp_path):
    (tmp_path / "part").write_bytes(b"a\rb\t3\nc\t4\n")
    assert {tuple(r) for r in files.read_word_counts(spark, str(tmp_path)).collect()} == {("a\rb", 3), ("c", 4)}
