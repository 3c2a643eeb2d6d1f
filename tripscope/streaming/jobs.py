"""Streaming jobs: append cleaned trips, keep per-hour and per-word totals, score trips."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripscope.operators.cleaning import clean_trips
from tripscope.operators.quality import hourly_counts
from tripscope.operators.text import count_tokens, filter_min_count, merge_counts, parse_count_lines, words
from tripscope.plans.segments import SegmentModel
from tripscope.plans.trips import transform_trips, write_batch
from tripscope.sources.files import conform_raw_trips
from tripscope.sources.published import read_published, replace_published


def read_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first.

    The schema is taken from the files already present unless given.
    """
    reader = spark.readStream.format("parquet")
    batch_reader = spark.read.format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
        batch_reader = batch_reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema or batch_reader.load(folder).schema).load(folder)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes everything available now, wait for it and return it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_transform_trips(raw: DataFrame, table: str, checkpoint: str, label: str | None = None) -> DataStreamWriter:
    """Clean and derive each arriving raw trip and append it to the trip table.

    Each row is handled on its own, so no state is kept.  A micro-batch becomes
    a batch of the table, named by ``label`` and its number, so one that runs
    again after a failure replaces itself.  The label derives from the
    checkpoint unless given, so streams can share a table.
    """
    label = label or f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"

    def append(rows: DataFrame, number: int) -> None:
        write_batch(rows, table, f"{label}-{number}")

    return transform_trips(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)


def record_digest(columns: Sequence[str], types: T.StructType) -> Column:
    """A digest that two records share only if all ``columns`` are equal.

    Nulls are equal, as are NaNs, and 0.0 equals -0.0.  Text is framed by its
    length, so no value runs into the next.
    """
    parts = []
    for name in columns:
        value = F.col(name) + F.lit(0.0) if isinstance(types[name].dataType, (T.DoubleType, T.FloatType)) else F.col(name)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))


def stream_distinct_trips(raw: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append each arriving raw record once, however late a copy of it comes.

    The state is a 16-byte digest of every record seen, kept for good, since
    copies may come months later and pickup times can be years off.  Sessions
    with many records should keep it on disk, with RocksDB as
    ``spark.sql.streaming.stateStore.providerClass``.
    """
    digest = record_digest(raw.columns, raw.schema)
    return (
        raw.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
        .writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    )


def _replace_each_batch(table: str, checkpoint: str, min_count: int | None = None):
    def publish(batch: DataFrame, number: int) -> None:
        out = filter_min_count(batch, min_count) if min_count is not None else batch
        replace_published(out, table, f"{checkpoint}#{number}")

    return publish


def stream_hourly_trip_counts(raw: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Per-hour trips and money of cleaned arriving trips, republished after each batch.

    No watermark: a late trip still lands in its own hour.  The per-hour state
    lives in the checkpoint; its size is the number of distinct hours.
    """
    counts = hourly_counts(clean_trips(conform_raw_trips(raw)))
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(table, checkpoint))
    )


def stream_word_count(lines: DataFrame, table: str, checkpoint: str, min_count: int = 2, col: str = "value") -> DataStreamWriter:
    """Running totals of normalized words; the repeated words are republished after each batch.

    The threshold applies to the running totals, never to a single batch.
    """
    totals = count_tokens(words(lines, col))
    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(table, checkpoint, min_count))
    )


def stream_merge_counts(count_lines: DataFrame, table: str, checkpoint: str, min_count: int = 2, col: str = "value") -> DataStreamWriter:
    """Running merge of word-count lines from arriving shards; totals of 2 or more republished."""
    totals = merge_counts(parse_count_lines(count_lines, col))
    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(table, checkpoint, min_count))
    )


def stream_score_trips(raw: DataFrame, model: SegmentModel, table: str, checkpoint: str) -> DataStreamWriter:
    """Label each arriving cleaned trip with the fitted scaler, components and centers.

    Scoring is a projection with the model's numbers as literals, so the stream
    keeps no state and the model is never re-fitted.
    """
    labelled = model.label(transform_trips(raw), keep=("id", "pu_location", "month", "day", "hour"))
    return (
        labelled.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


__all__ = [
    "read_published",
    "read_stream",
    "run_available",
    "stream_distinct_trips",
    "stream_hourly_trip_counts",
    "stream_merge_counts",
    "stream_score_trips",
    "stream_transform_trips",
    "stream_word_count",
]
