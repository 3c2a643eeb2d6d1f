"""Load monitoring: stage counts, repeated records and per-group summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.cleaning import complete_predicate, positive_duration_predicate, valid_predicate
from tripscope.schema import RAW_TRIP_COLUMNS


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows surviving each cleaning stage, plus refunds kept, from one scan.

    All five counts come from a single aggregation (partial counts per
    partition, one row to merge), then are unpivoted into ``stage, rows``.
    """
    complete = complete_predicate(raw, RAW_TRIP_COLUMNS)
    valid = complete & valid_predicate()
    positive = valid & positive_duration_predicate()
    refund = positive & (F.col("total_amount") < 0)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("complete"),
        F.count_if(valid).alias("valid"),
        F.count_if(positive).alias("positive_duration"),
        F.count_if(refund).alias("refunds"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
                    for s in ["raw", "complete", "valid", "positive_duration", "refunds"]
                ]
            )
        ).alias("s")
    ).select("s.stage", "s.rows")


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Groups of equal rows with at least two members, with ``copies``.

    Grouping treats null as equal to null and NaN as equal to NaN.  Rows are
    only reported; nothing is removed from other outputs.

    Most rows occur once.  A count by a hash of the row leaves them out, so
    whole rows are only held for those whose hash repeats.
    """
    keys = [F.col(f"`{c}`") for c in cols or df.columns]
    digest = max(df.columns, key=len) + "_digest"  # longer than any other name
    rows = df.withColumn(digest, F.xxhash64(*keys))
    repeated = rows.groupBy(digest).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return (
        rows.join(repeated, digest, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def hour_start(ts: Column) -> Column:
    """A wall-clock time truncated to its hour, still ``timestamp_ntz``.

    Built from the calendar parts, so no session time zone is involved (a
    zoned truncation would shift hours that a clock change skips).
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_counts(clean: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips and money per wall-clock hour of ``ts``."""
    return clean.groupBy(hour_start(F.col(ts)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )


def share_of_total(counts: DataFrame, key: str, count: str = "trips") -> DataFrame:
    """Add ``share``: each group's count over the total of all groups.

    The total is a scalar subquery over the (already aggregated) counts.
    """
    total = counts.select(F.sum(count)).scalar()
    return counts.withColumn("share", F.col(count) / total)
