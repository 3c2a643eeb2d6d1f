"""Comparing the distribution of features between two sets of rows, exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import new_run_folder


def _values(df: DataFrame, cols: Sequence[str], new: bool) -> DataFrame:
    """One row per feature and row: ``feature, value, new``."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*cells))).withColumn("new", F.lit(new))


def feature_drift(earlier: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Means of each feature on both sides and the two-sample Kolmogorov-Smirnov statistic.

    Equal values are counted first.  The distinct values are then dealt by
    range, so running totals within each range plus the totals of the ranges
    before it give both distribution functions, and no feature has to fit into
    one task.  A side without rows has a null mean and leaves the statistic null.
    """
    spark = earlier.sparkSession
    counted = (
        _values(earlier, cols, False)
        .union(_values(new, cols, True))
        .groupBy("feature", "value")
        .agg(F.count_if(~F.col("new")).alias("earlier"), F.count_if("new").alias("later"))
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = f"{new_run_folder(spark, 'feature_drift')}/values"
    counted.repartitionByRange(ranges, "feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(stored)
    values = spark.read.parquet(stored)

    sides = ("earlier", "later")
    parts = values.groupBy("feature", "part").agg(
        *[F.sum(s).alias(s) for s in sides], *[F.sum(F.when(F.col(s) > 0, F.col("value") * F.col(s))).alias(f"{s}_sum") for s in sides]
    )
    every, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "feature",
        "part",
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(every).alias(f"{s}_rows") for s in sides],
        *[F.try_divide(F.sum(f"{s}_sum").over(every), F.sum(s).over(every)).alias(f"{s}_mean") for s in sides],
    )
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.select("feature", "part", *[F.sum(s).over(upto).alias(s) for s in sides]).join(offsets, ["feature", "part"])
    share = lambda s: F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_rows"))
    return running.groupBy("feature").agg(
        F.first("earlier_mean").alias("earlier_mean"),
        F.first("later_mean").alias("new_mean"),
        F.max(F.abs(share("earlier") - share("later"))).alias("ks_statistic"),
    )
