"""Bounded-memory summaries: distinct counts, heavy hitters, count-min, quantiles.

* Distinct words: HyperLogLog++ (``approx_count_distinct``); registers merge
  the same way whatever the partitioning.
* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``) with at most
  ``capacity`` counters; it never undercounts.
* Word frequencies: a count-min sketch of ``depth`` rows and ``width``
  columns, built by aggregating hashed cells; it has a fixed size, so it is
  broadcast to look up every distinct word.  Hashes do not depend on
  partitioning, so neither do the estimates.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna summaries per group).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).cast("double").alias("distinct_words_estimate"))


def heavy_hitters(words: DataFrame, k: int = 100, capacity: int = 10_000, col: str = "word") -> DataFrame:
    """Up to ``k`` frequent words with ``count_estimate``, from one pass with at most ``capacity`` counters.

    Spark keeps a frequent-items sketch in each task and merges them.  An
    estimate is never below the true count, and above it by less than 3.5 rows
    in ``capacity``.
    """
    found = words.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k({col}, {k}, {capacity})").alias("found"))
    return found.select(F.inline("found")).toDF("word", "count_estimate")


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(width, depth) bounding the overcount by epsilon*N with probability 1-delta."""
    return int(math.ceil(math.e / epsilon)), int(math.ceil(math.log(1.0 / delta)))


def _cells(col: str, width: int, depth: int):
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("row"), F.pmod(F.xxhash64(F.lit(r), F.col(col)), F.lit(width)).alias("bucket"))
                for r in range(depth)
            ]
        )
    )


def count_min_estimates(
    words: DataFrame, epsilon: float = 1e-4, delta: float = 1e-3, col: str = "word"
) -> DataFrame:
    """Every distinct word with its count-min estimate (never below the true count).

    The sketch (``depth`` x ``width`` cells, independent of the data size)
    is built by a partial-then-final aggregation of hashed cells, then
    broadcast and joined with the distinct words; each word takes the
    minimum over the rows of its cells.
    """
    width, depth = count_min_shape(epsilon, delta)
    sketch = (
        words.select(_cells(col, width, depth).alias("c"))
        .groupBy("c.row", "c.bucket")
        .agg(F.count(F.lit(1)).alias("cell"))
    )
    distinct = words.select(col).distinct()
    probes = distinct.select(col, _cells(col, width, depth).alias("c")).select(col, "c.row", "c.bucket")
    return (
        probes.join(F.broadcast(sketch), ["row", "bucket"])
        .groupBy(col)
        .agg(F.min("cell").cast("long").alias("count_estimate"))
    )


def approx_quantiles(
    df: DataFrame, value: str, by: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Exact group size and approximate quantiles of ``value`` per ``by`` group."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        by, "trips", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)]
    )
