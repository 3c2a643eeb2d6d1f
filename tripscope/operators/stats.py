"""Moments and correlations of numeric features, from one scan.

Every Spark task reduces its rows to a count, the means and a small matrix of
co-moments (sums of products of deviations from the means), batch by batch in
numpy.  Two such summaries merge exactly, so they are combined in two steps,
optionally per group.  Deviations are taken from nearby means, which keeps the
sums free of cancellation.  A feature whose minimum equals its maximum is
constant: deviation 0, correlation NaN.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_GROUPS = 64
SUMMARY = "count bigint, mean array<double>, products array<double>, low array<double>, high array<double>"


def _x(c: str) -> Column:
    return F.col(c).cast("double")


@dataclass(frozen=True)
class Moments:
    """Driver-side moments of ``d`` features: small, model-sized arrays."""

    features: tuple[str, ...]
    count: int
    mean: np.ndarray
    std: np.ndarray
    cov: np.ndarray

    def of(self, features: Sequence[str]) -> Moments:
        """The moments of some of the features."""
        at = [self.features.index(f) for f in features]
        return Moments(tuple(features), self.count, self.mean[at], self.std[at], self.cov[np.ix_(at, at)])

    def correlation_of_standardized(self) -> np.ndarray:
        """Covariance of the z-scores: correlations, with 0 rows for constant features."""
        r = np.nan_to_num(self.correlation(), nan=0.0)
        np.fill_diagonal(r, np.where(self.std > 0, 1.0, 0.0))
        return r

    def correlation(self) -> np.ndarray:
        """Pearson correlations: 1 on the diagonal, NaN where a feature is constant or has one row."""
        with np.errstate(all="ignore"):
            r = np.clip(self.cov / np.outer(self.std, self.std), -1.0, 1.0)
        r[~(np.outer(self.std, self.std) > 0)] = np.nan
        np.fill_diagonal(r, 1.0)
        return r


@dataclass
class _Summary:
    count: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_rows(cls, x: np.ndarray) -> _Summary:
        mean = x.mean(axis=0)
        return cls(len(x), mean, (x - mean).T @ (x - mean), x.min(axis=0), x.max(axis=0))

    def merged(self, other: _Summary) -> _Summary:
        count, apart = self.count + other.count, other.mean - self.mean
        between = np.outer(apart, apart) * (self.count * other.count / count)
        return _Summary(
            count,
            self.mean + apart * (other.count / count),
            self.products + other.products + between,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def row(self) -> list:
        return [self.count, self.mean, self.products.ravel(), self.low, self.high]

    def moments(self, features: Sequence[str]) -> Moments:
        d = len(features)
        cov = self.products / (self.count - 1) if self.count > 1 else np.full((d, d), np.nan)
        constant = self.low == self.high
        if self.count > 1:
            cov[constant, :] = cov[:, constant] = 0.0
        return Moments(tuple(features), self.count, self.mean, np.sqrt(np.clip(np.diag(cov), 0.0, None)), cov)


def _stored(rows: Iterable) -> Iterator[_Summary]:
    for r in rows:
        mean = np.array(r.mean_, dtype=float)
        products = np.array(r.products, dtype=float).reshape(len(mean), len(mean))
        yield _Summary(int(r.count_), mean, products, np.array(r.low, dtype=float), np.array(r.high, dtype=float))


def _summaries(frame: pd.DataFrame) -> Iterator[_Summary]:
    return _stored(frame.rename(columns={"count": "count_", "mean": "mean_"}).itertuples(index=False))


def co_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per group with the count, means, co-moments and ranges of ``cols``; no row without input.

    A null or NaN makes the moments of its column NaN.
    """
    cols, by = list(cols), list(by)
    inner = [f"_by{i}" for i in range(len(by))]
    keys = [T.StructField(k, df.schema[b].dataType) for k, b in zip(inner, by)]
    schema = T.StructType(keys + T.StructType.fromDDL(SUMMARY).fields)
    names = schema.names

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, _Summary] = {}
        for batch in batches:
            groups = batch.groupby(inner, dropna=False) if inner else [((), batch)]
            for key, rows in groups:
                if len(rows):
                    key = tuple(None if pd.isna(v) else v for v in key)
                    new = _Summary.of_rows(rows.iloc[:, len(inner) :].to_numpy(dtype=float))
                    found[key] = found[key].merged(new) if key in found else new
        if found:
            yield pd.DataFrame([[*key, *s.row()] for key, s in found.items()], columns=names)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(_Summary.merged, _summaries(frame))
        return pd.DataFrame([[*frame.iloc[0][inner], *whole.row()]], columns=names)

    rows = df.select(*[F.col(b).alias(k) for b, k in zip(by, inner)], *[_x(c).alias(f"_x{i}") for i, c in enumerate(cols)])
    parts = rows.mapInPandas(summarize, schema).withColumn("_slot", F.spark_partition_id() % MERGE_GROUPS)
    some = parts.groupBy(*inner, "_slot").applyInPandas(lambda f: merge(f.drop(columns="_slot")), schema)
    whole = some.groupBy(*inner).applyInPandas(merge, schema)
    return whole.withColumnsRenamed(dict(zip(inner, by)))


def feature_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Mean, sample deviation and sample covariance of ``cols`` (one scan)."""
    return merged_moments(co_moments(df, cols), cols)


def merged_moments(summaries: DataFrame, cols: Sequence[str]) -> Moments:
    """The moments of all rows behind some summaries from ``co_moments``, in any order."""
    found = list(_summaries(summaries.toPandas()))
    if not found:
        d = len(cols)
        return Moments(tuple(cols), 0, np.zeros(d), np.full(d, np.nan), np.full((d, d), np.nan))
    return reduce(_Summary.merged, found).moments(cols)


def feature_statistics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: 1-based position, mean and sample deviation (0 if constant)."""
    m = feature_moments(df, cols)
    rows = [
        (c, i + 1, float(m.mean[i]), None if np.isnan(m.std[i]) else float(m.std[i]))
        for i, c in enumerate(cols)
    ]
    return df.sparkSession.createDataFrame(rows, "feature string, position bigint, mean double, stddev double")


def standardize_columns(cols: Sequence[str], mean: Sequence[float], std: Sequence[float]) -> list[Column]:
    """z-score expressions with fitted constants; 0 where the deviation is 0."""
    out = []
    for c, m, s in zip(cols, mean, std):
        if s is None or not np.isfinite(s) or s == 0:
            out.append(F.lit(0.0))
        elif s == 1:
            out.append(_x(c) - F.lit(float(m)))
        else:
            out.append((_x(c) - F.lit(float(m))) / F.lit(float(s)))
    return out


def standardize(df: DataFrame, cols: Sequence[str], moments: Moments, out: str = "scaled_features") -> DataFrame:
    """Add ``out``: the array of z-scores of ``cols`` under fitted ``moments``."""
    return df.withColumn(out, F.array(*standardize_columns(cols, moments.mean, moments.std)))


def _cells(moments: Moments) -> list[tuple[str, str, float]]:
    r = moments.correlation()
    return [(a, b, float(r[i, j])) for i, a in enumerate(moments.features) for j, b in enumerate(moments.features)]


def correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """The correlations of fitted moments as ``v1, v2, correlation_score``."""
    return spark.createDataFrame(_cells(moments), "v1 string, v2 string, correlation_score double")


def correlation_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` as ``v1, v2, correlation_score``.

    Both triangles and the diagonal are emitted (d * d rows per group); the
    diagonal is always 1.0 and a pair with a constant feature (or a group of
    one row) is NaN.  With ``by``, the matrices stay on the executors.
    """
    if not by:
        return correlation_table(df.sparkSession, feature_moments(df, cols))
    by, cols = list(by), list(cols)
    keys = [T.StructField(b, df.schema[b].dataType) for b in by]
    schema = T.StructType(keys + T.StructType.fromDDL("v1 string, v2 string, correlation_score double").fields)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, found in zip(batch[by].itertuples(index=False), _summaries(batch.drop(columns=by))):
                yield pd.DataFrame([(*key, *cell) for cell in _cells(found.moments(cols))], columns=schema.names)

    table = co_moments(df, cols, by).mapInPandas(cells, schema)
    return table.withColumn("correlation_score", F.coalesce("correlation_score", F.lit(float("nan"))))  # pandas has NaN for null
