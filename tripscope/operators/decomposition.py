"""Principal components of standardized features.

The covariance of the z-scores is the correlation matrix of the raw
features, which one aggregation pass yields (see ``stats``).  Its
eigen-decomposition is d x d and runs on the driver; projecting the rows is
a set of dot products with literal weights, so it stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.stats import Moments, standardize_columns


@dataclass(frozen=True)
class PcaFit:
    """Components (rows, unit length, eigenvalue descending) and variance shares."""

    features: tuple[str, ...]
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained_variance(self) -> np.ndarray:
        total = float(np.sum(self.eigenvalues))
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    @property
    def cumulative_variance(self) -> np.ndarray:
        return np.cumsum(self.explained_variance)


def fit_pca(moments: Moments) -> PcaFit:
    """Eigen-decompose the covariance of the standardized features.

    Component signs are arbitrary, so each is flipped to make its
    largest-magnitude loading positive.
    """
    cov = moments.correlation_of_standardized()
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")
    values = values[order]
    comps = vectors[:, order].T.copy()
    for k in range(comps.shape[0]):
        if comps[k, int(np.argmax(np.abs(comps[k])))] < 0:
            comps[k] = -comps[k]
    values = np.clip(values, 0.0, None)
    return PcaFit(moments.features, comps, values)


def select_n_components(cumulative: Sequence[float], threshold: float = 0.9) -> int:
    """Components whose running share is strictly below ``threshold``, at least 1."""
    return max(1, int(sum(1 for c in cumulative if c < threshold)))


def variance_table(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """One row per component: share of variance, running share, 1-based index."""
    rows = [
        (float(e), float(c), i + 1)
        for i, (e, c) in enumerate(zip(fit.explained_variance, fit.cumulative_variance))
    ]
    return spark.createDataFrame(rows, "explained_variance double, cumulative_variance double, n_components bigint")


def loadings_table(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """One row per component and feature with its loading."""
    rows = [
        (k + 1, f, float(fit.components[k, j]))
        for k in range(fit.components.shape[0])
        for j, f in enumerate(fit.features)
    ]
    return spark.createDataFrame(rows, "component bigint, feature string, loading double")


def projection_columns(z: Sequence[Column], components: np.ndarray, n: int) -> list[Column]:
    """Dot products of the z-score columns with the first ``n`` components."""
    out = []
    for k in range(n):
        terms = [zj * F.lit(float(components[k, j])) for j, zj in enumerate(z)]
        acc = terms[0]
        for t in terms[1:]:
            acc = acc + t
        out.append(acc)
    return out


def project(
    df: DataFrame,
    cols: Sequence[str],
    moments: Moments,
    fit: PcaFit,
    n: int,
    keep: Sequence[str] = ("id",),
    out: str = "features",
) -> DataFrame:
    """Standardize ``cols`` with ``moments`` and project onto ``n`` components; no whitening."""
    z = standardize_columns(cols, moments.mean, moments.std)
    return df.select(*keep, F.array(*projection_columns(z, fit.components, n)).alias(out))
