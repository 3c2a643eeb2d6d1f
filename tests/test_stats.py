"""Moments, correlations and principal components against NumPy."""

from __future__ import annotations

import math

import numpy as np

from tripscope.operators import decomposition, stats
from tripscope.plans import catalog


def test_standardize_uses_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    m = stats.feature_moments(df, ["x", "c"])
    got = sorted(tuple(r[0]) for r in stats.standardize(df, ["x", "c"], m).select("scaled_features").collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    assert m.std[1] == 0.0


def test_correlation_cases(spark):
    df = spark.createDataFrame([(1.0, 6.0, 7.0), (2.0, 4.0, 7.0), (3.0, 2.0, 7.0)], "x double, y double, c double")
    rows = {(r.v1, r.v2): r.correlation_score for r in stats.correlation_long(df, ["x", "y", "c"]).collect()}
    assert len(rows) == 9
    assert abs(rows[("x", "y")] + 1.0) < 1e-12 and rows[("x", "y")] == rows[("y", "x")]
    assert math.isnan(rows[("x", "c")]) and rows[("c", "c")] == 1.0 and rows[("x", "x")] == 1.0


def test_correlation_per_group_with_a_single_row_group(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 3.0), (2, 5.0, 5.0)], "g int, x double, y double")
    rows = {(r.g, r.v1, r.v2): r.correlation_score for r in stats.correlation_long(df, ["x", "y"], by=("g",)).collect()}
    assert abs(rows[(1, "x", "y")] - 1.0) < 1e-12
    assert math.isnan(rows[(2, "x", "y")]) and rows[(2, "x", "x")] == 1.0


def test_correlation_map_matches_numpy(spark, sf001):
    trips = catalog.derived_trips(spark, sf001)
    from tripscope.schema import CORRELATION_FEATURES as C

    pdf = trips.select(*C).toPandas().astype(float).to_numpy()
    want = np.corrcoef(pdf, rowvar=False)
    got = {(r.v1, r.v2): r.correlation_score for r in catalog.correlation_map(spark, sf001).collect()}
    for i, a in enumerate(C):
        for j, b in enumerate(C):
            if np.isnan(want[i, j]):
                assert math.isnan(got[(a, b)]) or i == j
            else:
                assert abs(got[(a, b)] - want[i, j]) < 1e-9


def test_moments_match_numpy(spark, sf001):
    from tripscope.schema import CLUSTER_FEATURES as C

    trips = catalog.derived_trips(spark, sf001)
    x = trips.select(*C).toPandas().astype(float).to_numpy()
    m = stats.feature_moments(trips, C)
    assert np.allclose(m.mean, x.mean(axis=0), rtol=1e-12)
    assert np.allclose(m.std, x.std(axis=0, ddof=1), rtol=1e-9)
    assert np.allclose(m.cov, np.cov(x, rowvar=False), rtol=1e-9, atol=1e-12)


def test_pca_matches_numpy_eigen_decomposition(spark, sf001):
    from tripscope.schema import CLUSTER_FEATURES as C

    trips = catalog.derived_trips(spark, sf001)
    x = trips.select(*C).toPandas().astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(-vals)
    fit = decomposition.fit_pca(stats.feature_moments(trips, C))
    assert np.allclose(fit.explained_variance, vals[order] / vals.sum(), atol=1e-10)
    for k in range(len(C)):
        assert abs(abs(float(np.dot(fit.components[k], vecs[:, order[k]]))) - 1.0) < 1e-8
        assert fit.components[k, np.argmax(np.abs(fit.components[k]))] > 0
    assert np.allclose(fit.components @ fit.components.T, np.eye(len(C)), atol=1e-10)
    assert abs(fit.cumulative_variance[-1] - 1.0) < 1e-12


def test_full_projection_keeps_row_norms(spark, sf001):
    from tripscope.plans.segments import fit_reduction
    from tripscope.schema import CLUSTER_FEATURES as C

    trips = catalog.derived_trips(spark, sf001)
    model = fit_reduction(trips)
    full = decomposition.project(trips, C, model.moments, model.pca, len(C), keep=())
    scaled = model.scale(trips)
    a = sorted(round(float(np.dot(r[0], r[0])), 6) for r in full.collect())
    b = sorted(round(float(np.dot(r[0], r[0])), 6) for r in scaled.collect())
    assert np.allclose(a, b, atol=1e-6)


def test_select_n_components_rule():
    f = decomposition.select_n_components
    assert f([0.5, 0.8, 0.95, 1.0]) == 2
    assert f([0.5, 0.9, 1.0]) == 1
    assert f([0.95, 1.0]) == 1


def test_variance_table_shape(spark, sf001):
    rows = catalog.reduce_dimensions(spark, sf001).orderBy("n_components").collect()
    assert [r.n_components for r in rows] == list(range(1, 11))
    assert abs(rows[-1].cumulative_variance - 1.0) < 1e-12
    assert all(a.explained_variance >= b.explained_variance for a, b in zip(rows, rows[1:]))
