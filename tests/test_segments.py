"""Jobs built on the segment model, checked with NumPy over the same cleaned trips."""

from __future__ import annotations

import os
import re
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_io import raw_month
from tripscope.plans import catalog, segments
from tripscope.schema import CLUSTER_FEATURES, CORRELATION_FEATURES
from tripscope.session import checkpoint_root, published_root


def matrix(df, cols=CLUSTER_FEATURES) -> np.ndarray:
    return df.select(*cols).toPandas().astype(float).to_numpy()


def ordered(rows) -> np.ndarray:
    """Rows in an order that does not depend on where they were stored."""
    x = np.round(np.array(rows, dtype=float), 6)
    return x[np.lexsort(x.T[::-1])]


@pytest.fixture(scope="module")
def earlier(spark, sf001):
    return matrix(catalog.derived_trips(spark, sf001))


@pytest.fixture(scope="module")
def new(spark, sf001):
    return matrix(catalog.new_month_trips(spark, sf001))


def scaled(x: np.ndarray, fitted_on: np.ndarray) -> np.ndarray:
    return (x - fitted_on.mean(axis=0)) / fitted_on.std(axis=0, ddof=1)


def loadings(spark, folder) -> np.ndarray:
    out = np.zeros((10, 10))
    for r in catalog.pca_loadings(spark, folder).collect():
        out[r.component - 1, CLUSTER_FEATURES.index(r.feature)] = r.loading
    return out


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)


def test_feature_statistics_and_scaling(spark, sf001, earlier, new):
    rows = sorted(catalog.feature_statistics(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.feature for r in rows] == CLUSTER_FEATURES
    assert np.allclose([r["mean"] for r in rows], earlier.mean(axis=0))
    assert np.allclose([r.stddev for r in rows], earlier.std(axis=0, ddof=1))
    own = [r[0] for r in catalog.standardize_features(spark, sf001).collect()]
    assert np.allclose(ordered(own), ordered(scaled(earlier, earlier)), atol=2e-6)
    later = [r[0] for r in catalog.apply_scaler_new_month(spark, sf001).collect()]
    assert np.allclose(ordered(later), ordered(scaled(new, earlier)), atol=2e-6)


def test_projections_use_the_components_of_earlier_months(spark, sf001, earlier, new):
    weights = loadings(spark, sf001)
    assert np.allclose(weights @ weights.T, np.eye(10), atol=1e-9)
    n = catalog.select_n_components(spark, sf001).first()[0]
    for job, x in ((catalog.project_trip_features, earlier), (catalog.project_new_month, new)):
        got = [r.features for r in job(spark, sf001).collect()]
        assert np.allclose(ordered(got), ordered(scaled(x, earlier) @ weights[:n].T), atol=2e-6)


@pytest.mark.parametrize("job", [catalog.score_new_trips, catalog.stream_score_trips])
def test_new_trips_get_the_nearest_old_center(spark, sf001, earlier, new, job):
    got = job(spark, sf001)
    model = segments.SegmentModel.load(spark, f"{published_root(spark)}/model")
    assert np.allclose(model.moments.mean, earlier.mean(axis=0))
    want = nearest(scaled(new, earlier) @ model.pca.components[: model.n_components].T, model.centers)
    sizes = {r.cluster: r["count"] for r in got.groupBy("cluster").count().collect()}
    assert sizes == {int(c): int(n) for c, n in zip(*np.unique(want, return_counts=True))}
    assert got.select("id").distinct().count() == len(new)


def test_correlation_by_month(spark, sf001):
    trips = catalog.derived_trips(spark, sf001)
    found = {(r.month, r.v1, r.v2): r.correlation_score for r in catalog.correlation_by_month(spark, sf001).collect()}
    months = [r.month for r in trips.groupBy("month").count().where("count > 100").collect()]
    assert len(found) == 324 * trips.select("month").distinct().count()
    with np.errstate(all="ignore"):
        want = np.corrcoef(matrix(trips.where(F.col("month") == months[0]), CORRELATION_FEATURES), rowvar=False)
    for i, a in enumerate(CORRELATION_FEATURES):
        for j, b in enumerate(CORRELATION_FEATURES):
            assert i == j or np.isclose(found[months[0], a, b], want[i, j], atol=1e-9, equal_nan=True)


def test_row_ids_are_distinct_and_rows_unchanged(spark, sf001):
    rows, raw = catalog.assign_row_id(spark, sf001), catalog.raw_trips(spark, sf001)
    ids = rows.select("id").distinct()
    assert ids.count() == raw.count() and ids.where(F.length("id") != 36).isEmpty()
    assert rows.drop("id").exceptAll(raw).isEmpty()


def test_cluster_profiles_are_group_means(spark, sf001):
    trips = catalog.derived_trips(spark, sf001).select("pu_location", *CLUSTER_FEATURES).toPandas()
    want = trips.groupby(trips["pu_location"] % 5)[CLUSTER_FEATURES].mean()
    rows = catalog.cluster_profiles(spark, sf001).collect()
    assert sum(r.trips for r in rows) == len(trips) and len(rows) == 5
    for r in rows:
        assert np.allclose([r[f"mean_{f}"] for f in CLUSTER_FEATURES], want.loc[r.cluster].astype(float))


@pytest.mark.parametrize("job", [catalog.cluster_sample, catalog.cluster_sample_kmeans])
def test_samples_hold_at_most_1000_whole_trips_a_cluster_and_replace_the_published_one(spark, sf001, job):
    sample = job(spark, sf001)
    sizes = [r["count"] for r in sample.groupBy("cluster").count().collect()]
    assert len(sizes) == 5 and max(sizes) <= 1000
    assert sample.columns[0] == "id" and sample.columns[-1] == "cluster" and len(sample.columns) == 36
    published = catalog.warehouse(spark).read(spark, "cluster")
    assert published.exceptAll(sample).isEmpty() and published.count() == sample.count()


def test_every_trip_gets_one_label(spark, sf001, earlier):
    labels = catalog.cluster_trips(spark, sf001)
    vectors = catalog.trip_vectors(spark, sf001)
    assert labels.join(vectors, "id").count() == labels.count() == vectors.count()
    found = labels.join(vectors, "id").toPandas()
    x = np.stack(found["features"])
    centers = np.stack([x[found["cluster"] == c].mean(axis=0) for c in range(5)])
    assert (nearest(x, centers) == found["cluster"]).mean() > 0.98
    raw = catalog.cluster_raw_trips(spark, sf001)
    assert raw.select("id").distinct().count() == len(earlier) and raw.select("cluster").distinct().count() == 5


def test_unusual_trips_by_mahalanobis_distance(spark, sf001, earlier):
    apart = earlier - earlier.mean(axis=0)
    want = np.einsum("ij,jk,ik->i", apart, np.linalg.pinv(np.cov(earlier, rowvar=False)), apart)
    got = sorted(r.score for r in catalog.unusual_trips(spark, sf001).collect())
    assert np.allclose(got, np.sort(want[want > 29.588]), rtol=1e-6)


def test_distance_with_constant_features_and_few_trips(spark):
    """Against all components one by one; constant features and missing trips add nothing, a null feature leaves no distance."""
    x = np.random.default_rng(3).normal(5, 2, (40, 10)).round(3)
    x[:, 0], x[:, 4], x[:, 7] = 3.0, -1.0, x[:, 6] * 2 + 1
    types = ", ".join(f"{name} double" for name in CLUSTER_FEATURES)
    for rows, rank in ((x, 7), (x[:2], 1), (x[:1], 0), (x[:0], 0)):
        model = segments.fit_reduction(spark.createDataFrame(rows.tolist(), types))
        scores = np.nan_to_num((x - model.moments.mean) / np.where(model.moments.std > 0, model.moments.std, np.nan)) @ model.pca.components.T
        vary = model.pca.eigenvalues >= 1e-9
        assert vary.sum() == rank
        want = (scores[:, vary] ** 2 / model.pca.eigenvalues[vary]).sum(axis=1)
        assert np.allclose([r[0] for r in spark.createDataFrame(x.tolist(), types).select(model.distance()).collect()], want)
        gaps = [[*row[:9], None] for row in x.tolist()]
        assert {r[0] is None for r in spark.createDataFrame(gaps, types).select(model.distance()).collect()} == {rank > 0}


def test_filter_on_distance_is_compiled(spark, sf0001, tmp_path, capsys):
    """Java leaves methods of more than 8000 bytes uncompiled and interprets them for every trip."""
    catalog.derived_trips(spark, sf0001).write.parquet(f"{tmp_path}/trips")
    trips = spark.read.parquet(f"{tmp_path}/trips")
    segments.unusual_trips(trips, segments.fit_reduction(trips)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_feature_drift_against_sorted_arrays(spark, sf001, earlier, new):
    rows = {r.feature: r for r in catalog.feature_drift(spark, sf001).collect()}
    assert set(rows) == set(CLUSTER_FEATURES)
    for i, name in enumerate(CLUSTER_FEATURES):
        a, b = np.sort(earlier[:, i]), np.sort(new[:, i])
        at = np.union1d(a, b)
        gap = np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)
        assert np.isclose(rows[name].ks_statistic, np.abs(gap).max(), atol=1e-12)
        assert np.isclose(rows[name].earlier_mean, a.mean()) and np.isclose(rows[name].new_mean, b.mean())


def test_refit_from_summaries_equals_a_fit_on_all_trips(spark, sf001, earlier, new, tmp_path):
    both = np.vstack([earlier, new])
    rows = catalog.refit_from_summaries(spark, sf001).collect()
    assert len(rows) == 100
    eigenvalues, _ = np.linalg.eigh(np.nan_to_num(np.corrcoef(both, rowvar=False)))
    weights, scaler, shares = np.zeros((10, 10)), {}, {}
    for r in rows:
        weights[r.component - 1, CLUSTER_FEATURES.index(r.feature)] = r.loading
        scaler[r.feature], shares[r.component] = (r["mean"], r.stddev), r.explained_variance
    assert np.allclose([scaler[f] for f in CLUSTER_FEATURES], np.column_stack([both.mean(axis=0), both.std(axis=0, ddof=1)]))
    assert np.allclose([shares[i] for i in range(1, 11)], eigenvalues[::-1] / eigenvalues.sum(), atol=1e-9)
    assert np.allclose((scaled(both, both) @ weights.T).var(axis=0, ddof=1), eigenvalues[::-1], atol=1e-6)

    place = str(tmp_path / "summaries")  # a delivery that comes again, in another order
    for delivery, table in (("new", "yellow_trips_drift"), ("old", "yellow_trips"), ("new", "yellow_trips_drift")):
        segments.store_summary(catalog.derived_trips(spark, sf001, table), place, delivery)
    again = segments.refit(spark, place)
    assert np.allclose(again.pca.components, weights) and again.moments.count == len(both)


def test_readers_never_see_a_mix_of_versions(spark, sf0001):
    seen = {r.reader: tuple(r)[1:] for r in catalog.republish_while_read(spark, sf0001).collect()}
    old = catalog.derived_trips(spark, sf0001).count()
    both = old + catalog.new_month_trips(spark, sf0001).count()
    assert seen == {"before": (old,) * 3, "during": (old,) * 3, "after": (both,) * 3}


def test_cluster_sample_does_not_shuffle_all_trips(spark, tmp_path):
    trips = spark.range(50_000).select(F.format_string("trip-%08d", "id").alias("id"), F.col("id").alias("fare"))
    trips.write.parquet(f"{tmp_path}/trips")
    trips.select("id", (F.col("fare") % 4).cast("int").alias("cluster")).write.parquet(f"{tmp_path}/labels")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        sample = segments.cluster_sample(spark.read.parquet(f"{tmp_path}/trips"), spark.read.parquet(f"{tmp_path}/labels"), 5)
        assert "hashpartitioning" not in sample._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.fare, r.cluster) for r in sample.collect()) == [(i, i % 4) for i in range(20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_new_version_is_written_only_where_it_is_published(spark, tmp_path):
    for table, month in (("yellow_trips", 7), ("yellow_trips_drift", 8)):
        raw_month(spark, month, 9).write.parquet(f"{tmp_path}/{table}.parquet")
    runs = f"{checkpoint_root(spark)}/tripscope/republish_while_read/*/".removeprefix("file:")
    before = set(glob(runs))
    seen = {r.reader: tuple(r)[1:] for r in catalog.republish_while_read(spark, str(tmp_path)).collect()}
    assert seen == {"before": (9,) * 3, "during": (9,) * 3, "after": (18,) * 3}
    (run,) = set(glob(runs)) - before
    assert os.listdir(run) == ["published"]
