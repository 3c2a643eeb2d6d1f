"""k-means fitting, nearest-center labels, WCSS and silhouette."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators import clustering
from tripscope.plans import catalog, segments

BLOBS = [("a", [0.0, 0.0]), ("b", [0.0, 2.0]), ("c", [10.0, 0.0]), ("d", [10.0, 2.0])]


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    s = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(1 - a / b if a < b else (b / a - 1 if a > b else 0.0))
    return float(np.mean(s))


def test_two_blobs(spark):
    df = spark.createDataFrame(BLOBS, "id string, features array<double>")
    fit = clustering.fit_kmeans(df, 2)
    assert np.allclose(fit.centers, [[0.0, 1.0], [10.0, 1.0]])
    assert clustering.wcss(df, fit.centers) == (4, 4.0)
    idx, _ = clustering.nearest_center(F.col("features"), fit.centers)
    labelled = df.select("features", idx.alias("cluster"))
    assert abs(clustering.silhouette(labelled) - (1 - 4 / 102)) < 1e-12


def test_silhouette_matches_brute_force_with_a_singleton(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (20, 3)), rng.normal(4, 1, (15, 3)), [[20.0, 20.0, 20.0]]])
    labels = np.array([0] * 20 + [1] * 15 + [2])
    labels[3] = 1
    df = spark.createDataFrame([([float(v) for v in r], int(c)) for r, c in zip(x, labels)], "features array<double>, cluster int")
    assert abs(clustering.silhouette(df) - brute_silhouette(x, labels)) < 1e-9


def test_ties_go_to_the_lower_index(spark):
    df = spark.createDataFrame([("t", [0.0, 0.0]), ("u", [1.0, 0.0])], "id string, features array<double>")
    centers = np.array([[1.0, 0.0], [-1.0, 0.0], [3.0, 0.0]])
    rows = {r.id: (r.cluster, r.sq_distance) for r in clustering.assign_to_centers(df, centers).collect()}
    assert rows == {"t": (0, 1.0), "u": (0, 0.0)}


def test_kmeans_laws_on_trip_vectors(spark, sf001):
    vecs = catalog.trip_vectors(spark, sf001)
    centers, labels = segments.cluster_vectors(vecs, 5)
    pdf = vecs.join(labels, "id").toPandas()
    x = np.array(pdf["features"].tolist())
    lab = pdf["cluster"].to_numpy()
    assert len(pdf) == vecs.count() and set(lab) == set(range(5))
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9)
    sizes = catalog.kmeans_fit(spark, sf001).collect()
    assert sum(r["size"] for r in sizes) == len(pdf) and all(r["size"] > 0 for r in sizes)


def test_k_sweep_rows(spark, sf001):
    rows = catalog.score_k_full(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    assert all(r.wcss >= 0 and -1 <= r.silhouette_score <= 1 for r in rows)


def test_sample_sweep_needs_enough_points(spark, sf001):
    with pytest.raises(ValueError, match="distinct points"):
        catalog.score_k_range(spark, sf001)


def test_wcss_for_given_centers_matches_numpy(spark, sf001):
    row = catalog.wcss_for_centers(spark, sf001).first()
    x = np.array([r[0] for r in catalog.trip_vectors(spark, sf001).select("features").collect()])
    c = np.array(catalog.GIVEN_CENTERS)
    want = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum()
    assert row["rows"] == len(x) and abs(row["wcss"] - want) < 1e-6 * want


def test_assemble_vector_keeps_column_order(spark):
    df = spark.createDataFrame([(1.0, 2, 3.5)], "a double, b bigint, c double")
    v = clustering.assemble_vector(df, ["c", "a", "b"]).first().vector
    assert list(v) == [3.5, 1.0, 2.0]


def test_elbow_of_a_wcss_curve():
    curve = [(2, 100.0), (3, 40.0), (4, 30.0), (5, 25.0), (6, 22.0), (7, 20.0)]
    assert segments.elbow_k(curve) == 3
    assert segments.elbow_k([(2, 10.0), (3, 9.0)]) == 2


def test_choose_k_marks_one_elbow(spark, sf001):
    rows = catalog.choose_k_elbow(spark, sf001).collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.k)] == list(range(2, 11))
    assert sum(r.elbow for r in rows) == 1


def test_centers_do_not_depend_on_how_the_input_is_stored(spark):
    rng = np.random.default_rng(8)
    rows = [(rng.normal(c, 1.0, 3).tolist(),) for c in (0, 6, 12) for _ in range(200)]
    df = spark.createDataFrame(rows, "features array<double>")
    one, many = clustering.fit_kmeans(df.coalesce(1), 4), clustering.fit_kmeans(df.repartition(16), 4)
    assert np.allclose(one.centers, many.centers)


def test_centers_do_not_depend_on_the_number_of_shuffle_partitions(spark, sf001):
    vectors, before, fits = catalog.trip_vectors(spark, sf001), spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("4", "8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fits.append(clustering.fit_kmeans(vectors, 5).centers)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert np.allclose(fits[0], fits[1]) and np.allclose(fits[0], fits[2])


def test_a_vector_in_a_third_of_the_rows_stays_where_it_is(spark):
    rng = np.random.default_rng(5)
    points = [([1.0, 1.0],) if i % 3 == 0 else (rng.normal(0, 3, 2).tolist(),) for i in range(9000)]
    rows = clustering.prepared(spark.createDataFrame(points, "features array<double>").repartition(8), partitions=8)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 1.2 * min(sizes)
    centers, cost = clustering.moved_centers(rows, np.array([[1.0, 1.0], [-3.0, 0.0]]))
    x = np.array([p[0] for p in points])
    near = ((x[:, None] - [[1.0, 1.0], [-3.0, 0.0]]) ** 2).sum(axis=2)
    assert np.allclose(centers, [x[near.argmin(axis=1) == c].mean(axis=0) for c in (0, 1)]) and np.isclose(cost, near.min(axis=1).sum())


def test_a_center_without_rows_moves_to_a_farthest_row(spark):
    df = spark.createDataFrame(BLOBS, "id string, features array<double>")
    centers, _ = clustering.moved_centers(df, np.array([[0.0, 1.0], [500.0, 500.0]]))
    assert centers[1].tolist() == [10.0, 0.0]


def test_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame([([1.0],), ([1.0],), ([4.0],)], "features array<double>")
    assert clustering.fit_kmeans(df, 5).centers.tolist() == [[1.0], [4.0]]


def test_label_agreement_counts_pairs_and_is_one_for_clear_clusters(spark):
    points = [(i, [float(100 * (i % 3)), float(i % 2)]) for i in range(60)]
    rows = clustering.label_agreement(spark.createDataFrame(points, "id int, features array<double>"), 3, (1, 2), (2, 4))
    assert [r[:4] for r in rows][0] == (1, 2, 1, 4) and len(rows) == 6
    for *_, in_a, in_b, in_both, index in rows:
        assert in_both <= min(in_a, in_b) and index <= 1.0
        if in_a == in_b == in_both:
            assert index == 1.0


def test_fits_for_several_k_share_each_scan_and_equal_single_fits(spark, monkeypatch):
    rng = np.random.default_rng(6)
    points = [(rng.normal(c, 1.0, 3).tolist(),) for c in (0, 5, 11, 30) for _ in range(100)]
    df, scans = spark.createDataFrame(points, "features array<double>"), []
    count = clustering.cluster_sums
    monkeypatch.setattr(clustering, "cluster_sums", lambda *a: scans.append(1) or count(*a))
    rows = clustering.k_sweep(df, 2, 5)
    assert len(scans) <= 22
    for k, cost, score in rows:
        centers = clustering.fit_kmeans(df, k).centers
        labelled = df.select("features", clustering.nearest_center(F.col("features"), centers)[0].alias("cluster"))
        assert np.isclose(cost, clustering.wcss(df, centers)[1]) and np.isclose(score, clustering.silhouette(labelled))


def test_packed_points_come_back_unchanged(spark):
    points = [[0.1 * i, -1.0 / (i + 1), 1e300] for i in range(1000)]
    rows = spark.createDataFrame([(p,) for p in points], "features array<double>").repartition(3)
    blocks = clustering.packed(rows)
    assert blocks.count() == 3
    assert sorted(r.features for r in clustering.unpacked(blocks).collect()) == sorted(points)
