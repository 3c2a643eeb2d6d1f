"""Trip segmentation: correlate, standardize, reduce, sweep k, cluster, sample.

A ``SegmentModel`` holds everything fitted on earlier months -- feature
means and deviations, principal components, the number kept and the
k-means centers -- as small driver-side arrays.  It is saved as three tiny
tables that change together, and scoring new trips with it is a plain projection, usable
in batch and streaming queries alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import clustering, decomposition, sampling, stats
from tripscope.schema import CLUSTER_FEATURES, CORRELATION_FEATURES
from tripscope.sources.published import read_parts, read_version, replace_part, write_version
from tripscope.sources.sinks import saved, sink_parquet

#: The tables of a stored model.
MODEL = {
    "scaler": "feature string, position bigint, mean double, stddev double",
    "components": "component bigint, position bigint, loading double, eigenvalue double, kept boolean",
    "centers": "cluster int, center array<double>",
}


@dataclass(frozen=True)
class SegmentModel:
    """Scaler, components and (optionally) k-means centers fitted on earlier trips."""

    moments: stats.Moments
    pca: decomposition.PcaFit
    n_components: int
    centers: np.ndarray | None = None

    def reduce(self, trips: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
        """``keep`` columns and ``features``: the first n component scores."""
        return decomposition.project(trips, CLUSTER_FEATURES, self.moments, self.pca, self.n_components, keep)

    def scale(self, trips: DataFrame) -> DataFrame:
        """``scaled_features``: z-scores under the fitted means and deviations."""
        z = stats.standardize_columns(CLUSTER_FEATURES, self.moments.mean, self.moments.std)
        return trips.select(F.array(*z).alias("scaled_features"))

    def label(self, trips: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
        """``keep`` columns and ``cluster``: the nearest center of the reduced features."""
        if self.centers is None:
            raise ValueError("the model has no k-means centers")
        z = stats.standardize_columns(CLUSTER_FEATURES, self.moments.mean, self.moments.std)
        scores = decomposition.projection_columns(z, self.pca.components, self.n_components)
        idx, _ = clustering.nearest_center(F.array(*scores), self.centers)
        return trips.select(*keep, idx.alias("cluster"))

    def distance(self) -> Column:
        """Squared Mahalanobis distance of a trip from the mean of those the model was fitted on.

        Components that hardly vary (eigenvalue below 1e-9) are left out.  The
        others, scaled to equal variance, are turned until the first needs all
        features, the second all but one and so on; deviations are divided out in
        their weights.  No distance changes, but a filter, which evaluates the whole
        expression for each trip, gets one short enough for Java to compile.
        """
        std = np.where(np.isfinite(self.moments.std) & (self.moments.std > 0), self.moments.std, 0.0)
        apart = stats.standardize_columns(CLUSTER_FEATURES, self.moments.mean, np.sign(std))
        vary = self.pca.eigenvalues >= 1e-9
        whitened = self.pca.components[vary] / np.sqrt(self.pca.eigenvalues[vary])[:, None]
        turned = np.linalg.qr(whitened, mode="r") / np.where(std > 0, std, 1.0)
        scores = [decomposition.projection_columns(apart[k:], turned[k:, k:], 1)[0] for k in range(len(turned))]
        return reduce(add, [F.pow(s, F.lit(2.0)) for s in scores], F.lit(0.0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the scaler, components and centers at ``path`` together, so an earlier model never mixes in."""
        scaler = [
            (f, i + 1, float(m), float(s))
            for i, (f, m, s) in enumerate(zip(self.moments.features, self.moments.mean, self.moments.std))
        ]
        comps = [
            (k + 1, j + 1, float(self.pca.components[k, j]), float(self.pca.eigenvalues[k]), k < self.n_components)
            for k in range(self.pca.components.shape[0])
            for j in range(self.pca.components.shape[1])
        ]
        centers = [] if self.centers is None else [(i, [float(v) for v in c]) for i, c in enumerate(self.centers)]
        tables = {name: spark.createDataFrame(rows, MODEL[name]) for name, rows in zip(MODEL, (scaler, comps, centers))}
        write_version(tables, path).put_in_place()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """The model that was saved last at ``path``."""
        stored = {name: df.collect() for name, df in read_version(spark, path, list(MODEL)).items()}
        scaler = sorted(stored["scaler"], key=lambda r: r["position"])
        features = tuple(r["feature"] for r in scaler)
        d = len(features)
        moments = stats.Moments(
            features,
            0,
            np.array([r["mean"] for r in scaler]),
            np.array([r["stddev"] for r in scaler]),
            np.zeros((d, d)),
        )
        comps = np.zeros((d, d))
        eig = np.zeros(d)
        n = 0
        for r in stored["components"]:
            comps[r["component"] - 1, r["position"] - 1] = r["loading"]
            eig[r["component"] - 1] = r["eigenvalue"]
            if r["kept"]:
                n = max(n, r["component"])
        centers = np.array([r["center"] for r in sorted(stored["centers"], key=lambda r: r["cluster"])])
        return cls(moments, decomposition.PcaFit(features, comps, eig), n, centers if len(centers) else None)


def fit_reduction(trips: DataFrame, threshold: float = 0.9) -> SegmentModel:
    """Standardize the ten clustering features and fit principal components (one scan)."""
    return reduction_of(stats.feature_moments(trips, CLUSTER_FEATURES), threshold)


def reduction_of(moments: stats.Moments, threshold: float = 0.9) -> SegmentModel:
    """The principal components of features whose moments are known."""
    pca = decomposition.fit_pca(moments)
    n = decomposition.select_n_components(pca.cumulative_variance, threshold)
    return SegmentModel(moments, pca, n)


def store_summary(trips: DataFrame, place: str, delivery: str) -> None:
    """Keep what a later fit needs of one delivery of trips; the same delivery replaces its own summary."""
    replace_part(stats.co_moments(trips, CLUSTER_FEATURES), place, delivery)


def refit(spark: SparkSession, place: str, threshold: float = 0.9) -> SegmentModel:
    """The reduction of all deliveries together, from their stored summaries alone."""
    return reduction_of(stats.merged_moments(read_parts(spark, place), CLUSTER_FEATURES), threshold)


def model_table(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """One row for each component and feature of a reduction."""
    scaler = {f: (float(m), float(s)) for f, m, s in zip(model.moments.features, model.moments.mean, model.moments.std)}
    rows = [
        (k + 1, float(share), feature, *scaler[feature], float(loading))
        for k, share in enumerate(model.pca.explained_variance)
        for feature, loading in zip(model.pca.features, model.pca.components[k])
    ]
    return spark.createDataFrame(
        rows, "component bigint, explained_variance double, feature string, mean double, stddev double, loading double"
    )


def unusual_trips(trips: DataFrame, model: SegmentModel, limit: float = 29.588) -> DataFrame:
    """Trips whose combined features lie farther from the mean than ``limit``, with that ``score``.

    One in 1000 trips would exceed the default if the features were normally
    distributed.
    """
    return trips.select("id", *CLUSTER_FEATURES, model.distance().alias("score")).where(F.col("score") > limit)


def correlation_map(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The 18-feature Pearson correlation map as a long table (per ``by`` group)."""
    return stats.correlation_long(trips, CORRELATION_FEATURES, by)


def score_k_range(
    features: DataFrame,
    k_start: int = 2,
    k_end: int = 10,
    fraction: float = 0.001,
    seed: int = clustering.DEFAULT_SEED,
) -> DataFrame:
    """Elbow and silhouette table for k in [k_start, k_end] on one Bernoulli sample.

    Fails with a clear error when the sample holds fewer than ``k_end``
    distinct points.  The WCSS is that of the sample and is not scaled up.
    """
    sample = sampling.bernoulli_sample(features, fraction, "id", seed)
    shuffled = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = math.ceil(shuffled * min(1.0, fraction))
    return score_k_all(sample, k_start, k_end, seed, partitions)


def score_k_all(
    features: DataFrame,
    k_start: int = 2,
    k_end: int = 10,
    seed: int = clustering.DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Elbow and silhouette table for k in [k_start, k_end] on every row given."""
    rows = clustering.k_sweep(features, k_start, k_end, "features", seed, partitions=partitions)
    return features.sparkSession.createDataFrame(rows, "k bigint, wcss double, silhouette_score double")


def elbow_k(curve: list[tuple[int, float]]) -> int:
    """The k of a (k, wcss) curve lying farthest below the chord from its first to its last point.

    WCSS falls as k grows; the elbow is where adding clusters stops paying
    off.  Distances are measured on the curve scaled to the unit square.
    """
    pts = sorted(curve)
    if len(pts) < 3:
        return pts[0][0]
    (k0, w0), (k1, w1) = pts[0], pts[-1]
    span_w = (w0 - w1) or 1.0

    def gap(k: int, w: float) -> float:
        x = (k - k0) / (k1 - k0)
        y = (w - w1) / span_w
        return (1.0 - x) - y

    return max(pts, key=lambda p: (gap(*p), -p[0]))[0]


def choose_k(features: DataFrame, k_start: int = 2, k_end: int = 10, seed: int = clustering.DEFAULT_SEED) -> DataFrame:
    """The full-data k sweep with ``elbow`` marking the k chosen from the WCSS curve."""
    rows = clustering.k_sweep(features, k_start, k_end, "features", seed)
    best = elbow_k([(k, w) for k, w, _ in rows])
    return features.sparkSession.createDataFrame(
        [(k, w, sil, k == best) for k, w, sil in rows], "k bigint, wcss double, silhouette_score double, elbow boolean"
    )


def cluster_vectors(features: DataFrame, k: int = 5, seed: int = clustering.DEFAULT_SEED) -> tuple[np.ndarray, DataFrame]:
    """Fit k-means on all rows; return the centers and ``id, cluster`` labels."""
    fit = clustering.fit_kmeans(features, k, "features", seed)
    idx, _ = clustering.nearest_center(F.col("features"), fit.centers)
    return fit.centers, features.select("id", idx.alias("cluster"))


def segment_trips(trips: DataFrame, folder: str, k: int = 5) -> tuple[SegmentModel, DataFrame]:
    """The model fitted on stored trips, and their ``id, cluster`` labels, stored below ``folder``."""
    spark, model = trips.sparkSession, fit_reduction(trips)
    sink_parquet(model.reduce(trips), f"{folder}/pca_features")
    centers, labels = cluster_vectors(spark.read.parquet(f"{folder}/pca_features"), k)
    sink_parquet(labels, f"{folder}/clustered_data")
    return with_centers(model, centers), spark.read.parquet(f"{folder}/clustered_data")


def fit_segments(trips: DataFrame, k: int = 5) -> tuple[SegmentModel, DataFrame]:
    """The model fitted on stored trips, and their ``id, cluster`` labels; nothing is written."""
    model = fit_reduction(trips)
    centers = clustering.fit_kmeans(model.reduce(trips), k).centers
    model = with_centers(model, centers)
    return model, model.label(trips)


def with_centers(model: SegmentModel, centers: np.ndarray) -> SegmentModel:
    """The same reduction with k-means centers attached."""
    return replace(model, centers=centers)


def cluster_sample(trips: DataFrame, labels: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` full trip rows per cluster, those with the smallest ids.

    The top-n is taken on the narrow ``id, cluster`` labels first; the
    survivors, at most n per cluster, are stored and then joined to the wide trip
    rows.  Spark knows the size of a stored table, so it sends a small one to all
    tasks instead of shuffling every trip.
    ``trips`` must be a stored table: its ids are read on two branches.
    """
    kept = saved(sampling.top_n_per_group(labels.select("id", "cluster"), "cluster", "id", n), "cluster_sample")
    joined = trips.join(kept, "id")
    return joined.select("id", *[c for c in trips.columns if c != "id"], "cluster")


def cluster_profiles(trips: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Trips and the mean of each clustering feature per cluster, in original units."""
    return trips.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in CLUSTER_FEATURES],
    )
