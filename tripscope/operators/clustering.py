"""k-means fitting, nearest-center assignment, WCSS and silhouette.

Fitting starts from the best of several runs on a bounded set of points and
then moves the centers by aggregations over all rows; besides that set, only
sums for each center reach the driver.  The points are packed into blocks of
plain numbers once, which every scan hands to NumPy as they are; fits for several
k share each scan.  Assignment, WCSS and the silhouette of
given labels are column expressions with the centers as literals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
SEEDING_POINTS = 10_000


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "vector") -> DataFrame:
    """Pack ordered numeric columns into an MLlib vector column (a null is an error).

    For MLlib estimators that want a ``VectorUDT`` input; the jobs here keep
    features as ``array<double>`` and convert only at the MLlib boundary.
    """
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def squared_distance(x: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance of array column ``x`` to a literal point."""
    acc = None
    for i, c in enumerate(center):
        diff = x.getItem(i) - F.lit(float(c))
        term = diff * diff
        acc = term if acc is None else acc + term
    return acc


def nearest_center(x: Column, centers: np.ndarray) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest center; ties go to the lower index."""
    dists = F.array(*[squared_distance(x, c) for c in centers])
    best = F.array_min(dists)
    idx = F.coalesce(F.array_position(dists, best), F.lit(len(centers))) - 1  # the last for a row without features
    return idx.cast("int"), best


def assign_to_centers(df: DataFrame, centers: np.ndarray, col: str = "features", keep: Sequence[str] = ("id",)) -> DataFrame:
    """Label every row with its nearest center and the squared distance to it."""
    idx, dist = nearest_center(F.col(col), centers)
    return df.select(*keep, idx.alias("cluster"), dist.alias("sq_distance"))


def wcss(df: DataFrame, centers: np.ndarray, col: str = "features") -> tuple[int, float]:
    """Row count and sum of squared distances to the nearest center (a sum, not a mean)."""
    _, dist = nearest_center(F.col(col), centers)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(dist).alias("wcss")).first()
    return int(row["rows"]), float(row["wcss"] or 0.0)


def silhouette(df: DataFrame, col: str = "features", cluster: str = "cluster") -> float:
    """Mean silhouette under squared Euclidean distance, in two passes.

    For squared Euclidean distance the mean distance from ``x`` to the rows of
    cluster C is ``||x||^2 - 2 x.S_C / n_C + Q_C / n_C``, with ``S_C`` the sum
    and ``Q_C`` the summed squared norms of C.  A first aggregation gets
    ``n_C, S_C, Q_C`` per cluster (k rows); the second computes each row's
    mean distances to all clusters as one array, then its silhouette.  ``a``
    excludes the row itself (factor ``n_A / (n_A - 1)``); a one-row cluster
    scores 0; ``b`` ranges over the other non-empty clusters.
    """
    first = df.select(F.size(F.col(col)).alias("d")).limit(1).collect()
    if not first:
        raise ValueError("silhouette of an empty table")
    d = int(first[0]["d"])
    x = F.col(col)
    norm = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    stats = (
        df.groupBy(F.col(cluster).alias("c"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(norm).alias("q"),
            *[F.sum(x.getItem(i)).alias(f"s{i}") for i in range(d)],
        )
        .collect()
    )
    clusters = sorted(stats, key=lambda r: r["c"])
    if len(clusters) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    labels = [r["c"] for r in clusters]
    sizes = [int(r["n"]) for r in clusters]
    means = []
    for r in clusters:
        n = float(r["n"])
        dot = None
        for i in range(d):
            t = x.getItem(i) * F.lit(float(r[f"s{i}"]) / n)
            dot = t if dot is None else dot + t
        means.append(F.col("_norm") - F.lit(2.0) * dot + F.lit(float(r["q"]) / n))
    pos = None
    for k, lab in enumerate(labels):
        pos = F.when(F.col(cluster) == F.lit(lab), F.lit(k)) if pos is None else pos.when(F.col(cluster) == F.lit(lab), F.lit(k))
    scored = (
        df.select(x, F.col(cluster), norm.alias("_norm"))
        .select(F.array(*means).alias("_md"), pos.alias("_p"))
        .select(
            "_md",
            "_p",
            F.element_at(F.array(*[F.lit(n) for n in sizes]), F.col("_p") + 1).alias("_n"),
        )
    )
    own = F.element_at(F.col("_md"), F.col("_p") + 1)
    n_own = F.col("_n").cast("double")
    a = own * n_own / F.greatest(n_own - F.lit(1.0), F.lit(1.0))
    b = F.array_min(F.filter(F.col("_md"), lambda v, i: i != F.col("_p")))
    s = (
        F.when(F.col("_n") == 1, F.lit(0.0))
        .when(a < b, F.lit(1.0) - a / b)
        .when(a > b, b / a - F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return float(scored.select(F.avg(s).alias("s")).first()["s"])


def prepared(df: DataFrame, col: str = "features", partitions: int | None = None) -> DataFrame:
    """Only ``col``, as every iteration reads it; dealt anew in ``partitions`` equal parts if asked for."""
    rows = df.select(col)
    return rows.repartition(partitions) if partitions else rows


def packed(rows: DataFrame, col: str = "features") -> DataFrame:
    """The points of ``rows`` in blocks, one for each Arrow batch: their number and all components one after another."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array([len(points)]), pa.array([points.tobytes()], pa.binary())], names=["rows", "points"])

    return rows.select(col).mapInArrow(pack, "rows long, points binary")


def block_points(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The points of each block, one row a point."""
    for batch in batches:
        for rows, points in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield np.frombuffer(points.as_buffer()).reshape(rows, -1)


def unpacked(blocks: DataFrame, col: str = "features") -> DataFrame:
    """The points of ``packed`` blocks as rows again."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in block_points(batches):
            ends = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, points.ravel())], names=[col])

    return blocks.mapInArrow(unpack, f"`{col}` array<double>")


@dataclass(frozen=True)
class KMeansFit:
    """Centers in sorted order, the summed squared distances at the last step, and the steps taken."""

    centers: np.ndarray
    training_cost: float
    iterations: int


def seeding_points(rows: DataFrame, col: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``SEEDING_POINTS`` distinct points, in sorted order, and how many rows have each.

    Points are chosen by a hash of their values, so neither storage nor the
    number of partitions matters; if there are no more, all are taken.
    """
    distinct = rows.agg(F.approx_count_distinct(col)).first()[0]
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(max(1, distinct))) < SEEDING_POINTS)
    found = chosen.groupBy(col).count().collect()
    points = np.array([r[0] for r in found], dtype=float).reshape(len(found), -1)
    order = np.lexsort(points.T[::-1]) if len(found) else np.zeros(0, int)
    return points[order], np.array([r[1] for r in found], dtype=float)[order]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every center."""
    return sum((x[:, None] - c) ** 2 for x, c in zip(points.T, centers.T))


def starting_centers(points: np.ndarray, weights: np.ndarray, k: int, seed: int, starts: int = 8) -> np.ndarray:
    """The best of several k-means runs on weighted points; fewer than ``k`` centers only if there are fewer points.

    Each run draws its centers in turn, with a chance in proportion to weight
    and squared distance from those drawn before.
    """
    if len(points) <= k:
        return points
    random = np.random.default_rng(seed)
    best, lowest = points[:k], np.inf
    for _ in range(starts):
        centers = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < k:
            away = weights * squared_distances(points, centers).min(axis=1)
            centers = np.vstack([centers, points[random.choice(len(points), p=away / away.sum())]])
        cost = np.inf
        for _ in range(30):
            distance, before = squared_distances(points, centers), cost
            label, cost = distance.argmin(axis=1), float(weights @ distance.min(axis=1))
            if cost >= before * (1 - 1e-9):
                break
            held = np.bincount(label, weights, k)
            sums = np.stack([np.bincount(label, weights * x, k) for x in points.T], axis=1)
            centers = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-300)[:, None], centers)
        if cost < lowest:
            best, lowest = centers, cost
    return best


def cluster_sums(
    blocks: DataFrame, sets: Sequence[np.ndarray], width: int, measure: Callable[[int, np.ndarray, np.ndarray, np.ndarray], list]
) -> list[np.ndarray]:
    """For each set of centers, the ``width`` figures of ``measure`` summed over the points nearest to each center.

    ``measure`` gets the number of the set, points, their squared distances to
    its centers and the nearest center (on a tie the first).  One scan serves
    all sets; every task sends one row a center.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centers), width)) for centers in sets]
        for points in block_points(batches):
            for i, centers in enumerate(sets):
                distance = squared_distances(points, centers)
                label = distance.argmin(axis=1)
                sums[i] += np.stack([np.bincount(label, v, len(centers)) for v in measure(i, points, distance, label)], axis=1)
        found = [(i, c, *row) for i, part in enumerate(sums) for c, row in enumerate(part.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names=names)

    figures = [f"f{i}" for i in range(width)]
    names = ["fit", "cluster", *figures]
    parts = blocks.mapInArrow(partial, "fit long, cluster long, " + ", ".join(f"{f} double" for f in figures))
    out = [np.zeros((len(centers), width)) for centers in sets]
    for r in parts.groupBy("fit", "cluster").agg(*[F.sum(f).alias(f) for f in figures]).collect():
        out[r["fit"]][r["cluster"]] = r[2:]
    return out


def cluster_figures(blocks: DataFrame, sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each set of centers and each center: its points, their squared distances, squared norms and components, summed."""

    def measure(_: int, points: np.ndarray, distance: np.ndarray, label: np.ndarray) -> list:
        return [np.ones(len(points)), distance.min(axis=1), (points**2).sum(axis=1), *points.T]

    return cluster_sums(blocks, sets, 3 + sets[0].shape[1], measure)


def silhouettes(blocks: DataFrame, sets: Sequence[np.ndarray], figures: Sequence[np.ndarray]) -> list[float]:
    """For each set of centers, the mean ``silhouette`` of the points labelled with their nearest center."""
    if any((f[:, 0] > 0).sum() < 2 for f in figures):
        raise ValueError("silhouette needs at least two non-empty clusters")

    def measure(i: int, points: np.ndarray, distance: np.ndarray, label: np.ndarray) -> list:
        size, norms, sums = figures[i][:, 0], figures[i][:, 2], figures[i][:, 3:]
        held = np.maximum(size, 1.0)
        apart = (points**2).sum(axis=1)[:, None] - 2.0 * points @ (sums / held[:, None]).T + norms / held
        each, own = np.arange(len(points)), size[label]
        a = apart[each, label] * own / np.maximum(own - 1.0, 1.0)
        apart[:, size == 0] = np.inf
        apart[each, label] = np.inf
        b = apart.min(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            return [np.select([own == 1, a < b, a > b], [0.0, 1.0 - a / b, b / a - 1.0], 0.0)]

    return [float(s.sum() / f[:, 0].sum()) for s, f in zip(cluster_sums(blocks, sets, 1, measure), figures)]


def moved_together(blocks: DataFrame, sets: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """For each set of centers: the mean of the points nearest to each, and the sum of squared distances to those given.

    A center without points moves to one of the points that are farthest from their own.
    """
    out = []
    for centers, found in zip(sets, cluster_figures(blocks, sets)):
        held = found[:, 0] > 0
        moved = np.where(held[:, None], found[:, 3:] / np.maximum(found[:, :1], 1.0), centers)
        if not held.all():
            far = unpacked(blocks, "point").select("point", nearest_center(F.col("point"), centers)[1].alias("distance"))
            farthest = far.orderBy(F.col("distance").desc(), "point").select("point").limit(int((~held).sum())).collect()
            for cluster, row in zip(np.flatnonzero(~held), farthest):
                moved[cluster] = row["point"]
        out.append((moved, float(found[:, 1].sum())))
    return out


def moved_centers(rows: DataFrame, centers: np.ndarray, col: str = "features") -> tuple[np.ndarray, float]:
    """``moved_together`` for one set of centers and rows that are not packed."""
    return moved_together(packed(rows, col), [centers])[0]


def fit_kmeans(
    df: DataFrame,
    k: int,
    col: str = "features",
    seed: int | None = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> KMeansFit:
    """Euclidean k-means on an array column; centers sorted so labels are repeatable.

    The packed points are persisted (memory and disk) for the iterations and
    released afterwards; a lost block is recomputed from lineage.
    """
    blocks = packed(prepared(df, col), col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_packed(blocks, k, seed, max_iter, tol)
    finally:
        blocks.unpersist()


def fit_packed(blocks: DataFrame, k: int, seed: int | None = DEFAULT_SEED, max_iter: int = 20, tol: float = 1e-4) -> KMeansFit:
    """k-means on ``packed`` points that the caller has persisted."""
    return fit_together(blocks, [k], seed, max_iter, tol)[0]


def fit_together(
    blocks: DataFrame, ks: Sequence[int], seed: int | None = DEFAULT_SEED, max_iter: int = 20, tol: float = 1e-4
) -> list[KMeansFit]:
    """k-means for every k of ``ks``, each as if fitted alone.

    Each step is one scan for all fits that still move.  It shuffles one row a
    center and partition, so equal vectors are as good as any others.
    """
    if min(ks) < 2:
        raise ValueError("k-means needs k >= 2")
    seed = DEFAULT_SEED if seed is None else seed
    points = seeding_points(unpacked(blocks), "features", seed)
    if not len(points[0]):
        raise ValueError("k-means needs at least one row")
    centers = [starting_centers(*points, k, seed) for k in ks]
    costs, steps, moving = [0.0] * len(ks), [0] * len(ks), list(range(len(ks)))
    for step in range(1, max_iter + 1):
        before = [centers[i] for i in moving]
        for i, old, (new, cost) in zip(list(moving), before, moved_together(blocks, before)):
            centers[i], costs[i], steps[i] = new, cost, step
            if ((new - old) ** 2).sum(axis=1).max() <= tol**2:
                moving.remove(i)
        if not moving:
            break
    return [KMeansFit(c[np.lexsort(c.T[::-1])], cost, step) for c, cost, step in zip(centers, costs, steps)]


def label_agreement(df: DataFrame, k: int, seeds: Sequence[int], partitions: Sequence[int], col: str = "features") -> list[tuple]:
    """How far k-means labels agree between runs with other seeds and partitionings.

    One tuple for each pair of runs: seed and partitions of both, the pairs of
    rows that share a cluster in the first, in the second and in both, and the
    adjusted Rand index.  Rows are counted by their labels in all runs at once;
    the driver gets that table of at most ``k ** runs`` counts.
    """
    fits = {}
    for parts in partitions:
        blocks = packed(prepared(df, col, parts), col).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fits |= {(seed, parts): fit_packed(blocks, k, seed) for seed in seeds}
        finally:
            blocks.unpersist()
    runs = sorted(fits)
    labels = [nearest_center(F.col(col), fits[run].centers)[0].alias(f"run{i}") for i, run in enumerate(runs)]
    table = df.select(*labels).groupBy(*[f"run{i}" for i in range(len(runs))]).count().collect()

    def together(*at: int) -> int:
        sizes = Counter()
        for row in table:
            sizes[tuple(row[i] for i in at)] += row["count"]
        return sum(n * (n - 1) // 2 for n in sizes.values())

    every, out = together(), []
    for a, b in combinations(range(len(runs)), 2):
        in_a, in_b, in_both = together(a), together(b), together(a, b)
        expected = in_a * in_b / every if every else 0.0
        room = (in_a + in_b) / 2 - expected
        out.append((*runs[a], *runs[b], in_a, in_b, in_both, (in_both - expected) / room if room else 1.0))
    return out


def distinct_points_at_least(rows: DataFrame, n: int, col: str = "features") -> bool:
    """Whether ``col`` holds at least ``n`` distinct points."""
    return len(rows.select(col).distinct().limit(n).collect()) >= n


def k_sweep(
    df: DataFrame,
    k_start: int,
    k_end: int,
    col: str = "features",
    seed: int | None = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
    partitions: int | None = None,
) -> list[tuple[int, float, float]]:
    """(k, wcss, silhouette) for every k from ``k_start`` to ``k_end`` inclusive, on the same rows.

    All fits share one persisted copy of the points, in ``partitions`` parts if given, and every scan of it.
    WCSS is recomputed on the final centers; the silhouette uses the
    nearest-final-center labels.
    """
    blocks = packed(prepared(df, col, partitions), col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not distinct_points_at_least(unpacked(blocks), k_end):
            raise ValueError(
                f"the rows hold fewer than k_end={k_end} distinct points; "
                "use a larger sample fraction or more data"
            )

        ks = list(range(k_start, k_end + 1))
        sets = [fit.centers for fit in fit_together(blocks, ks, seed, max_iter, tol)]
        figures = cluster_figures(blocks, sets)
        return [(k, float(f[:, 1].sum()), s) for k, f, s in zip(ks, figures, silhouettes(blocks, sets, figures))]
    finally:
        blocks.unpersist()
