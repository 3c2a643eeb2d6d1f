"""Approximate nearest neighbours by learned partitions.

A graph that joins each vector of a sample to its nearest ones is cut into parts
of about equal size with few edges between them.  A small network then learns
to tell from a vector in which parts its neighbours lie.  Every row is indexed
in its most probable part; a query goes to the most probable ones, and all rows
there are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import saved
from tripscope.llm.topk_search import matrix

SAMPLE_ROWS = 16_384
LEAST_PART_ROWS = 512
RECALL = 0.95
BLOCK_ROWS = 16_384
NEAR = 20


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The rows of the ``k`` largest inner products with each row, its own left out."""
    near = np.empty((len(vectors), k), np.int64)
    for begin in range(0, len(vectors), 512):
        scores = vectors[begin : begin + 512] @ vectors.T
        at = np.arange(len(scores))
        scores[at, begin + at] = -np.inf
        near[begin : begin + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def halved(near: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """A part for each row: halves of halves, cut at the median of a signal that the graph has smoothed."""
    part, found = np.zeros(len(near), np.int64), 1
    while found < parts:
        signal, inside = random.normal(size=len(near)), part[near] == part[:, None]
        for _ in range(30):
            signal = signal + (signal[near] * inside).sum(axis=1) / np.maximum(inside.sum(axis=1), 1)
            sizes = np.bincount(part, minlength=found)
            signal -= (np.bincount(part, signal, found) / np.maximum(sizes, 1))[part]
            signal /= signal.std() or 1.0
        place = np.empty(len(near), np.int64)
        place[np.lexsort((signal, part))] = np.arange(len(near))
        begins = np.cumsum(sizes) - sizes
        part, found = 2 * part + (place >= (begins + sizes // 2)[part]), 2 * found
    return part


def balanced_parts(near: np.ndarray, parts: int, random: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """A part for each row of the graph, none above 1.05 times the mean size, with few edges cut.

    In each round rows move to the part that most of their neighbours are in;
    where a part is full, those with the most neighbours there go first and the
    others take their next choice.
    """
    part, rows = halved(near, parts, random), np.repeat(np.arange(len(near)), near.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(near), parts))
        np.add.at(votes, (rows, part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), part[rows]), 1)
        votes[np.arange(len(near)), part] += 0.5
        choices, room = np.argsort(-votes, axis=1, kind="stable"), np.full(parts, int(len(near) / parts * 1.05) + 1)
        moved, left = part.copy(), np.arange(len(near))
        for choice in range(parts):
            wanted = choices[left, choice]
            order = np.lexsort((-votes[left, wanted], wanted))
            left, wanted = left[order], wanted[order]
            fits = np.arange(len(left)) - np.searchsorted(wanted, wanted) < room[wanted]
            moved[left[fits]] = wanted[fits]
            room -= np.bincount(wanted[fits], minlength=parts)
            left = left[~fits]
        if (moved == part).mean() > 0.995:
            return moved
        part = moved
    return part


class Router:
    """A network with one hidden layer that ranks the parts for a vector by how many of its neighbours they hold."""

    def __init__(self, vectors: np.ndarray, shares: np.ndarray, random: np.random.Generator, hidden: int = 128, epochs: int = 12):
        width, parts = vectors.shape[1], shares.shape[1]
        self.scale = 8 / (np.sqrt((vectors**2).sum(axis=1)).mean() or 1.0)
        self.weights = [
            random.normal(size=(width, hidden)) * np.sqrt(2 / max(width, 1)), np.zeros(hidden),
            random.normal(size=(hidden, parts)) * np.sqrt(1 / hidden), np.zeros(parts),
        ]
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(random.permutation(len(vectors)), len(vectors) // 256 + 1):
                x = vectors[rows] * self.scale
                inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                chances = np.exp((z := inner @ self.weights[2] + self.weights[3]) - z.max(axis=1, keepdims=True))
                error = (chances / chances.sum(axis=1, keepdims=True) - shares[rows]) / len(rows)
                back = error @ self.weights[2].T * (inner > 0)
                step += 1
                for w, g, m, s in zip(self.weights, (x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.003 * (1 - epoch / epochs) * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        inner = np.maximum(vectors * self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")


def learn(sample: np.ndarray, recall: float = RECALL, seed: int = 11) -> tuple[Router | None, int]:
    """A router fitted on the sample, and how many parts a query needs.

    An eighth of the sample is held out of the fit.  The number of parts is the
    smallest with which these rows find the share ``recall`` of their nearest
    neighbours among the others.  None if the sample is too small to be split.
    """
    random = np.random.default_rng(seed)
    sample = random.permutation(np.unique(sample, axis=0))
    held, rows = np.split(sample, [len(sample) // 8])
    parts = 1 << max(0, (len(sample) // LEAST_PART_ROWS).bit_length() - 1)
    if parts < 2:
        return None, 1
    near = neighbour_graph(rows, NEAR)
    part, shares = balanced_parts(near, parts, random), np.zeros((len(rows), parts))
    np.add.at(shares, (np.repeat(np.arange(len(rows)), NEAR), part[near].ravel()), 1 / (NEAR + 1))
    shares[np.arange(len(rows)), part] += 1 / (NEAR + 1)
    router = Router(rows, shares, random)
    place = np.argsort(router.ranked(held), axis=1)
    found = np.argpartition(-(held @ rows.T), NEAR - 1, axis=1)[:, :NEAR]
    needed = np.take_along_axis(place, router.ranked(rows)[:, 0][found], axis=1)
    return router, int(np.quantile(needed, recall, method="higher")) + 1


def _routes(router, width: int):
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ranked = router.value.ranked(doubles(rows["vector"], width)).astype(np.int32)
            yield pd.DataFrame(
                {
                    "vec_id": rows["vec_id"],
                    "vector": rows["vector"],
                    "part": ranked[:, 0],
                    "ranked": [r if asks else None for r, asks in zip(ranked, rows["asks"])],
                }
            )

    return route


def doubles(vectors, width: int) -> np.ndarray:
    """Vectors as rows of doubles, short ones filled up with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(list(vectors)).astype(float)
    return matrix(vectors, width, float)


def ranked_products(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, near: np.ndarray, k: int):
    """The ``k`` rows with the largest inner products, ties to the smaller id.

    ``near`` has the products as a matrix multiplication gives them.  Rounding
    there depends on a row's place, so whatever may belong to the best is summed
    again component by component.
    """
    near = np.where(ids == query_id, -np.inf, near)
    floor = np.partition(near, -k)[-k] if len(near) > k else -np.inf
    at = np.flatnonzero((near >= floor - 1e-9 * max(1.0, abs(floor)) if np.isfinite(floor) else near > -np.inf))
    scores = np.zeros(len(at))
    for i, x in enumerate(query):
        scores += rows[at, i] * x
    best = np.lexsort((ids[at], -scores))[:k]
    return ids[at][best], scores[best]


def _search_block(k: int, width: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(rows) and len(queries):
            ids, vectors = rows["vec_id"].to_numpy(), doubles(rows["vector"], width)
            for begin in range(0, len(queries), 256):
                asked = queries.iloc[begin : begin + 256]
                points = doubles(asked["vector"], width)
                for query_id, point, near in zip(asked["vec_id"], points, points @ vectors.T):
                    best, scores = ranked_products(ids, vectors, query_id, point, near, k)
                    found.append((np.full(len(best), query_id), best, scores))
        columns = [np.concatenate(c) if found else [] for c in (list(zip(*found)) or [()] * 3)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns))).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def _of_part(values: dict[int, int], parts: int, part: Column) -> Column:
    return F.element_at(F.array(*[F.lit(values.get(p, 0)) for p in range(parts)]), part + 1)


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` largest inner products for each query row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of double.  Rows with a
    null id or vector take no part; of rows that share an id the least vector
    stands for it.  The router is fitted on about ``SAMPLE_ROWS`` rows, all rows
    are indexed.  A query goes on to further parts until these hold ``k`` rows
    besides its own.  Large parts are searched in blocks, so a task holds at
    most about ``BLOCK_ROWS`` rows and as many queries.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    rows = saved(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "partition-vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < SAMPLE_ROWS
    sample = doubles([r["vector"] for r in rows.where(chosen).select("vector").toLocalIterator()], width)
    router, probes = learn(sample, recall)
    if router is None:
        parts, routed = 1, rows.withColumn("part", F.lit(0)).withColumn("ranked", F.when(is_query, F.array(F.lit(0))))
    else:
        parts = len(router.weights[3])
        schema = "vec_id long, vector array<double>, part int, ranked array<int>"
        asked = rows.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
        routed = asked.mapInPandas(_routes(spark.sparkContext.broadcast(router), width), schema)
    routed = saved(routed, "partition-index")

    held = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    size_before = F.aggregate(
        F.slice("ranked", 1, F.col("at")), F.lit(0).cast("long"), lambda sum, part: sum + _of_part(held, parts, part)
    )
    reached = routed.where("ranked IS NOT NULL").select("vec_id", "vector", "ranked", F.posexplode("ranked").alias("at", "probed"))
    reached = reached.where((F.col("at") < probes) | ((F.col("at") > 0) & (size_before <= k)))
    asking = {r["probed"]: r["count"] for r in reached.groupBy("probed").count().collect()}
    blocks, query_blocks = ({p: n // BLOCK_ROWS + 1 for p, n in sizes.items()} for sizes in (held, asking))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    at = lambda counts, part: F.greatest(_of_part(counts, parts, F.col(part)), F.lit(1))
    candidates = routed.select("vec_id", "vector", "part", own(at(blocks, "part")).alias("block"), every(at(query_blocks, "part")).alias("asked"))
    queries = reached.select(
        "vec_id", "vector", F.col("probed").alias("part"), every(at(blocks, "probed")).alias("block"), own(at(query_blocks, "probed")).alias("asked")
    )
    found = (
        candidates.groupBy("part", "block", "asked")
        .cogroup(queries.groupBy("part", "block", "asked"))
        .applyInPandas(_search_block(k, width), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_vector(embedding: Column) -> Column:
    """The vector as doubles; null if it is null, zero or has a null or non-finite component."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(values, unusable) & F.exists(values, lambda x: x != 0), values)


def search_embeddings(embeddings: DataFrame) -> DataFrame:
    """About the twenty largest inner products of every twentieth vector with all others."""
    vectors = embeddings.select("vec_id", usable_vector(F.col("embedding")).alias("vector"))
    return search(vectors, F.col("vec_id") % 20 == 0)
