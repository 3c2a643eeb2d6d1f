"""Exact top-k search by inner product with MaxScore pruning.

Vector components are the terms: each shard of vectors keeps one posting list
for each component.  For a query, the largest contribution that each list can
make bounds the score.  The lists with the smallest bounds, which together
cannot lift a vector to the k-th best score so far, are non-essential: only the
other lists are traversed, and vectors that can still compete are then looked
up in the non-essential ones, strongest first.  The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import saved

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 16_384
SEED_ROWS = 256


def matrix(vectors, width: int, kind: type = np.int64) -> np.ndarray:
    """Vectors as rows of numbers of one kind, short ones filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=kind)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_k(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of one shard for one query, the query's own row left out.

    ``vectors`` holds a posting list for each component: (components, rows).
    """
    bound = np.maximum(query * vectors.max(axis=1), query * vectors.min(axis=1))
    order = np.argsort(-bound, kind="stable")
    seeds = query @ vectors[:, :SEED_ROWS]
    seeds = seeds[ids[:SEED_ROWS] != query_id]
    floor = np.partition(seeds, -k)[-k] if len(seeds) >= k else None
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # the most that the lists from here on can add

    essential = len(order)
    if floor is not None:
        essential = int(np.argmax(rest < floor)) if (rest < floor).any() else len(order)
    lists = order[:essential]
    rows = np.flatnonzero(ids != query_id)
    scores = (query[lists] @ vectors[lists])[rows] if essential else np.zeros(len(rows), vectors.dtype)
    for i in range(essential, len(order), 4):
        if floor is not None:
            competing = scores + rest[i] >= floor
            rows, scores = rows[competing], scores[competing]
        lists = order[i : i + 4]
        scores = scores + query[lists] @ vectors[np.ix_(lists, rows)]
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]


def _search_shard(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(queries):
            width = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
            vectors, asked = matrix(candidates["vector"], width).T, matrix(queries["vector"], width)
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) * width
            if largest < 2**53:  # then doubles hold every partial sum exactly
                vectors, asked = vectors.astype(float), asked.astype(float)
            vectors, ids = np.ascontiguousarray(vectors), candidates["vec_id"].to_numpy()
            for query_id, query in zip(queries["vec_id"], asked):
                found, scores = top_k(ids, vectors, query_id, query, k)
                out["query_id"] += [query_id] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pd.DataFrame(out).astype("int64")

    return search


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products for each query row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of long.  Rows for which
    ``is_query`` holds are matched against all rows but their own; ties go to
    the smaller ``vec_id``.  Rows with a null id or vector take no part, and of
    rows that share an id the least vector stands for it.  Vectors are dealt to
    shards and queries to blocks of at most about 16,384 rows each, so a task
    holds one of either, however many there are.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    rows = saved(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-vectors")
    queries = rows.where(is_query)
    shards, blocks = rows.count() // SHARD_ROWS + 1, queries.count() // QUERY_BLOCK_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = rows.select("vec_id", "vector", own(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", every(shards).alias("shard"), own(blocks).alias("block"))
    found = (
        candidates.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(_search_shard(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embedding: Column) -> Column:
    """Each component x as floor(1024 x); null if the vector or a component is null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(values, unusable), F.transform(values, lambda x: F.floor(x * 1024)))


def search_embeddings(embeddings: DataFrame) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = embeddings.select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return search(vectors, F.col("vec_id") % 100 == 0)
