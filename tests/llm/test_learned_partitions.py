"""Approximate search against brute force, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from tripscope.llm import learned_partitions

SCHEMA = "vec_id long, embedding array<float>, part string, score int"


def found_by_query(rows) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("block_rows", [16_384, 300])
def test_recall_and_exact_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(learned_partitions, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(learned_partitions, "LEAST_PART_ROWS", 200)
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(12, 16))[r.integers(0, 12, 4000)] + r.normal(0, 0.7, (4000, 16))).astype(np.float32).astype(float)
    vectors[500:1800] = vectors[100]  # a third are copies
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    found = found_by_query(learned_partitions.search_embeddings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert set(found) == set(range(0, 4000, 20)) and {len(f) for f in found.values()} == {20}
    hits = 0
    for q, near in found.items():
        scores = np.zeros(4000)
        for i in range(16):
            scores += vectors[:, i] * vectors[q, i]
        best = sorted((i for i in range(4000) if i != q), key=lambda i: (-scores[i], i))[:20]
        hits += len(set(best) & {i for i, _ in near})
        assert near == sorted(((i, scores[i]) for i, _ in near), key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 20 * len(found)


def test_few_odd_and_no_vectors(spark):
    assert learned_partitions.search_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 2.0]), (20, [1.0, 0.0]), (21, [3.0]), (22, [0.0, 0.0]), (23, None), (24, [None, 1.0]), (25, [float("inf"), 1.0]), (26, [])]
    rows = [(*row, None, None) for row in [*rows, (None, [1.0, 1.0]), rows[0]]]
    found = found_by_query(learned_partitions.search_embeddings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == {0: [(21, 3.0), (20, 1.0)], 20: [(21, 3.0), (0, 1.0)]}


def test_parts_are_balanced():
    r = np.random.default_rng(1)
    centers = r.normal(size=(4, 8)) * 4
    vectors = centers[r.integers(0, 4, 1200)] + r.normal(size=(1200, 8))
    part = learned_partitions.balanced_parts(learned_partitions.neighbour_graph(vectors, 10), 4, r)
    assert np.bincount(part, minlength=4).max() <= 1200 / 4 * 1.05 + 1
