"""Density segments against a plain version that compares all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tripscope.operators import density
from tripscope.operators.density import density_segments
from tripscope.plans import catalog

SCHEMA = "id string, features array<double>"


def plain_segments(rows, least=10):
    """``{id: segment}`` from all distances."""
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows])
    apart = np.stack([((x - v) ** 2).sum(axis=1) for v in x])
    near = apart <= 1 + 1e-9
    dense = near.sum(axis=1) >= least
    segment = {}
    for start in sorted(np.flatnonzero(dense), key=lambda i: ids[i]):
        todo = [] if start in segment else [start]
        while todo:
            i = todo.pop()
            if i not in segment:
                segment[i] = ids[start]
                todo += [j for j in np.flatnonzero(near[i] & dense) if j not in segment]
    out = {ids[i]: name for i, name in segment.items()}
    for i in np.flatnonzero(~dense):
        around = np.flatnonzero(near[i] & dense)
        out[ids[i]] = segment[min(around, key=lambda j: (apart[i, j], ids[j]))] if len(around) else None
    return out


def found(df):
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: r.segment for r in rows}


def test_all_trip_vectors(spark, sf001):
    rows = [tuple(r) for r in catalog.trip_vectors(spark, sf001).select("id", "features").collect()]
    want = plain_segments(rows)
    assert len(set(want.values())) > 2
    assert found(catalog.density_segments(spark, sf001)) == want


@pytest.mark.parametrize("size", [1, 2, 3])
def test_crowded_places_chains_and_copies(spark, size):
    """Two crowds just within or beyond reach of each other, a chain, single trips and copies of one."""
    rng = np.random.default_rng(size)
    step = np.eye(size)[0]
    crowds = [rng.uniform(0, 0.3, (150, size)) + step * at for at in (0.0, 1.25, 2.6, 20.0)]
    loose = rng.uniform(-3, 8, (60, size))
    chain = np.repeat(np.arange(30, 36)[:, None] * step, 5, axis=0)
    x = np.concatenate([*crowds, loose, chain, np.repeat(50 * step[None], 10, axis=0), 60 * step[None]])
    rows = [(f"t{i:04d}", v.tolist()) for i, v in zip(rng.permutation(len(x)), x)]
    assert found(density_segments(spark.createDataFrame(rows, SCHEMA))) == plain_segments(rows)


def test_unusable_features_and_empty_tables(spark):
    rows = [("a", None), ("b", [1.0, None]), ("c", [float("nan"), 0.0]), ("d", [float("inf"), 0.0])]
    noise = dict.fromkeys("abcd")
    assert found(density_segments(spark.createDataFrame(rows, SCHEMA))) == noise
    close = [(f"e{i}", [0.0, i / 100]) for i in range(10)]
    assert found(density_segments(spark.createDataFrame(rows + close, SCHEMA))) == noise | {i: "e0" for i, _ in close}
    assert found(density_segments(spark.createDataFrame([], SCHEMA))) == {}


def test_no_side_of_a_join_is_sent_whole(spark, capsys):
    rows = [(f"e{i}", [0.0, i / 100]) for i in range(12)]
    density_segments(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_vectors_with_enough_neighbours_in_their_cell_are_not_sent_to_others(spark, monkeypatch):
    """Four small groups of one cell that only together make their vectors dense, and a single vector."""
    sizes, saved = {}, density.saved

    def counted(df, job):
        table = saved(df, job)
        sizes[job] = table.count()
        return table

    monkeypatch.setattr(density, "saved", counted)
    places = [(x + i / 100, y) for x in (0.1, 0.6) for y in (0.1, 0.6) for i in range(3)]
    rows = [(f"t{i:02d}", list(v)) for i, v in enumerate([*places, (5.5, 5.5)])]
    assert found(density_segments(spark.createDataFrame(rows, SCHEMA))) == plain_segments(rows)
    assert sizes["density-queries"] == 1
