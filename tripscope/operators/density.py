"""Segments of any number and shape, found where vectors lie close together.

Vectors are sorted into a grid whose cells are refined only where a distance is
still in doubt.  A cell keeps the smallest box around its vectors.  Two boxes
that lie within the radius as a whole, or beyond it as a whole, settle all
their vectors at once, so a crowded place costs no more than a few boxes.
Lengths are in units of the radius.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.operators.graph import connected_components
from tripscope.sources.sinks import saved

REACH = 1 + 1e-9  # squared; leaves room for rounding
FEW = 16  # cells with at most so many different vectors split into single ones
STEP = 2  # other cells split into parts with 2**-STEP of their side


def _cell(size: int, level: int) -> Column:
    """The cell of vector ``x`` in the grid of side ``2**-level``."""
    return F.array(*[F.floor(F.col("x")[i] * 2.0**level) for i in range(size)])


def _joined_by_key(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that sends neither side to all executors.

    Boxes and lists of near cells take many times more memory than their files
    do, so sizes reckoned from the files would let them fill the driver.
    """
    return left.join(right.hint("merge"), on, how)


def _next_to(cells: DataFrame, cell: str, size: int, level: int) -> DataFrame:
    """``cells`` with ``next``: the cell itself and those around it that lie within reach as a whole.

    Only cells at most one step away on at most three axes are taken.
    """
    steps = [s for s in product((0, 1, -1), repeat=size) if sum(map(abs, s)) <= 3 and size + 3 * sum(map(abs, s)) <= 4**level]
    near = cells.withColumn("step", F.explode(F.lit([list(s) for s in steps])))
    return near.withColumn("next", F.array(*[F.col(cell)[i] + F.col("step")[i] for i in range(size)])).drop("step")


def _boxes(points: DataFrame, size: int, *keys: str | Column) -> DataFrame:
    """For each group of ``points``: its box, trips, different vectors and smallest id."""
    return points.groupBy(*keys).agg(
        F.array(*[F.min(F.col("x")[i]) for i in range(size)]).alias("lo"),
        F.array(*[F.max(F.col("x")[i]) for i in range(size)]).alias("hi"),
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("points"),
        F.min("id").alias("id"),
    )


def _between(size: int, lo: str, hi: str, other_lo: str, other_hi: str) -> tuple[Column, Column]:
    """Squared distances of the nearest and of the farthest places of two boxes."""
    gap = span = F.lit(0.0)
    for i in range(size):
        up, down = F.col(other_lo)[i] - F.col(hi)[i], F.col(lo)[i] - F.col(other_hi)[i]
        gap, span = gap + F.pow(F.greatest(up, down, F.lit(0.0)), F.lit(2.0)), span + F.pow(F.least(up, down), F.lit(2.0))
    return gap, span


def _side_by_side(size: int, lo: str, hi: str, other_lo: str, other_hi: str) -> Column:
    """Whether two boxes are within reach on every axis; spares most pairs their distance."""
    close = F.lit(True)
    for i in range(size):
        close = close & (F.col(other_lo)[i] - F.col(hi)[i] <= REACH) & (F.col(lo)[i] - F.col(other_hi)[i] <= REACH)
    return close


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    """A column of vectors, one row each."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _still_thin(queries: pa.Table, leaves: pa.Table, least: int) -> pa.Table:
    """Those of ``queries`` for which the boxes ``leaves`` of the same cell do not make sure of ``least`` neighbours."""
    if not len(queries):
        return queries
    x, lo, hi, trips = _matrix(queries, "x"), _matrix(leaves, "lo"), _matrix(leaves, "hi"), leaves["trips"].to_numpy()
    thin, some = [], max(1, 1_000_000 // len(leaves))
    for start in range(0, len(x), some):
        span = 0.0
        for v, low, high in zip(x[start : start + some].T, lo.T, hi.T):
            span = span + np.minimum(low - v[:, None], v[:, None] - high) ** 2
        thin.append((span <= REACH) @ trips < least)
    return queries.filter(pa.array(np.concatenate(thin)))


def _within_reach(queries: pa.Table, leaves: pa.Table) -> pa.Table:
    """Every vector of ``queries`` with each box of ``leaves`` that it may have neighbours in.

    Both belong to one cell of side 1, which has a bounded number of fine cells.
    """
    found = [np.zeros((2, 0), int)]
    if len(queries) and len(leaves):
        x, lo, hi = _matrix(queries, "x"), _matrix(leaves, "lo"), _matrix(leaves, "hi")
        some = max(1, 1_000_000 // len(leaves))
        for start in range(0, len(x), some):
            gap = 0.0
            for v, low, high in zip(x[start : start + some].T, lo.T, hi.T):
                gap = gap + np.maximum(np.maximum(low - v[:, None], v[:, None] - high), 0.0) ** 2
            found.append(np.stack(np.nonzero(gap <= REACH)) + [[start], [0]])
    query, leaf = np.concatenate(found, axis=1)
    left, right = queries.drop_columns("other").take(query), leaves.drop_columns("other").take(leaf)
    return pa.table([*left.columns, *right.columns], names=[*left.column_names, *right.column_names])


def _parts(points: DataFrame, whole: DataFrame, size: int, level: int, *keys: str) -> DataFrame:
    """The parts of cells ``whole`` (``cell``, ``points`` and ``keys``) of grid ``level``, each with its ``part`` cell."""
    inside = _joined_by_key(points.withColumn("cell", _cell(size, level)), whole.distinct(), ["cell", *keys])
    single = F.when(F.col("points") <= FEW, F.col("id")).alias("single")
    return _boxes(inside, size, "cell", *keys, _cell(size, level + STEP).alias("part"), single).drop("single")


def _near_cells(points: DataFrame, size: int) -> DataFrame:
    """``cell, other`` for all cells of side 1 that may hold neighbours, each with itself too; with the box of ``other``."""
    cells = saved(_boxes(points, size, _cell(size, 0).alias("cell")).select("cell", "lo", "hi"), "density-cells")
    near = cells
    for i in range(size):
        near = near.withColumn(f"at{i}", F.explode(F.sequence(F.floor(F.col("lo")[i] - 1), F.floor(F.col("hi")[i] + 1))))
    near = near.withColumn("other", F.array(*[f"at{i}" for i in range(size)]))
    near = _joined_by_key(near, cells.toDF("other", "other_lo", "other_hi"), "other")
    near = near.where(_between(size, "lo", "hi", "other_lo", "other_hi")[0] <= REACH)
    return saved(near.select("cell", "other", "other_lo", "other_hi"), "density-near-cells")


def _thin_points(points: DataFrame, near: DataFrame, size: int, fine: int, least: int) -> DataFrame:
    """``query, id, gap``: every vector with fewer than ``least`` neighbours, with each of these and its squared distance.

    Vectors of one fine cell are all neighbours, so only those of cells with few
    trips are looked at.  Most of these have enough neighbours in their own cell
    of side 1 and are dropped before any vector is sent to the cells around it.
    Another is dropped as soon as the boxes within its reach hold enough trips;
    what is left has few neighbours, all known one by one.
    """
    leaves = saved(_boxes(points, size, _cell(size, 0).alias("other"), _cell(size, fine).alias("part")), "density-leaves")
    queries = _joined_by_key(points.withColumn("part", _cell(size, fine)), leaves.where(F.col("trips") < least).select("part"), "part")
    queries = queries.select(F.col("id").alias("query"), "x", _cell(size, 0).alias("cell"))
    own = queries.groupBy("cell").cogroup(leaves.groupBy("other"))
    queries = saved(own.applyInArrow(lambda some, boxes: _still_thin(some, boxes, least), queries.schema), "density-queries")
    queries = _joined_by_key(queries, near, "cell").where(_between(size, "x", "x", "other_lo", "other_hi")[0] <= REACH)
    queries, level = queries.select("query", "x", "other"), fine
    schema = T.StructType([*queries.drop("other").schema, *leaves.drop("other").schema])
    found = queries.groupBy("other").cogroup(leaves.groupBy("other")).applyInArrow(_within_reach, schema)
    while True:
        gap, span = _between(size, "x", "x", "lo", "hi")
        found = found.withColumns({"gap": gap, "certain": F.when(span <= REACH, F.col("trips")).otherwise(0)}).where(F.col("gap") <= REACH)
        found = found.withColumn("sure", F.sum("certain").over(Window.partitionBy("query"))).where(F.col("sure") < least)
        found = saved(found.drop("sure", "certain"), "density-counts")
        mixed = found.where("points > 1")
        if mixed.isEmpty():
            return found.select("query", "id", "gap")
        parts = _parts(points, mixed.select(F.col("part").alias("cell"), "points"), size, level)
        mixed = _joined_by_key(mixed.select("query", "x", F.col("part").alias("cell")), parts, "cell").drop("cell")
        found, level = found.where("points = 1").drop("gap").unionByName(mixed), level + STEP


def _joined(dense: DataFrame, near: DataFrame, size: int, fine: int) -> DataFrame:
    """``id, segment`` for every dense vector.

    Fine cells next to each other are linked without a look at their vectors.
    Only what is still apart then is compared, by boxes that are split where
    it is in doubt whether two vectors are neighbours.  A part that is out of
    reach of the whole other box is dropped before it meets the parts of that.
    """
    leaves = saved(_boxes(dense, size, _cell(size, fine).alias("cell")).select("cell", "id"), "density-dense-cells")
    links = _next_to(leaves.withColumnRenamed("id", "a"), "cell", size, fine).where("cell < next")
    links = saved(_joined_by_key(links.drop("cell"), leaves.toDF("next", "b"), "next").select("a", "b"), "density-links")
    first = _joined_by_key(leaves, connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    first = first.select("cell", F.coalesce("component", "id").alias("segment"))
    dense = saved(_joined_by_key(dense.withColumn("cell", _cell(size, fine)), first, "cell").drop("cell"), "density-dense")

    side = lambda boxes, name, *keys: boxes.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in ("segment", "part", "lo", "hi", "points")])
    whole = saved(_boxes(dense, size, "segment", _cell(size, 0).alias("part")), "density-segment-cells")
    pairs = _joined_by_key(near.select("cell", "other"), side(whole, "a", F.col("part").alias("cell")), "cell")
    pairs = _joined_by_key(pairs, side(whole, "b", F.col("part").alias("other")), "other").where("a_segment < b_segment")
    links, level = [], 0
    while True:
        gap, span = _between(size, "a_lo", "a_hi", "b_lo", "b_hi")
        pairs = pairs.where(_side_by_side(size, "a_lo", "a_hi", "b_lo", "b_hi"))
        pairs = saved(pairs.where(gap <= REACH).withColumn("sure", span <= REACH), "density-pairs")
        links.append(pairs.where("sure").select(F.col("a_segment").alias("a"), F.col("b_segment").alias("b")).distinct())
        known = links[-1].toDF("a_segment", "b_segment")
        pairs = _joined_by_key(pairs.where("NOT sure"), known, ["a_segment", "b_segment"], "left_anti")
        if pairs.isEmpty():
            break
        ends = [pairs.select(*[F.col(f"{end}_{c}").alias(c) for c in ("segment", "part", "points")]) for end in "ab"]
        whole = ends[0].union(ends[1]).withColumnRenamed("part", "cell")
        parts = saved(_parts(dense, whole, size, level, "segment"), "density-parts")
        pairs = pairs.select("a_segment", "b_segment", F.col("a_part").alias("a_cell"), F.col("b_part").alias("b_cell"), "b_lo", "b_hi")
        pairs = _joined_by_key(pairs, side(parts, "a", F.col("cell").alias("a_cell")), ["a_segment", "a_cell"])
        pairs = pairs.where(_between(size, "a_lo", "a_hi", "b_lo", "b_hi")[0] <= REACH).drop("b_lo", "b_hi")
        pairs = _joined_by_key(pairs, side(parts, "b", F.col("cell").alias("b_cell")), ["b_segment", "b_cell"])
        level += STEP
    all_links = links[0]
    for more in links[1:]:
        all_links = all_links.union(more)
    final = connected_components(all_links).withColumnRenamed("node", "segment")
    return _joined_by_key(dense, final, "segment", "left").select("id", "x", F.coalesce("component", "segment").alias("segment"))


def density_segments(trips: DataFrame, radius: float = 1.0, least: int = 10) -> DataFrame:
    """``id, segment`` for every trip of ``trips`` (``id``, ``features``).

    Trips are neighbours if their features are at most ``radius`` apart, and
    dense with at least ``least`` neighbours, themselves included.  Chains of
    dense neighbours form a segment, named by the smallest id of its dense
    trips.  Any other trip joins the segment of its nearest dense neighbour, on
    a tie that with the smallest id, and is noise (null) if it has none.

    Features all have the same length, a handful of components.  Trips whose
    features are null or hold a null, NaN or infinite component are noise.
    Equal features count as one vector with the number of its trips.
    """
    usable = F.forall("features", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    trips = trips.select("id", F.when(usable, F.transform("features", lambda v: v / radius)).alias("x"))
    points = trips.where("x IS NOT NULL").groupBy("x").agg(F.count(F.lit(1)).alias("trips"), F.min("id").alias("id"))
    points = saved(points, "density-points")
    size = points.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return trips.select("id", F.lit(None).cast("string").alias("segment"))
    fine = math.ceil(math.log2(math.sqrt(size + 3)))  # cells that share a face lie within reach as a whole
    near = _near_cells(points, size)
    thin = _thin_points(points, near, size, fine, least)
    dense = _joined_by_key(points, thin.select(F.col("query").alias("id")), "id", "left_anti")
    dense = saved(_joined(dense, near, size, fine), "density-segments")
    edge = _joined_by_key(thin, dense.select("id", "segment"), "id").groupBy("query").agg(F.min_by("segment", F.struct("gap", "id")).alias("segment"))
    edge = _joined_by_key(edge.withColumnRenamed("query", "id"), points, "id")
    named = dense.select("x", "segment").unionByName(edge.select("x", "segment"))
    return _joined_by_key(trips, named, "x", "left").select("id", "segment")
