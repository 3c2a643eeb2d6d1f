"""Placing rows on shards with a tree of weighted hash draws.

Shards stand in racks and racks in regions.  A row descends the tree: at each
level every child draws ``-ln(u) / weight`` with ``u`` hashed from the child
and the row's key, and the smallest draw wins.  A child's draw depends on
nothing but the key and its own weight, so a change of weights moves rows only
into subtrees that became heavier, or out of those that became lighter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard -> weight.  Racks and regions weigh what their shards weigh together.
Tree = Mapping[int, Mapping[int, Mapping[int, float]]]

SLOT_BUCKETS = 1024


def uniform_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """A tree of equal shards 0 to ``shards - 1``, filled rack by rack and region by region.

    When the last region is full, one more shard opens a region of its own and
    then takes rows only into itself.
    """
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _draw(key: Column, level: str, children: Mapping) -> Column:
    """The child with the smallest weighted draw for ``key``."""
    draws = []
    for child, below in children.items():
        bits = F.xxhash64(F.lit(level), F.lit(child), key).bitwiseAND((1 << 53) - 1)
        u = (bits + 1) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(float(_weight(below)))).alias("draw"), F.lit(child).alias("child")))
    return (draws[0] if len(draws) == 1 else F.least(*draws))["child"]


def _choose(value: Column, cases: Mapping[int, Column]) -> Column:
    out = None
    for k, c in cases.items():
        out = F.when(value == k, c) if out is None else out.when(value == k, c)
    return out


def place(df: DataFrame, tree: Tree, key: Column, column: str = "shard") -> DataFrame:
    """``df`` with the shard that the tree draws for ``key`` in ``column``.

    Equal keys, null ones included, get the same shard.
    """
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}
    region, rack = f"{column}_region", f"{column}_rack"
    return (
        df.withColumn(region, _draw(key, "region", tree))
        .withColumn(rack, _choose(F.col(region), {r: _draw(key, "rack", below) for r, below in tree.items()}))
        .withColumn(column, _choose(F.col(rack), {r: _draw(key, "shard", below) for r, below in racks.items()}))
        .drop(region, rack)
    )


def number_slots(df: DataFrame, group: str, order: list[str], column: str = "slot") -> DataFrame:
    """``df`` with a gapless number from 0 for each row of its group.

    A group is numbered in hash buckets: the bucket sizes give each bucket its
    first number, and rows are sorted only within their bucket, so no task
    holds a whole group.  The joined table has a row for each group and bucket,
    at most 1,024 for a group.
    """
    bucketed = df.withColumn("slot_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy(group).orderBy("slot_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        bucketed.groupBy(group, "slot_bucket")
        .count()
        .select(group, "slot_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_first"))
    )
    within = Window.partitionBy(group, "slot_bucket").orderBy(*order)
    return (
        bucketed.join(F.broadcast(first), [group, "slot_bucket"])
        .withColumn(column, F.col("slot_first") + F.row_number().over(within) - 1)
        .drop("slot_bucket", "slot_first")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard, its place there, and its shard if one more were added.

    A document without an id is placed by its text.  A null text counts as
    having no bytes.  Repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    key = F.coalesce(F.col("doc_id"), F.col("text_crc32"))
    rows = place(rows, uniform_tree(shards), key, "shard")
    rows = place(rows, uniform_tree(shards + 1), key, "grown_shard")
    return number_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
