"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node, named by a digest.  Work is
dealt by conversation, never by node, so a beginning that a third of all
conversations share costs each shard one row.  A shard numbers the digests that
its conversations pass with a minimal perfect hash; counts are then flat numpy
arrays, and sums over subtrees run through an array of parent slots, deepest
level first.  Each node's own figures enter in one shard only, that of its
smallest conversation, so the sums of all shards add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import partitions, saved

SHARD_TURNS = 250_000
LIST_IDS = 12  # a list of conversation ids is put together in pieces of 2**12 possible ids
DIGEST = 16
ROOT = bytes(DIGEST)


class SlotTable:
    """Distinct digests in the slots 0 to n-1, without gaps.

    Each level has a bit for every place that exactly one of its digests hashes
    to; the others go on to the next level.  A digest's slot is the number of
    bits before its own.  Lookups compare the whole digest with the one kept in
    the slot, so another one is never taken for it.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` are distinct pairs of 64-bit numbers, one a row."""
        self.levels: list[tuple[np.ndarray, int]] = []
        self.digests = np.empty_like(digests)
        used = 0
        while len(digests):
            size = 2 * len(digests) + 1
            place = self._place(digests, len(self.levels), size)
            single = np.bincount(place, minlength=size) == 1
            slots = used + np.cumsum(single) - 1
            alone = single[place]
            self.digests[slots[place[alone]]] = digests[alone]
            self.levels.append((np.where(single, slots, -1), size))
            used, digests = used + int(alone.sum()), digests[~alone]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (slots, size) in enumerate(self.levels):
            found = slots[self._place(digests[left], level, size)]
            out[left[found >= 0]] = found[found >= 0]
            left = left[found < 0]
        same = (out >= 0) & (self.digests[out] == digests).all(axis=1) if len(self.digests) else np.zeros(len(out), bool)
        return np.where(same, out, -1)


def distinct(digests: np.ndarray) -> np.ndarray:
    """The distinct rows of pairs of 64-bit numbers."""
    ordered = digests[np.lexsort(digests.T)]
    return ordered[np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(ordered)]]


def steps(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: a digest of role and text and the text's UTF-8 length for each turn, in order.

    Turns without a number come first; of those with the same number the order
    is that of their digests.  A null role or text counts as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.md5(role), text)))
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs the digests of all beginnings of each conversation, the root first, and the lengths of its texts."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column(1).to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=DIGEST).digest())
            paths.append(b"".join(path))
            sizes.append(np.array([0, *(t["bytes"] for t in turns)], np.int64).tobytes())
        columns = [batch.column(0), pa.array(paths, pa.binary()), pa.array(sizes, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "sizes"])


class Walks:
    """The beginnings that some conversations pass: slots, parent slots and depths in one table."""

    def __init__(self, paths: list[bytes]):
        lengths = np.array([len(p) // DIGEST for p in paths], np.int64)
        passed = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        self.table = SlotTable(distinct(passed))
        self.slot = self.table.slots(passed)
        self.conversation = np.repeat(np.arange(len(paths)), lengths)
        depth = np.arange(len(passed)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.last = np.cumsum(lengths) - 1
        self.depth, self.parent = (np.zeros(len(self.table.digests), np.int64) for _ in range(2))
        self.depth[self.slot] = depth
        self.parent[self.slot] = np.where(depth, np.roll(self.slot, 1), -1)

    def keys(self, slots: np.ndarray) -> list[bytes]:
        """The digests in these slots."""
        return [d.tobytes() for d in self.table.digests[slots]]

    def up(self, values: np.ndarray) -> np.ndarray:
        """Sums over the subtree of every slot."""
        sums, order = values.copy(), np.argsort(-self.depth, kind="stable")
        ends = np.flatnonzero(np.append(np.diff(self.depth[order]), 1))
        for begin, end in zip(np.append(0, ends[:-1] + 1), ends + 1):
            level = order[begin:end]
            if len(level) and self.depth[level[0]]:
                np.add.at(sums, self.parent[level], sums[level])
        return sums


COUNTS = "node binary, depth long, bytes long, conv_id long, n_convs long, n_ends long"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning that the conversations of a batch pass: how many do, how many end there, and the smallest id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, walks = batch.column(0).to_numpy(), Walks(batch.column(1).to_pylist())
        n = len(walks.depth)
        sizes, smallest = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        sizes[walks.slot] = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
        np.minimum.at(smallest, walks.slot, ids[walks.conversation])
        ends = np.bincount(walks.slot[walks.last], minlength=n)
        numbers = [walks.depth, sizes, smallest, np.bincount(walks.slot, minlength=n), ends]
        columns = [pa.array(walks.keys(np.arange(n)), pa.binary()), *map(pa.array, numbers)]
        yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COUNTS.split(", ")])


SUMS = "node binary, parent binary, n_children long, n_leaves long, saved_tokens long"


def _sums(paths: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """What the nodes of one shard add to the subtrees they belong to."""
    if not len(nodes):
        return pd.DataFrame({c.split()[0]: pd.Series(dtype=object if "binary" in c else "int64") for c in SUMS.split(", ")})
    walks = Walks(paths["path"].tolist())
    n = len(walks.depth)
    own = walks.table.slots(np.frombuffer(b"".join(nodes["node"]), np.uint64).reshape(-1, 2))
    leaves, spared, children = (np.zeros(n, np.int64) for _ in range(3))
    leaves[own] = nodes["n_ends"] == nodes["n_convs"]
    spared[own] = (nodes["n_convs"] - 1) * nodes["bytes"]
    below = own[walks.depth[own] > 0]
    np.add.at(children, walks.parent[below], 1)
    parents = walks.keys(np.maximum(walks.parent, 0))
    return pd.DataFrame(
        {
            "node": walks.keys(np.arange(n)),
            "parent": [p if d else None for p, d in zip(parents, walks.depth)],
            "n_children": children,
            "n_leaves": walks.up(leaves),
            "saved_tokens": walks.up(spared),
        }
    )


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids that end at each node; the pieces of a list follow each other, and only one is held."""
    node, running = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
            if key != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = key, hashlib.sha256(ids.encode())
            else:
                running.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id`` (distinct, not null) and ``turns`` as
    ``steps`` gives them.  Columns: ``conv_id``, the smallest of the
    conversations that begin so; ``depth``; ``parent_conv_id``, that of the
    beginning one turn shorter; ``n_convs``; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` over the node's subtree; ``ends_sha256``, a digest of the
    ids of the conversations that end here.  Without conversations there are no
    rows.  The turns of one conversation stay together.
    """
    paths = saved(conversations.select("conv_id", "turns").mapInArrow(_paths, "conv_id long, path binary, sizes binary"), "tree-paths")
    counted = paths.mapInArrow(_counts, COUNTS).groupBy("node").agg(
        F.max("depth").alias("depth"), F.max("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
    )
    nodes = saved(counted, "tree-nodes")

    shards = max(partitions(paths.sparkSession), nodes.count() // SHARD_TURNS + 1)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    owners = paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").select(shard, "path")
    owned = nodes.select(shard, "node", "bytes", "n_convs", "n_ends")
    sums = owners.groupBy("shard").cogroup(owned.groupBy("shard")).applyInPandas(_sums, SUMS)
    sums = sums.groupBy("node").agg(F.max("parent").alias("parent"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    piece = F.shiftright("conv_id", LIST_IDS).alias("piece")
    ends = paths.select("conv_id", F.expr(f"substring(path, -{DIGEST}, {DIGEST})").alias("node")).groupBy("node", piece)
    ends = ends.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition(partitions(paths.sparkSession), "node").sortWithinPartitions("node", "piece")
    ends = ends.select("node", "ids").mapInArrow(_list_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def branched(conversations: DataFrame, group: int = 5, kept: int = 9) -> DataFrame:
    """``conv_id, turns`` with conversations that branch off one another.

    In every group of ``group`` ids in a row, a conversation takes over its first
    turns from the first id of the group, and then goes on with its own.  A
    checksum of its id below ``kept`` tells how many.
    """
    own = saved(steps(conversations), "conversation-steps")
    first = own.select(F.col("conv_id").alias("first_id"), F.col("turns").alias("first_turns"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % kept).cast("int")
    joined = own.join(first, F.col("conv_id") - F.col("conv_id") % group == F.col("first_id"), "left")
    begins = F.when(F.col("first_turns").isNotNull(), F.slice("first_turns", F.lit(1), taken)).otherwise(F.slice("turns", 1, 0))
    return joined.select("conv_id", F.concat(begins, F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of beginnings of the branched conversations (see ``branched`` and ``prefix_tree``)."""
    return prefix_tree(branched(conversations.where(F.col("conv_id").isNotNull())))
