"""Connected components of a large graph, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.sources.sinks import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``) that links to another.

    A component is named by its smallest node.  Each round gives every node the
    lowest-ranked label among its own and those next to it, by a hash of the
    label, and links the labels as their nodes were linked.  Stars vanish in
    two rounds and chains lose a share of their labels each round, so rounds
    grow with the logarithm of the longest chain.  Every round is written to
    files.  Repeated links and links of a node with itself do no harm.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    rounds: list[DataFrame] = []
    left = links.where("a <> b").select("a", "b")
    while True:
        both = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        lowest = both.groupBy("node").agg(F.min(rank("near")).alias("near"))
        lowest = saved(lowest.select("node", F.least(rank("node"), "near")["node"].alias("label")), "component-labels")
        if lowest.isEmpty():
            break
        rounds.append(lowest)
        label = lambda side: lowest.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
        left = left.join(label("a"), "a").join(label("b"), "b").select(
            F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b")
        )
        left = saved(left.where("a <> b").distinct(), "component-links")
    if not rounds:
        return lowest.select("node", F.col("label").alias("component"))
    out = rounds[0]
    for later in rounds[1:]:
        out = out.join(later.toDF("label", "later"), "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    names = out.groupBy("label").agg(F.min("node").alias("component"))
    return saved(out.join(names, "label").select("node", "component"), "components")
