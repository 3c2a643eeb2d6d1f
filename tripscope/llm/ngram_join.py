"""Exact Jaccard join of documents on word n-grams.

The overlap of two documents is an entry of the product of the document by
n-gram incidence matrix with its transpose.  The matrix is held in blocks of
n-grams (see ``incidence``), and bounds from the set sizes discard what cannot
reach the threshold:

- A document links only if that share of its n-grams also stands elsewhere.
- Of its n-grams, ordered rarest first, a linking pair shares one of the first
  ``size - needed + 1``, so only these columns are multiplied.
- Partners differ in size by no more than the threshold allows.

What is left is counted on the whole sets.  Documents with equal sets are
joined once, as a class.  Large groups of similar documents are first tied to
one of them; after that only pairs across components are multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.components import connected_components
from tripscope.llm.incidence import joined, shared_entries
from tripscope.llm.tables import saved
from tripscope.llm.words import mixed

SETS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_key", pa.int64()),
        ("grams", pa.binary()),
        ("first_at", pa.int32()),
        ("first", pa.list_(pa.int64())),
    ]
)


def _shared(docs: np.ndarray, first: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return holders > 1, np.minimum(holders, 0xFFFFFFFF).astype(np.uint32)


def _set_builder(percent: int):
    def build(table: pa.Table) -> pa.Table:
        """A row for each document of a bucket; those that can link carry their shared n-grams, rarest first."""
        counted = table.filter(pa.compute.is_null(table["grams"]))
        docs, sizes = joined(counted["docs"], np.int64), joined(counted["counts"], np.uint32)
        order = np.lexsort((-sizes.astype(np.int64), docs))
        docs, sizes = docs[order], sizes[order].astype(np.int64)
        once = np.append(True, docs[1:] != docs[:-1]) if len(docs) else np.zeros(0, bool)
        docs, sizes = docs[once], sizes[once]

        held = table.filter(pa.compute.is_valid(table["grams"]))
        owner = np.repeat(joined(held["docs"], np.int64), joined(held["counts"], np.uint32))
        grams, holders = joined(held["grams"], np.uint64), joined(held["extra"], np.uint32)
        at = np.searchsorted(docs, owner)
        needed = (percent * sizes + 99) // 100
        can = (np.bincount(at, minlength=len(docs)) >= needed) & (sizes > 0)
        chosen = can[at]
        at, grams, holders = at[chosen], grams[chosen], holders[chosen]
        order = np.lexsort((grams, holders, at))
        at, grams = at[order], grams[order]
        cuts = np.searchsorted(at, np.arange(len(docs) + 1))
        rows: dict[str, list] = {name: [] for name in SETS.names}
        for i, (doc, size) in enumerate(zip(docs.tolist(), sizes.tolist())):
            own = grams[cuts[i] : cuts[i + 1]]
            key = int(mixed(own).sum()) + (0 if len(own) == size else doc * 2 + 1)
            alone = size - len(own)
            rows["doc_id"].append(doc)
            rows["n_shingles"].append(size)
            rows["set_key"].append((key + (1 << 63)) % (1 << 64) - (1 << 63) if can[i] else None)
            rows["grams"].append(own.tobytes() if can[i] else None)
            rows["first_at"].append(alone if can[i] else None)
            rows["first"].append(own[: size - int(needed[i]) + 1 - alone].view(np.int64) if can[i] else None)
        return pa.Table.from_pydict(rows, SETS)

    return build


def _overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        common = [
            len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            for a, b in zip(pairs["a_grams"], pairs["b_grams"])
        ]
        yield pairs[["a", "b", "a_size", "b_size"]].assign(common=common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose sets are similar enough."""
    side = lambda s: sets.select(
        F.col("doc_id").alias(s), F.col("n_shingles").alias(f"{s}_size"), F.col("grams").alias(f"{s}_grams")
    )
    counted = (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .mapInPandas(_overlaps, "a long, b long, a_size long, b_size long, common long")
    )
    return counted.where(F.col("common") * 100 >= (F.col("a_size") + F.col("b_size") - F.col("common")) * percent).select("a", "b")


def _can_link(percent: int) -> Column:
    """Whether the sets ``a`` and ``b`` can be similar enough if this n-gram is the first they share.

    They then have in common at most what either has from it on; ``at`` counts
    the n-grams before it.  A pair that links passes at its first shared n-gram.
    """
    after = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    return after * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent


def _side(columns: DataFrame, side: str) -> DataFrame:
    shared = [c for c in ("gram", "band") if c in columns.columns]
    return columns.select(*shared, *[F.col(c).alias(f"{side}_{c}") for c in ("size", "at", "component")], F.col("doc_id").alias(side))


def pairs_across(columns: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of holders of an n-gram that are in different components and can still link.

    ``columns`` has the component of each holder and the ``main`` one of the
    n-gram; only holders outside it are matched with others.  Holders meet in
    bands of set sizes, since linked sets differ little in size.  One that could
    not link even with the smallest set of a band is left out before any pair is
    made, so documents that share much boilerplate and nothing else cost no more
    than their rows.
    """
    width = math.log(100 / percent) + 1e-6  # sizes that can link are at most one band apart
    columns = columns.withColumn("band", F.floor(F.log("size") / width))
    least = columns.groupBy("gram", "band").agg(F.min("size").alias("least"))
    few = columns.where("component <> main").withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])))
    few = few.join(least, ["gram", "band"]).where((F.col("size") - F.col("at")) * (100 + percent) >= (F.col("size") + F.col("least")) * percent)
    return (
        _side(few, "a").join(_side(columns, "b"), ["gram", "band"])
        .where((F.col("a_component") != F.col("b_component")) & _can_link(percent))
        .select("a", "b")
    )


def similar_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document with an id.

    Two documents link when their sets of distinct lower-case word ``n``-grams
    have a Jaccard similarity of at least ``percent``.  A text with fewer words
    has its whole word sequence as only n-gram; one without words has none and
    links with nothing.  ``component_id`` is the smallest ``doc_id`` that links
    reach.  Rows that share an id count as one document; rows without an id are
    left out.
    """
    rows = docs.where(F.col("doc_id").isNotNull())
    entries = shared_entries(rows, n, _shared, lower=True, whole_short=True, sizes=True)
    schema = "doc_id long, n_shingles long, set_key long, grams binary, first_at int, first array<long>"
    sets = saved(entries.groupBy("bucket").applyInArrow(_set_builder(percent), schema), "ngram-sets")

    able = sets.where(F.col("set_key").isNotNull())
    classes = saved(able.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "ngram-classes")
    single = saved(able.join(classes, ["set_key", "n_shingles", "doc_id"], "left_semi"), "ngram-class-sets")
    columns = single.select(
        "doc_id", F.col("n_shingles").alias("size"), "first_at", F.posexplode("first").alias("at", "gram")
    ).withColumn("at", F.col("at") + F.col("first_at"))

    # Tie the holders of an n-gram to the one that has the fewest n-grams before it.
    middle = columns.groupBy("gram").agg(F.min(F.struct("at", "doc_id", "size")).alias("b"), F.count("*").alias("holders"))
    middle = middle.where("holders > 1").select(
        "gram", F.col("b.doc_id").alias("b"), *[F.col(f"b.{c}").alias(f"b_{c}") for c in ("size", "at")]
    )
    middle = saved(middle, "ngram-middles")
    tied = _side(columns.withColumn("component", F.lit(0)), "a").join(middle, "gram").where((F.col("a") != F.col("b")) & _can_link(percent))
    links = saved(_linked(tied.select("a", "b"), single, percent), "ngram-links")
    component = connected_components(links)

    # Multiply what is left: columns whose holders are still in different components.
    known = columns.join(middle.select("gram", F.col("b").alias("middle")), "gram")
    known = known.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    known = known.withColumn("component", F.coalesce("component", "doc_id"))
    apart = known.groupBy("gram").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.max(F.when(F.col("doc_id") == F.col("middle"), F.col("component"))).alias("main"),
    )
    open_columns = saved(known.drop("middle").join(apart.where("low <> high").select("gram", "main"), "gram"), "ngram-open-columns")
    more = saved(_linked(pairs_across(open_columns, percent), single, percent), "ngram-more-links")
    component = connected_components(links.union(more))

    joined_class = able.select("doc_id", "set_key", "n_shingles").join(
        classes.withColumnRenamed("doc_id", "class_id"), ["set_key", "n_shingles"]
    )
    members = joined_class.select("doc_id", "class_id").join(component.withColumnRenamed("node", "class_id"), "class_id", "left")
    members = members.select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def first_of_each_component(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller id."""
    found = similar_components(docs)
    later = saved(found.where("component_id <> doc_id").select(F.col("doc_id").alias("later")), "ngram-later")
    return docs.join(later, docs["doc_id"] == later["later"], "left_anti")
