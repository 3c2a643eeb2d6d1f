"""Mixing sources to target weights by capped water-filling.

Each source may supply at most ``max_repeats`` times its own size.  Where a
source's share of the mix is above that, the source stops at its cap and the
rest is shared again among the others by weight, until no share is above its
cap.  A source then repeats all its documents a whole number of times, and a
seeded draw picks the documents of the last, fractional repetition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import saved

WORD = "[^\\x20\\x09-\\x0D]+"
DRAW_BUCKETS_BITS = 12


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` for a table with one row for each source.

    ``sizes`` has ``source`` and ``source_size``; ``weights`` go round over the
    sources in code-point order, null last.  Sources are filled in the order in
    which they reach their caps: if all before one are full, the water level of
    that one is what is left for each unit of weight, and the true level is the
    highest of these.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    )
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        capped.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix(
    rows: DataFrame,
    key: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``rows`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and ``taken``.

    ``taken`` is what the mix takes of the row, repeats counted.  The rows of
    a fractional repetition come in the order of a seeded hash of ``key``; the
    row at which the target is reached is taken in part, so each source meets
    its target to within one unit.  That order is summed in 4,096 ranges first, and only
    the range that holds the last row is sorted.  A null source is a source of
    its own; an empty table gives an empty one.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    drawn = rows.select("source", "size", draw.alias("draw")).withColumn(
        "range", F.shiftright("draw", 64 - DRAW_BUCKETS_BITS)
    )
    ranges = saved(drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_repeats)
    wanted = F.round("target").cast("long")
    targets = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(F.lit(0))
    ).withColumn("rest", wanted - F.col("whole") * F.col("source_size"))
    targets = saved(targets, "mix-targets")

    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ranges.withColumn("sum", F.sum("range_size").over(upto))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("sum") - F.col("range_size") < F.col("rest")) & (F.col("sum") >= F.col("rest")))
        .select("of", F.col("range").alias("last_range"), (F.col("rest") - F.col("sum") + F.col("range_size")).alias("room"))
    )
    upto = Window.partitionBy("source").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        drawn.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
        .withColumn("sum", F.sum("size").over(upto))
        .where((F.col("sum") - F.col("size") < F.col("room")) & (F.col("sum") >= F.col("room")))
        .select("of", F.col("draw").alias("cut"), (F.col("room") - F.col("sum") + F.col("size")).alias("cut_size"))
    )
    plan = saved(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "whole", "cut", "cut_size"
        ),
        "mix-plan",
    )
    part = F.when(draw < F.col("cut"), F.col("size")).when(draw == F.col("cut"), F.least("size", "cut_size"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        *[rows[c] for c in rows.columns],
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.coalesce(part, F.lit(0))).alias("taken"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, sized by its number of words."""
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    Documents stay whole: one that the mix takes in part, the last of a source,
    comes once more if at least half of it is taken.  A source then meets its
    target to within half of that document.
    """
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mixed = mix(sized).where(F.col("taken") > 0).withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return mixed.select("document.*")
