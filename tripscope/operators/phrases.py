"""An index of the words of many volumes, and phrase search in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.text import words_of_line

LINES_A_PIECE = 10_000


def word_places(lines: DataFrame) -> DataFrame:
    """``word, book, at, line_no, position`` for every normalized word.

    ``at`` numbers the words of a volume from 0 on across its lines, in the
    order of ``line_no``; ``position`` numbers those of the line from 1 on.
    Copies of a line count once.  Volumes are numbered in pieces of at most
    ``LINES_A_PIECE`` lines, so a large one is spread over many tasks.
    """
    piece = F.floor(F.col("line_no") / LINES_A_PIECE).alias("piece")
    found = lines.groupBy("book", piece, "line_no").agg(F.first("value").alias("value"))
    found = found.select("book", "piece", "line_no", words_of_line(F.col("value")).alias("words")).where(F.size("words") > 0)
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("book", "piece").agg(F.sum(F.size("words")).alias("size"))
    begins = sizes.select("book", "piece", F.coalesce(F.sum("size").over(before(["book"], "piece")), F.lit(0)).alias("begin"))
    inside = F.coalesce(F.sum(F.size("words")).over(before(["book", "piece"], "line_no")), F.lit(0))
    placed = found.withColumn("inside", inside).join(begins, ["book", "piece"])
    return placed.select("book", "line_no", (F.col("begin") + F.col("inside")).alias("first"), F.posexplode("words").alias("i", "word")).select(
        "word", "book", (F.col("first") + F.col("i")).alias("at"), "line_no", (F.col("i") + 1).cast("long").alias("position")
    )


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write the places of all words sorted by word, so that a search reads only the files and blocks that hold its words."""
    word_places(lines).repartitionByRange("word", "book").sortWithinPartitions("word", "book", "at").write.parquet(path)


def phrase_search(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """``phrase, book, line_no, position`` of every place where all words of a phrase follow each other.

    ``index`` is what ``write_word_index`` wrote.  Phrases are normalized like
    the text; one without words is found nowhere.  A place is given by its
    first word.
    """
    asked = index.sparkSession.createDataFrame([(p,) for p in phrases], "phrase string").select(words_of_line(F.col("phrase")).alias("words"))
    asked = {tuple(r["words"]) for r in asked.collect() if r["words"]}
    parts = [(" ".join(words), len(words), i, word) for words in sorted(asked) for i, word in enumerate(words)]
    parts = index.sparkSession.createDataFrame(parts, "phrase string, length int, i int, word string")
    held = index.where(F.col("word").isin(sorted({word for words in asked for word in words})))
    starts = held.join(F.broadcast(parts), "word").groupBy("phrase", "length", "book", (F.col("at") - F.col("i")).alias("start"))
    first = F.max(F.when(F.col("i") == 0, F.struct("line_no", "position"))).alias("first")
    found = starts.agg(F.count(F.lit(1)).alias("held"), first).where("held = length")
    return found.select("phrase", "book", "first.line_no", "first.position")
