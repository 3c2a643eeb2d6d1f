"""Word counting and merging of partial word counts.

Counting is ``explode`` + ``groupBy().count()``: Spark aggregates each
partition before the shuffle, so a very frequent word costs one row per
partition in the exchange, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.text import count_text, normalize_token, split_tokens, words_of_line


def tokenize_lines(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw token with its 1-based ``position`` in the line."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(col))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("long").alias("position"), "token"
    )


def normalize_tokens(tokens: DataFrame, col: str = "token") -> DataFrame:
    """Replace ``token`` by its normalized ``word``, dropping tokens that become empty."""
    others = [c for c in tokens.columns if c != col]
    return tokens.select(*others, normalize_token(F.col(col)).alias("word")).where(F.col("word") != "")


def words(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per normalized, non-empty word of every line."""
    return df.select(*keep, F.explode(words_of_line(F.col(col))).alias("word"))


def count_tokens(word_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every word (per ``by`` group), words seen once included."""
    return word_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum integer counts per exact word, so partial count tables can be merged."""
    return counts.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def filter_min_count(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Keep words whose total is at least ``min_count``; apply after the last merge."""
    return counts.where(F.col("count") >= F.lit(min_count))


def keywords(word_rows: DataFrame, groups: DataFrame, by: str, n: int = 20) -> DataFrame:
    """The ``n`` words of each group that most set it apart: ``by, rank, word, count, tfidf``.

    ``tfidf`` is the count times the logarithm of all groups over those that
    have the word, rounded to 6 decimals; ties go by word.  ``groups`` holds
    every value of ``by``, so groups without words count too.  Words that all
    groups have are left out.
    """
    counts = count_tokens(word_rows, (by,))
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    total = groups.agg(F.count_distinct(by)).scalar()
    rare = held.withColumn("total", total).where(F.col("held") < F.col("total"))
    scored = counts.join(rare, "word").withColumn(
        "tfidf", F.round(F.col("count") * F.log(F.col("total") / F.col("held")), 6)
    )
    best = Window.partitionBy(by).orderBy(F.col("tfidf").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(by, "rank", "word", "count", "tfidf")


def word_pairs(df: DataFrame, col: str = "value", min_count: int = 2, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words that stand together more often than chance explains: ``first_word, second_word, count, score``.

    ``score`` is the log-likelihood ratio of the pair's counts against
    independent words; about one pair of independent words in 1000 exceeds the
    default.  Pairs are counted in each partition before the shuffle, and all
    totals derive from those counts.
    """
    words = words_of_line(F.col(col))
    neighbours = F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    pairs = df.select(words.alias("words")).where(F.size("words") > 1).select(F.explode(neighbours).alias("pair"))
    counts = pairs.groupBy(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word")).agg(F.count(F.lit(1)).alias("count"))
    totals = lambda word, name: counts.groupBy(word).agg(F.sum("count").alias(name))
    n = counts.agg(F.sum("count").cast("double")).scalar()
    found = counts.where(F.col("count") >= min_count).join(totals("first_word", "a"), "first_word").join(totals("second_word", "b"), "second_word")
    found = found.withColumn("n", n)
    c, a, b, n = (F.col(x).cast("double") for x in ("count", "a", "b", "n"))
    cases = [(c, a * b), (a - c, a * (n - b)), (b - c, (n - a) * b), (n - a - b + c, (n - a) * (n - b))]
    score = sum((F.when(o > 0, o * F.log(o * n / e)).otherwise(0.0) for o, e in cases), F.lit(0.0)) * 2
    found = found.where(c * n > a * b).withColumn("score", score).where(F.col("score") > min_score)
    return found.select("first_word", "second_word", "count", "score")


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Ascending byte order of ``key`` (Spark's binary string collation)."""
    return df.orderBy(F.col(key).asc())


def parse_count_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """``word<TAB>count`` lines to ``word, count``; malformed lines are skipped."""
    parsed = count_text(F.col(col))
    return df.select(parsed["word"].alias("word"), parsed["count"].alias("count")).where(
        F.col("word").isNotNull()
    )


def count_lines_quarantine(df: DataFrame, col: str = "value") -> DataFrame:
    """Lines that parsing skips, unchanged, with ``reason`` no_tab or bad_count."""
    parsed = count_text(F.col(col))
    return df.withColumn("reason", parsed["reason"]).where(F.col("reason").isNotNull())
