"""Word frequency jobs over text lines and partial count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.text import (
    count_tokens,
    filter_min_count,
    merge_counts,
    parse_count_lines,
    sort_by_key,
    words,
)
from tripscope.sources.files import scan_text
from tripscope.sources.sinks import sink_tsv


def word_count(lines: DataFrame, col: str = "value", min_count: int = 2) -> DataFrame:
    """Counts of normalized words seen at least ``min_count`` times, sorted by word."""
    return sort_by_key(filter_min_count(count_tokens(words(lines, col)), min_count))


def count_text_files(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """``word_count`` over every line of the ``.txt`` files in ``folder``; other files are left alone."""
    return word_count(scan_text(spark, folder, "*.txt"), min_count=min_count)


def merged_counts(count_lines: DataFrame, col: str = "value", min_count: int = 2) -> DataFrame:
    """Totals of valid ``word<TAB>count`` lines, threshold on the final sums, sorted."""
    return sort_by_key(filter_min_count(merge_counts(parse_count_lines(count_lines, col)), min_count))


def incremental_word_count(
    lines: DataFrame, count_lines: DataFrame, min_count: int = 2, col: str = "value"
) -> DataFrame:
    """Add the word counts of new lines to existing partial counts; sorted totals.

    Both inputs are reduced to per-word partial sums before the union, so the
    final shuffle carries at most one row per word and input partition.
    """
    new = count_tokens(words(lines, col))
    old = parse_count_lines(count_lines, col)
    return sort_by_key(filter_min_count(merge_counts(new.unionByName(old)), min_count))


def write_word_count(counts: DataFrame, path: str) -> None:
    """Publish counts as headerless ``word<TAB>count`` lines; fails if ``path`` exists."""
    sink_tsv(counts, path)
