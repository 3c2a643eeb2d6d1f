"""Tokenizing, normalizing, counting and merging words."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.operators import text
from tripscope.plans.words import incremental_word_count, merged_counts, word_count

# Python's str.split() white space, the definition the tokenizer follows.
PY_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def counts(spark, lines, **kw):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return [(r.word, r["count"]) for r in word_count(df, **kw).collect()]


def test_case_and_punctuation(spark):
    assert counts(spark, ["The cat, the CAT!", "the dog"]) == [("cat", 2), ("the", 3)]


def test_punctuation_is_deleted_not_split(spark):
    assert counts(spark, ["don't dont well-known wellknown"]) == [("dont", 2), ("wellknown", 2)]
    assert counts(spark, ["café caf 3.14 314"]) == [("314", 2), ("caf", 2)]


def test_unicode_white_space_separates(spark):
    assert counts(spark, ["a a\u001fa"]) == [("a", 3)]


def test_sorted_by_bytes_not_frequency(spark):
    assert counts(spark, ["9 9 10 10"]) == [("10", 2), ("9", 2)]


def test_lines_without_words(spark):
    assert counts(spark, ["--- --- 日本 日本", "", "K K"]) == []


def test_words_seen_once_are_dropped_only_at_the_end(spark):
    assert counts(spark, ["solo pair", "pair"]) == [("pair", 2)]
    assert counts(spark, ["solo pair", "pair"], min_count=1) == [("pair", 2), ("solo", 1)]


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("  a  b　c ",), ("",), ("   ",)], "value string")
    rows = [(r.position, r.token) for r in text.tokenize_lines(df).collect()]
    assert rows == [(1, "a"), (2, "b"), (3, "c")]


def test_normalize_keeps_positions_of_raw_tokens(spark):
    df = spark.createDataFrame([("x --- YK",)], "value string")
    rows = [(r.position, r.word) for r in text.normalize_tokens(text.tokenize_lines(df)).collect()]
    assert rows == [(1, "x"), (3, "y")]


def reference_words(line: str) -> list[str]:
    out = []
    for tok in line.split():
        w = re.sub("[^a-zA-Z0-9]", "", tok).lower()
        if w:
            out.append(w)
    return out


alphabet = st.sampled_from(list("aZ9-'.é日K") + list(PY_WS) + ["​", "­"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet, max_size=30), min_size=1, max_size=8))
def test_words_match_python_split_and_strip(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = sorted(r.word for r in text.words(df).collect())
    want = sorted(w for line in lines for w in reference_words(line))
    assert got == want


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return [(r.word, r["count"]) for r in text.parse_count_lines(df).collect()]


def test_parse_count_lines(spark):
    lines = ["a\t2", "  b\t 3 ", "c\t+4", "d\t-5", "e\t1_000", "f\t\t6", "Ünï code\t7"]
    assert parse(spark, lines) == [("a", 2), ("b", 3), ("c", 4), ("d", -5), ("e", 1000), ("f", 6), ("Ünï code", 7)]


def test_malformed_count_lines_are_skipped_with_reasons(spark):
    lines = ["notab", "", "\t1", "x\tx12", "y\t7.5", "z\t", "w\t99999999999999999999", "v\t1__0", "u\t_1"]
    assert parse(spark, lines) == []
    df = spark.createDataFrame([("s", x) for x in lines], "shard string, value string")
    reasons = [r.reason for r in text.count_lines_quarantine(df).collect()]
    # "z\t" trims to "z": the trailing tab is white space, so it has no tab left.
    assert reasons == ["no_tab"] * 3 + ["bad_count"] * 2 + ["no_tab"] + ["bad_count"] * 3


def test_merge_threshold_applies_to_final_sums(spark):
    df = spark.createDataFrame([(x,) for x in ["a\t2", "a\t3", "b\t1", "c\t2", "notab", "d\tx", "e\t1", "e\t1"]], "value string")
    assert [(r.word, r["count"]) for r in merged_counts(df).collect()] == [("a", 5), ("c", 2), ("e", 2)]


def test_incremental_adds_new_lines_to_old_counts(spark):
    lines = spark.createDataFrame([("alpha beta",)], "value string")
    old = spark.createDataFrame([("alpha\t1",), ("gamma\t5",)], "value string")
    got = [(r.word, r["count"]) for r in incremental_word_count(lines, old).collect()]
    assert got == [("alpha", 2), ("gamma", 5)]


def test_words_of_text_files_only(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Apple pear\nfig")
    (tmp_path / "b.txt").write_text("apple, FIG\n")
    (tmp_path / "empty.txt").write_text("")
    (tmp_path / "c.csv").write_text("pear pear\n")
    from tripscope.plans.words import count_text_files

    assert [tuple(r) for r in count_text_files(spark, str(tmp_path)).collect()] == [("apple", 2), ("fig", 2)]
