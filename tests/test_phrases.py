"""Phrase search and word pairs, against worked values and plain versions."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tripscope.operators import phrases, text
from tripscope.plans import catalog

LINES = "book string, line_no bigint, value string"


def lines_of(spark, folder) -> dict[str, list[tuple[int, list[str]]]]:
    """The normalized words of every line, by volume and in order."""
    rows = catalog.normalize_tokens(spark, folder).dropDuplicates(["book", "line_no", "position"]).collect()
    found: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: (r.book, r.line_no, r.position)):
        found.setdefault((r.book, r.line_no), []).append(r.word)
    out: dict[str, list] = {}
    for (book, line), words in found.items():
        out.setdefault(book, []).append((line, words))
    return out


@pytest.mark.parametrize("piece", [10_000, 2])
def test_phrases_run_across_lines_but_not_volumes(spark, tmp_path, monkeypatch, piece):
    monkeypatch.setattr(phrases, "LINES_A_PIECE", piece)
    rows = [
        ("a", 1, "One, two -- one"), ("a", 2, ""), ("a", 3, "TWO one two"), ("a", 3, "TWO one two"),
        ("a", 9, "threefold three"), ("b", 1, "ends with one"), ("c", 1, "two begins"),
    ]
    phrases.write_word_index(spark.createDataFrame(rows, LINES).repartition(3), str(tmp_path / "index"))
    found = phrases.phrase_search(spark.read.parquet(str(tmp_path / "index")), ["one two!", "One TWO", "two three", "?", "one two one two", "absent"])
    assert sorted(tuple(r) for r in found.collect()) == [
        ("one two", "a", 1, 1), ("one two", "a", 1, 3), ("one two", "a", 3, 2), ("one two one two", "a", 1, 1), ("one two one two", "a", 1, 3),
    ]


def test_phrases_in_volumes_match_a_scan(spark, sf001):
    expected = set()
    for book, lines in lines_of(spark, sf001).items():
        words = [(w, line, i) for line, held in lines for i, w in enumerate(held, 1)]
        for phrase in ("shared freely without charge", "for any purpose typeset from", "chronicle of the"):
            wanted = phrase.split()
            for i, (word, line, position) in enumerate(words):
                if word == wanted[0] and [w for w, *_ in words[i : i + len(wanted)]] == wanted:
                    expected.add((phrase, book, line, position))
    found = [tuple(r) for r in catalog.phrase_search(spark, sf001).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def expected_pairs(lines: list[list[str]]) -> dict[tuple, tuple]:
    pairs = Counter(p for words in lines for p in zip(words, words[1:]))
    n, a, b = sum(pairs.values()), Counter(), Counter()
    for (x, y), c in pairs.items():
        a[x] += c
        b[y] += c
    out = {}
    for (x, y), c in pairs.items():
        cases = [(c, a[x] * b[y]), (a[x] - c, a[x] * (n - b[y])), (b[y] - c, (n - a[x]) * b[y]), (n - a[x] - b[y] + c, (n - a[x]) * (n - b[y]))]
        score = 2 * sum(o * math.log(o * n / e) for o, e in cases if o)
        if c >= 2 and c * n > a[x] * b[y] and score > 10.83:
            out[x, y] = (c, pytest.approx(score))
    return out


def test_word_pairs_match_a_plain_version(spark, sf001):
    rows = catalog.normalize_tokens(spark, sf001).collect()
    lines: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: (r.book, r.line_no, r.position)):
        lines.setdefault((r.book, r.line_no), []).append(r.word)
    found = {(r.first_word, r.second_word): (r["count"], r.score) for r in catalog.word_pairs(spark, sf001).collect()}
    assert found == expected_pairs(list(lines.values())) and found


def test_word_pairs_of_few_lines(spark):
    rows = [("New -- York",)] * 9 + [("a b c d e f g",), ("one",), ("",), ("b a",)]
    found = [(r.first_word, r.second_word, r["count"]) for r in text.word_pairs(spark.createDataFrame(rows, "value string")).collect()]
    assert found == [("new", "york", 9)]
    assert text.word_pairs(spark.createDataFrame([], "value string")).count() == 0
