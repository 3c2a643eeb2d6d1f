"""Tokenizing lines and parsing word-count lines with JVM regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schema import WHITESPACE_CLASS

_WS = f"[{WHITESPACE_CLASS}]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"
# A base-10 integer: optional sign, digits, single underscores between digits.
_INTEGER = "^[+-]?[0-9]+(_[0-9]+)*$"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def split_tokens(line: Column) -> Column:
    """Raw tokens of a line: trimmed, split on runs of white space.

    An empty or all-space line gives an empty array.
    """
    trimmed = strip_whitespace(line)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{_WS}+"))


def normalize_token(token: Column) -> Column:
    """Delete every character but ASCII letters and digits, then lower-case.

    Deleting first matters: lower-casing the Kelvin sign would yield 'k'.
    """
    return F.lower(F.regexp_replace(token, "[^0-9A-Za-z]", ""))


def words_of_line(line: Column) -> Column:
    """Normalized, non-empty words of a line, in order.

    Equivalent to normalizing every raw token and dropping empty results, but
    done with one pass over the line: characters that are neither white space
    nor ASCII letters or digits are deleted, the rest is lower-cased and split
    on everything that is not a letter or digit.
    """
    kept = F.lower(F.regexp_replace(line, f"[^0-9A-Za-z{WHITESPACE_CLASS}]", ""))
    return F.filter(F.split(kept, "[^0-9a-z]+"), lambda w: w != "")


def count_text(line: Column) -> dict[str, Column]:
    """Parse ``word<TAB>count``: word and count, null when the line is malformed.

    The line is trimmed of white space and must then hold a tab.  The word is
    the text before the first tab, unchanged; the rest, trimmed, must be a
    base-10 integer within signed 64 bits.  ``reason`` is null for a valid
    line, else ``no_tab`` or ``bad_count``.
    """
    trimmed = strip_whitespace(line)
    tab = F.instr(trimmed, "\t")
    word = F.substring_index(trimmed, "\t", 1)
    rest = strip_whitespace(F.substring(trimmed, tab + 1, 1 << 30))
    digits = F.when(rest.rlike(_INTEGER), F.regexp_replace(rest, "_", ""))
    count = digits.try_cast("long")
    has_tab = tab > 0
    reason = F.when(~has_tab, F.lit("no_tab")).when(count.isNull(), F.lit("bad_count"))
    return {
        "word": F.when(has_tab & count.isNotNull(), word),
        "count": F.when(has_tab, count),
        "reason": reason,
    }
