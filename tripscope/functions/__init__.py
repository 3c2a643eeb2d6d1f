"""Column expressions: each takes and returns ``pyspark.sql.Column`` values.

They stay inside Catalyst (no Python UDFs), so whole-stage code generation
covers them.
"""

from tripscope.functions.arith import fare_ratios, safe_divide
from tripscope.functions.codes import encode_flag, one_hot
from tripscope.functions.ids import keyed_id, random_id
from tripscope.functions.text import (
    count_text,
    normalize_token,
    split_tokens,
    strip_whitespace,
    words_of_line,
)
from tripscope.functions.time import calendar_parts, duration_seconds, utc_wall_clock

__all__ = [
    "calendar_parts",
    "count_text",
    "duration_seconds",
    "encode_flag",
    "fare_ratios",
    "keyed_id",
    "normalize_token",
    "one_hot",
    "random_id",
    "safe_divide",
    "split_tokens",
    "strip_whitespace",
    "utc_wall_clock",
    "words_of_line",
]
