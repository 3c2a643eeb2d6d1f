"""Fixed-vocabulary indicators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot(code: Column, mapping: Mapping[str, object]) -> dict[str, Column]:
    """One 0/1 bigint column per ``name -> value`` pair.

    Unlisted values and nulls give 0 in every column; there is no dropped
    level and no "other" column, so the width is fixed by ``mapping``.
    """
    return {name: F.when(code == F.lit(value), 1).otherwise(0).cast("long") for name, value in mapping.items()}


def encode_flag(flag: Column, true_value: str = "Y") -> Column:
    """1 when ``flag`` is exactly ``true_value`` (case and spaces count), else 0."""
    return F.when(flag == F.lit(true_value), 1).otherwise(0).cast("long")
