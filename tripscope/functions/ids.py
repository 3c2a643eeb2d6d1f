"""Row identifiers in the 8-4-4-4-12 hexadecimal layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_id() -> Column:
    """A random version-4 UUID per row.

    Spark seeds ``uuid()`` per partition, so a recomputed task yields the
    same ids; write the table before reading it from several branches.
    """
    return F.expr("uuid()")


def id_bytes(ident: Column) -> Column:
    """The 16 bytes that an identifier of this layout stands for; joins on them shuffle half as much as on the text."""
    return F.unhex(F.replace(ident, F.lit("-"), F.lit("")))


def keyed_id(key_cols: Sequence[str]) -> Column:
    """The MD5 of a caller key laid out as a 36-character UUID string."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
