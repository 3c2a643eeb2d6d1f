"""Row comparison helpers for the tests."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_rows(a, b, rel=1e-9) -> bool:
    """Equal as multisets, doubles within ``rel``."""
    a = sorted((tuple(norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in b), key=_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
