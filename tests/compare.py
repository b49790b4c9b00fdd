"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, digits=None):
    out = Counter()
    for r in rows:
        values = r.asDict().values() if hasattr(r, "asDict") else r
        out[tuple(_norm(v, digits) for v in values)] += 1
    return out


def assert_same_rows(actual, expected, digits=None):
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
