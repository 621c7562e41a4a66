"""Multiset comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-6


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        return None if math.isnan(value) else value
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()[:10] if not isinstance(value, dt.datetime) else value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, 0)
        if isinstance(v, bool):
            return (2, int(v))
        if isinstance(v, float):
            return (1, float(f"{v:.8g}"))
        if isinstance(v, int):
            return (1, v)
        return (3, 0, repr(v))
    return tuple(key(v) for v in row)


def values_equal(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel_tol, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel_tol=REL_TOL, abs_tol=ABS_TOL, label=""):
    """``actual`` and ``expected`` are iterables of row tuples; order is ignored."""
    got = sorted((tuple(normalize(v) for v in row) for row in actual), key=_sort_key)
    want = sorted((tuple(normalize(v) for v in row) for row in expected), key=_sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert values_equal(g, w, rel_tol, abs_tol), f"{label}: row {i} differs: {g} != {w}"
