"""Folders of test tables, and order-insensitive comparison of small result tables."""

from __future__ import annotations

import datetime
import math
import os


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def same(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_rows, other_rows, columns, rel=1e-9, abs_tol=1e-9):
    a = rows_of(spark_rows, columns)
    b = rows_of(other_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert same(x, y, rel, abs_tol), f"column {c}: {x!r} vs {y!r}\n{ra}\n{rb}"
