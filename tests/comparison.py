"""Helpers that find the test tables and compare results as bags of rows."""

from __future__ import annotations

import math
import os


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


def normalize(value):
    """Comparable form of a result value (floats rounded, lists as tuples)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)
