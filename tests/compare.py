"""Row-set comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _as_comparable(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", round(float(v), 6))
    return ("s", "" if v is None else str(v))


def _sort_key(row, float_idx):
    exact = tuple((v is None, _as_comparable(v)) for i, v in enumerate(row) if i not in float_idx)
    approx = tuple((v is None, _as_comparable(v)) for i, v in enumerate(row) if i in float_idx)
    return exact + approx


def _close(a, b, step: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    import datetime as dt

    if isinstance(a, (dt.date, dt.datetime)) or isinstance(b, (dt.date, dt.datetime)):
        return _as_comparable(a) == _as_comparable(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        tol = max(1e-6 * max(1.0, abs(a), abs(b)), step * 1.0001)
        return abs(float(a) - float(b)) <= tol
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, steps: dict[str, float] | None = None):
    """Same columns, same row count, and equal rows up to float noise or one rounding step."""
    steps = steps or {}
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    float_idx = {
        i for i, c in enumerate(cols)
        if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])
    }
    a_rows = sorted(_rows(actual, cols), key=lambda r: _sort_key(r, float_idx))
    e_rows = sorted(_rows(expected, cols), key=lambda r: _sort_key(r, float_idx))
    for a, e in zip(a_rows, e_rows):
        for i, c in enumerate(cols):
            assert _close(a[i], e[i], steps.get(c, 0.0)), f"column {c}: {a} != {e}"
