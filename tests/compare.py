"""Order-insensitive comparison of a Spark result with a pandas frame."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, list):
            out.append((2, repr([round(x, 6) if isinstance(x, float) else x for x in v])))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, key=None,
                     rel=1e-9, abs_=1e-9):
    """Rows equal as multisets; floats within tolerance, NaN equal to NaN."""
    assert list(actual_cols) == list(expected_cols), (list(actual_cols), list(expected_cols))
    assert len(actual_rows) == len(expected_rows), (len(actual_rows), len(expected_rows))
    cols = list(actual_cols)
    order = key or cols
    a = sorted(([_norm(v) for v in r] for r in actual_rows),
               key=lambda r: _sort_key([r[cols.index(c)] for c in order]))
    b = sorted(([_norm(v) for v in r] for r in expected_rows),
               key=lambda r: _sort_key([r[cols.index(c)] for c in order]))
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
