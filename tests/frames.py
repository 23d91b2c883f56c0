"""Comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= max(abs_, rel * max(abs(float(a)), abs(float(b))))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _key(row, idx):
    return tuple("\x00" if row[i] is None else str(row[i]) for i in idx)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-12) -> None:
    """Assert both frames hold the same rows (any order), doubles within a
    tolerance.  Columns are compared by name, in ``want``'s order."""
    cols = list(want.columns)
    assert set(cols) <= set(got.columns), (cols, list(got.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    idx = [cols.index(k) for k in (keys or cols)]
    g.sort(key=lambda r: _key(r, idx))
    w.sort(key=lambda r: _key(r, idx))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in row {rg} vs {rw}"
