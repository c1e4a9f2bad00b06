"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v


def _as_date(v):
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, tuple):
        return tuple(_as_date(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str], date_columns=()) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            v = _norm(v)
            if c in date_columns:
                v = _as_date(v)
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected: pd.DataFrame, columns: list[str] | None = None,
                     key: list[str] | None = None, tol: float = 1e-6, date_columns=()) -> None:
    """``actual`` (Spark DataFrame or pandas) holds the same rows as ``expected``, in any order."""
    a_pdf = actual.toPandas() if hasattr(actual, "toPandas") else actual
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in a_pdf.columns]
    assert not missing, f"result lacks columns {missing}"
    a = rows(a_pdf, columns, date_columns)
    e = rows(expected, columns, date_columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if key:
        idx = [columns.index(k) for k in key]
        ka = {tuple(r[i] for i in idx): r for r in a}
        ke = {tuple(r[i] for i in idx): r for r in e}
        assert len(ka) == len(a), "result repeats a key"
        assert set(ka) == set(ke), f"keys differ, e.g. {list(set(ka) ^ set(ke))[:5]}"
        pairs = [(ka[k], ke[k]) for k in ke]
    else:
        pairs = list(zip(sorted(a, key=_sort_key), sorted(e, key=_sort_key)))
    bad = [(x, y) for x, y in pairs if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
