"""Shared helpers: comparing DataFrames with reference rows, and finding the
job that computes a query."""

from __future__ import annotations

import collections
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return collections.Counter(tuple(norm(r[names.index(c)]) for c in columns) for r in rel.fetchall())
