"""Compare a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(sdf) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in sdf.collect()]


def _close(u, v, rel: float, abs_tol: float) -> bool:
    if isinstance(u, float) or isinstance(v, float):
        if u is None or v is None:
            return u is v
        return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol)
    return u == v


def _exact_part(row) -> tuple:
    return tuple((None if isinstance(v, float) else _key((v,))) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> str | None:
    """None when both lists hold the same rows (floats within tolerance), else a message.

    Rows are grouped by their non-float fields; within a group, each row
    must pair with a distinct row whose floats are close.
    """
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    groups: dict[tuple, list[tuple]] = {}
    for r in right:
        groups.setdefault(_exact_part(r), []).append(r)
    for g in groups.values():
        g.sort(key=_key)
    for x in sorted(left, key=_key):
        bucket = groups.get(_exact_part(x))
        if not bucket:
            return f"no counterpart for {x}"
        for i, y in enumerate(bucket):
            if len(x) == len(y) and all(_close(u, v, rel, abs_tol) for u, v in zip(x, y)):
                bucket.pop(i)
                break
        else:
            return f"no close counterpart for {x}; nearest {bucket[0]}"
    return None
