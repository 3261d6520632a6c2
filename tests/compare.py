"""Comparing a Spark result with expected rows, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1).scaleb(v.as_tuple().exponent)))
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row: tuple) -> tuple:
    return tuple(("~", round(v, 3)) if isinstance(v, float) else ("", v) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], limit: int = 10) -> None:
    cg, cw = Counter(got), Counter(want)
    extra, missing = cg - cw, cw - cg
    if extra and missing and sum(extra.values()) == sum(missing.values()):
        e = sorted(extra.elements(), key=lambda r: repr(_coarse(r)))
        m = sorted(missing.elements(), key=lambda r: repr(_coarse(r)))
        if all(_close(x, y) for x, y in zip(e, m)):
            return
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"unexpected {list(extra.items())[:limit]}; missing {list(missing.items())[:limit]}"
    )
