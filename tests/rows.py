"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(got: Counter, want: Counter) -> str:
    return (f"got {sum(got.values())} rows, want {sum(want.values())}; "
            f"missing {list((want - got).elements())[:3]}; extra {list((got - want).elements())[:3]}")
