"""Order-insensitive comparison of two result tables, with float tolerance.

Used to check a Spark result against another engine's answer for the same
question: rows are matched as multisets after normalising values, so neither
row order nor tiny floating-point summation differences matter.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0) if abs(v) >= 1 else digits)
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    """Rows as a multiset of tuples with floats rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(left_rows, right_rows, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in the left and only in the right result, floats compared with ``rel``.

    Rows are paired after sorting on values rounded to six significant digits,
    then compared with a relative tolerance, so summation-order noise in the
    last digits does not count as a difference.
    """
    a = sorted((tuple(_norm(x, 17) for x in r) for r in left_rows), key=lambda r: _sort_key(_norm(r, 6)))
    b = sorted((tuple(_norm(x, 17) for x in r) for r in right_rows), key=lambda r: _sort_key(_norm(r, 6)))
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return [], []
    ca, cb = normalise(left_rows), normalise(right_rows)
    only_a, only_b = list((ca - cb).elements()), list((cb - ca).elements())
    if not only_a and not only_b:
        return a[:1], b[:1]
    return only_a, only_b
