"""Order-insensitive comparison of result rows with a float tolerance."""

import datetime as dt
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(rows, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return x == y or (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-12, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def _exact_part(row):
    return repr(tuple(None if isinstance(v, (float, tuple)) else v for v in row))


def _match_within(a_rows, e_rows, tol):
    """Pair every expected row with a distinct actual row equal in its
    non-float fields and within ``tol`` in its floats (rounding to fixed
    digits alone can split two equal sums that differ in the last bit)."""
    if len(a_rows) != len(e_rows):
        return False
    buckets = {}
    for r in a_rows:
        buckets.setdefault(_exact_part(r), []).append(r)
    for r in e_rows:
        bucket = buckets.get(_exact_part(r), [])
        hit = next((i for i, c in enumerate(bucket) if _close(c, r, tol)), None)
        if hit is None:
            return False
        bucket.pop(hit)
    return True


def assert_same_rows(actual, expected, digits=6):
    a, e = canonical(actual, digits), canonical(expected, digits)
    if a == e:
        return
    if _match_within(canonical(actual, 15), canonical(expected, 15), 10.0 ** -(digits + 3)):
        return
    sa, se = set(a), set(e)
    missing = [r for r in e if r not in sa][:3]
    extra = [r for r in a if r not in se][:3]
    raise AssertionError(f"{len(a)} rows against {len(e)}; expected but absent: {missing}; "
                         f"present but unexpected: {extra}")
