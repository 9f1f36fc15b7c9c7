"""Guarded correlation expressions.

Spark's ``corr`` throws on a constant column under ANSI mode, and with some
partitionings returns rounding noise instead. The expressions here work on
complete pairs only (both values non-null) and return NULL unless there are at
least two pairs and both columns actually vary (``max > min``), so a constant
column never yields a number, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Values closer together than this share of their size differ by rounding noise only.
NOISE = 1e-10


def spread_out(x: Column) -> Column:
    """Aggregate: ``max > min`` by more than rounding noise."""
    return F.max(x) - F.min(x) > F.lit(NOISE) * F.greatest(F.abs(F.max(x)), F.abs(F.min(x)))


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def pearson_parts(x: Column, y: Column, places: int | None = None) -> dict[str, Column]:
    """Aggregate expressions behind a guarded Pearson r.

    ``places``: when given, a column whose values agree to that many decimal
    places counts as constant (for inputs that are themselves means, where
    float noise would make a constant look variable).
    """
    x = _nan_to_null(x.cast("double"))
    y = _nan_to_null(y.cast("double"))
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    gx = F.round(xs, places) if places is not None else xs
    gy = F.round(ys, places) if places is not None else ys
    n = F.count(xs)
    ok = (n >= 2) & spread_out(gx) & spread_out(gy)
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys)))
    return {"n": n, "ok": ok, "r": F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))}


def pearson(x: Column, y: Column, places: int | None = None) -> Column:
    """Guarded Pearson r as one aggregate expression."""
    return pearson_parts(x, y, places)["r"]


def varies(x: Column, places: int | None = None) -> Column:
    """Aggregate: at least two non-null values and ``max > min`` (optionally after rounding)."""
    x = _nan_to_null(x.cast("double"))
    g = F.round(x, places) if places is not None else x
    return (F.count(x) >= 2) & spread_out(g)
