"""Correlations, trend lines, intervals and standardisation.

All statistics are aggregate expressions, so they run as partial aggregates
on the executors and merge; the per-row results (fitted values, z-scores)
read their few constants from a scalar subquery that Spark evaluates once.
Correlations use the guarded expressions of ``regiopanel.functions.stats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import pearson_parts
from regiopanel.functions.stats import NOISE, spread_out
from regiopanel.operators.aggregate import ranked
from regiopanel.sources import workspace

Z_95 = 1.959963984540054  # two-sided 95% quantile of the standard normal


def pearson_table(df: DataFrame, x: str, y: str, label: str | None = None) -> DataFrame:
    """One row: ``n_pairs`` (complete pairs) and guarded Pearson ``r``."""
    parts = pearson_parts(F.col(x), F.col(y))
    out = df.agg(parts["n"].cast("bigint").alias("n_pairs"), parts["r"].alias("r"))
    return out.select(F.lit(label).alias("pair"), "n_pairs", "r") if label is not None else out


def pearson_by_group(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per non-null ``key``: ``n_pairs``, guarded ``r`` and its sign (NULL when r is NULL)."""
    parts = pearson_parts(F.col(x), F.col(y))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(parts["n"].cast("bigint").alias("n_pairs"), parts["r"].alias("r"))
        .withColumn("positive", F.col("r") > 0)
    )


def corr_matrix(df: DataFrame, measures: Sequence[str], places: int | None = None) -> DataFrame:
    """Pairwise-complete correlation matrix in long form ``(col_a, col_b, r)``.

    One aggregate computes every unordered pair once; the matrix is mirrored
    from it, so it is exactly symmetric. The diagonal is 1 unless the column
    has fewer than two values or does not vary (then NULL).
    """
    aggs = []
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            if j < i:
                continue
            parts = pearson_parts(F.col(a), F.col(b), places)
            r = F.when(parts["ok"], F.lit(1.0)) if i == j else parts["r"]
            aggs.append(r.alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            lo, hi = min(i, j), max(i, j)
            cells.append(
                F.struct(
                    F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r_{lo}_{hi}").alias("r")
                )
            )
    return wide.select(F.inline(F.array(*cells)))


def lower_triangle(matrix: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The pairs whose ``col_a`` comes later than ``col_b`` in ``measures`` (no diagonal)."""
    pos = {m: i for i, m in enumerate(measures)}
    pairs = [(a, b) for a in measures for b in measures if pos[a] > pos[b]]
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | ((F.col("col_a") == a) & (F.col("col_b") == b))
    return matrix.where(cond)


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with a 95% band for the mean line.

    Rows with both values form the fit. ``slope`` and ``intercept`` are NULL
    with fewer than two rows or a constant ``x``. The band is
    ``fitted +- z * s * sqrt(1/n + (x - mean_x)^2 / Sxx)`` with
    ``s^2 = SSE / (n - 2)`` (``n - 2`` floored at 1), a repeatable normal
    approximation.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)
    )
    n = F.count(F.lit(1))
    ok = (n >= 2) & (F.max(x) > F.min(x))
    sxx = F.var_pop(x) * n
    syy = F.var_pop(y) * n
    sxy = F.covar_pop(x, y) * n
    fit = rows.agg(
        F.struct(
            F.when(ok, F.try_divide(sxy, sxx)).alias("slope"),
            n.cast("double").alias("n"),
            F.avg(x).alias("mx"),
            F.avg(y).alias("my"),
            sxx.alias("sxx"),
            F.greatest(F.lit(0.0), syy - F.try_divide(sxy * sxy, sxx)).alias("sse"),
        ).alias("f")
    ).scalar()
    slope = fit.getField("slope")
    intercept = fit.getField("my") - slope * fit.getField("mx")
    fitted = intercept + slope * F.col(x)
    s = F.sqrt(F.try_divide(fit.getField("sse"), F.greatest(fit.getField("n") - 2, F.lit(1.0))))
    half = F.lit(Z_95) * s * F.sqrt(
        F.lit(1.0) / fit.getField("n")
        + F.try_divide(F.pow(F.col(x) - fit.getField("mx"), 2), fit.getField("sxx"))
    )
    return rows.select(
        x,
        y,
        slope.alias("slope"),
        intercept.alias("intercept"),
        fitted.alias("fitted"),
        (fitted - half).alias("lower"),
        (fitted + half).alias("upper"),
    )


def mean_interval(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Per non-null ``key`` and measure: ``n``, ``mean`` and a 95% interval.

    The interval is ``mean +- z * sd / sqrt(n)`` with the sample deviation;
    NULL when ``n < 2``.
    """
    long = df.where(F.col(key).isNotNull()).select(
        key,
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
        ),
    )
    stats = long.groupBy(key, "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("_sd")
    )
    half = F.when(F.col("n") >= 2, F.lit(Z_95) * F.col("_sd") / F.sqrt(F.col("n")))
    return stats.select(
        key,
        "measure",
        "n",
        "mean",
        (F.col("mean") - half).alias("lower"),
        (F.col("mean") + half).alias("upper"),
    )


def zscores(df: DataFrame, columns: Sequence[str], prefix: str = "z_", stats_from: DataFrame | None = None) -> DataFrame:
    """Standardise ``columns``: ``(x - mean) / sd`` with the population deviation.

    Moments come from ``stats_from`` (default: ``df`` itself), over each
    column's non-null values. A column that only varies by rounding noise there gives 0 for
    every non-null value, whatever rounding noise its deviation carries.
    """
    source = stats_from if stats_from is not None else df
    moments = source.agg(
        F.struct(
            *[
                F.struct(
                    F.avg(c).alias("m"),
                    F.stddev_pop(c).alias("s"),
                    spread_out(F.col(c)).alias("varies"),
                ).alias(c)
                for c in columns
            ]
        ).alias("moments")
    ).scalar()
    out = {}
    for c in columns:
        m = moments.getField(c)
        z = F.try_divide(F.col(c) - m.getField("m"), m.getField("s"))
        out[f"{prefix}{c}"] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            F.coalesce(m.getField("varies"), F.lit(False)), z
        ).otherwise(F.lit(0.0))
    return df.withColumns(out)


def _is_number(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def within_group_slopes(df: DataFrame, group: str, drivers: Sequence[str], outcome: str, places: int = 6) -> DataFrame:
    """How ``outcome`` moves with each driver inside groups: ``driver, n_rows, n_states, slope, r``.

    Every value counts as its distance from its own group's mean over the complete rows of the driver, so
    lasting differences between groups have no part in it. Each group is reduced to its sums of squares
    and products, which merge, so the rows are read once and a large group is spread over tasks.
    Values of a group that agree to ``places`` decimals count as constant; ``slope`` and ``r`` are NULL when nothing varies.
    """
    cells = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).cast("double").alias("x")) for d in drivers])
    long = df.select(F.col(group).alias("g"), F.col(outcome).cast("double").alias("y"), F.inline(cells))
    rows = long.where(F.col("g").isNotNull() & _is_number("x") & _is_number("y"))

    def squares(c: str) -> Column:
        constant = F.max(F.round(c, places)) == F.min(F.round(c, places))
        return F.when(constant, 0.0).otherwise(F.var_pop(c) * F.count("*"))

    groups = rows.groupBy("driver", "g").agg(
        F.count("*").alias("n"), squares("x").alias("xx"), squares("y").alias("yy"), (F.covar_pop("x", "y") * F.count("*")).alias("xy"))
    xy = F.sum(F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy")).otherwise(0.0))
    xx, yy = F.sum("xx"), F.sum("yy")
    r = F.when((xx > 0) & (yy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))))
    found = groups.groupBy("driver").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_states"), F.when(xx > 0, F.try_divide(xy, xx)).alias("slope"), r.alias("r"))
    every = df.sparkSession.createDataFrame([(d,) for d in drivers], "driver string")
    zero = F.lit(0).cast("bigint")
    return every.join(found, "driver", "left").select(
        "driver", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_states", zero).alias("n_states"), "slope", "r")


def bootstrap_interval(df: DataFrame, unit: str, x: str, y: str, resamples: int = 10_000, seed: int = 42) -> DataFrame:
    """One row: ``n_units``, Pearson ``r`` and the ``low`` and ``high`` ends of its 95% bootstrap interval.

    A resample draws as many units as there are, with replacement, and takes all complete pairs of each; drawing
    units, not pairs, keeps related pairs together. Draws are a hash of the resample, the draw and ``seed``, so they
    don't depend on how rows are ordered or partitioned. Units are reduced to mergeable sums first: a
    resample costs one row per unit, however many pairs lie behind it. Resamples without a
    correlation are left out, and the ends are NULL when ``r`` is.
    """
    pairs = df.select(F.col(unit).alias("unit"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        _is_number("x") & _is_number("y"))
    centre = pairs.agg(F.struct(F.avg("x").alias("x"), F.avg("y").alias("y"))).scalar()
    dx, dy = F.col("x") - centre.getField("x"), F.col("y") - centre.getField("y")
    sums = {"n": F.count("*"), "sx": F.sum(dx), "sy": F.sum(dy), "sxx": F.sum(dx * dx), "syy": F.sum(dy * dy), "sxy": F.sum(dx * dy)}
    ends = {f"{end}_{c}": f(c) for end, f in (("min", F.min), ("max", F.max)) for c in ("x", "y")}
    units = pairs.groupBy("unit").agg(*[a.alias(name) for name, a in {**sums, **ends}.items()])
    workspace.checkpoint_root(df.sparkSession)
    placed = ranked(units, [F.col("unit").asc_nulls_first()], "place").checkpoint()
    n_units = placed.count()

    drawn = df.sparkSession.range(resamples).select("id", F.explode(F.sequence(F.lit(1), F.lit(max(n_units, 1)))).alias("draw"))
    place = (F.pmod(F.xxhash64("id", "draw", F.lit(seed)), F.lit(max(n_units, 1))) + 1).cast("int")
    total = drawn.select("id", place.alias("place")).join(placed, "place").groupBy("id").agg(
        *[F.sum(name).alias(name) for name in sums], *[(F.min if name.startswith("min") else F.max)(name).alias(name) for name in ends])

    def varies(c: str) -> Column:
        low, high = F.col(f"min_{c}"), F.col(f"max_{c}")
        return high - low > F.lit(NOISE) * F.greatest(F.abs(high), F.abs(low))

    def spread(c: str) -> Column:
        return F.col(f"s{c}{c}") - F.col(f"s{c}") * F.col(f"s{c}") / F.col("n")

    r = F.try_divide(F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n"), F.sqrt(spread("x") * spread("y")))
    resampled = total.where((F.col("n") >= 2) & varies("x") & varies("y")).select(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"))
    bounds = resampled.agg(F.percentile("r", F.array(F.lit(0.025), F.lit(0.975)))).scalar()
    whole = pairs.agg(pearson_parts(F.col("x"), F.col("y"))["r"].alias("r"))
    known = F.col("r").isNotNull()
    return whole.select(F.lit(n_units).cast("bigint").alias("n_units"), "r",
                        F.when(known, F.get(bounds, 0)).alias("low"), F.when(known, F.get(bounds, 1)).alias("high"))
