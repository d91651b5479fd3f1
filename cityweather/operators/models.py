"""Per-group statistical models expressed as aggregates.

Correlations and least squares need only how many rows a group has, the mean of each measure and
the summed products of deviations from these means. Such moments of parts merge into those of the whole, so rows
can be summed up wherever they lie, before anything is joined or grouped by area. Ordinary least squares with three regressors is then
solved by Cramer's rule in column expressions, for any number of groups and rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _products(measures: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(measures) for b in measures[i:]]


def moments(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Moments per group of ``keys`` and per set of measures that are given together.

    Columns: keys, n, the mean ``m_<a>`` of each measure and ``s_<a>_<b>`` for each two, in the order of ``measures``:
    the sum of the products of their deviations. What a set lacks is null.
    """
    given = [F.col(m).isNotNull().alias(f"_has_{m}") for m in measures]
    ends = [end(m).alias(f"_{name}_{m}") for m in measures for name, end in (("low", F.min), ("high", F.max))]
    sums = df.groupBy(*keys, *given).agg(
        F.count(F.lit(1)).alias("n"), *ends, *[F.avg(m).alias(f"m_{m}") for m in measures],
        *[F.covar_pop(a, b).alias(f"s_{a}_{b}") for a, b in _products(measures)],
    )
    # rounding must not make a constant measure vary
    varies = {m: F.col(f"_low_{m}") < F.col(f"_high_{m}") for m in measures}
    means = [F.greatest(f"_low_{m}", F.least(f"_high_{m}", f"m_{m}")).alias(f"m_{m}") for m in measures]
    products = [
        F.when(varies[a] & varies[b], F.col(f"s_{a}_{b}") * F.col("n")).when(~varies[a] | ~varies[b], 0.0).alias(f"s_{a}_{b}") for a, b in _products(measures)
    ]
    return sums.select(*keys, "n", *means, *products)


def merged_moments(parts: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The moments of each group of ``keys`` from those of its parts, which all have every measure."""
    # equal structs may hold nulls
    parts = parts.withColumn("_group", F.struct(F.lit(True).alias("any"), *keys))
    means = [
        F.greatest(F.min(f"m_{m}"), F.least(F.max(f"m_{m}"), F.sum(F.col("n") * F.col(f"m_{m}")) / F.sum("n"))).alias(f"_m_{m}") for m in measures
    ]
    whole = parts.groupBy("_group").agg(*means)

    def off(m: str) -> Column:
        return F.col(f"m_{m}") - F.col(f"_m_{m}")

    merged = parts.join(whole, "_group").groupBy("_group").agg(
        F.sum("n").alias("n"), *[F.first(f"_m_{m}").alias(f"m_{m}") for m in measures],
        *[F.sum(F.col(f"s_{a}_{b}") + F.col("n") * off(a) * off(b)).alias(f"s_{a}_{b}") for a, b in _products(measures)],
    )
    return merged.select(*[F.col(f"_group.{k}").alias(k) for k in keys], *merged.columns[1:])


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def ols3(
    df: DataFrame,
    key: str,
    y: str,
    xs: tuple[str, str, str],
    min_rows: int = 5,
    rank_tolerance: float = 1e-10,
) -> DataFrame:
    """Per ``key``: least-squares fit y = intercept + b1 x1 + b2 x2 + b3 x3.

    Rows with a null in y or any x are dropped. Groups with fewer than
    ``min_rows`` rows or a rank-deficient design are left out. Columns: key,
    n, intercept, b_<x> for each x, r2 (null when y is constant).
    """
    cols = [y, *xs]
    return least_squares(moments(df, [key], cols), key, y, xs, min_rows, rank_tolerance)


def least_squares(
    parts: DataFrame,
    key: str,
    y: str,
    xs: tuple[str, str, str],
    min_rows: int = 5,
    rank_tolerance: float = 1e-10,
) -> DataFrame:
    """The fit of :func:`ols3` from the :func:`moments` of y and the xs, in this order, over parts of each group."""
    cols = [y, *xs]
    complete = parts.where(F.col(key).isNotNull())
    for c in cols:
        complete = complete.where(F.col(f"m_{c}").isNotNull())
    sums = merged_moments(complete, [key], cols)

    def s(a: str, b: str) -> Column:
        i, j = cols.index(a), cols.index(b)
        a, b = (a, b) if i <= j else (b, a)
        return F.col(f"s_{a}_{b}")

    sxx = [[s(a, b) for b in xs] for a in xs]
    sxy = [s(a, y) for a in xs]
    det = _det3(sxx)
    scale = s(xs[0], xs[0]) * s(xs[1], xs[1]) * s(xs[2], xs[2])
    coefs = []
    for k in range(3):
        m = [[sxy[i] if j == k else sxx[i][j] for j in range(3)] for i in range(3)]
        coefs.append(_det3(m) / det)
    out = sums.where((F.col("n") >= min_rows) & (F.abs(det) > F.lit(rank_tolerance) * F.abs(scale)))
    out = out.select(key, "n", *[c.alias(f"b_{x}") for c, x in zip(coefs, xs)], F.col(f"s_{y}_{y}").alias("_syy"), *sxy_cols(sxy), *[f"m_{c}" for c in cols])
    intercept = F.col(f"m_{y}")
    for x in xs:
        intercept = intercept - F.col(f"b_{x}") * F.col(f"m_{x}")
    sse = F.col("_syy")
    for i, x in enumerate(xs):
        sse = sse - F.col(f"b_{x}") * F.col(f"_sxy{i}")
    r2 = F.when(F.col("_syy") > 0, F.lit(1.0) - sse / F.col("_syy"))
    return out.select(key, "n", intercept.alias("intercept"), *[f"b_{x}" for x in xs], r2.alias("r2"))


def sxy_cols(sxy: list[Column]) -> list[Column]:
    return [c.alias(f"_sxy{i}") for i, c in enumerate(sxy)]


def pairwise_correlations(parts: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per ``key`` and unordered pair of measures (x listed before y): n and Pearson r.

    ``parts`` are the :func:`moments` of the measures over parts of each group. A pair counts the rows where both
    are non-null, and has a row if there is at least one; r is null when n < 2 or either is constant. Columns: key, x, y, n, r.
    """
    pairs = [(a, b) for a, b in _products(measures) if a != b]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"m_{a}").alias("m_x"), F.col(f"m_{b}").alias("m_y"),
                F.col(f"s_{a}_{a}").alias("s_x_x"), F.col(f"s_{a}_{b}").alias("s_x_y"), F.col(f"s_{b}_{b}").alias("s_y_y"),
            )
            for a, b in pairs
        ]
    )
    both = parts.select(key, "n", F.explode(entries).alias("e")).select(key, "n", "e.*").where("m_x IS NOT NULL AND m_y IS NOT NULL")
    r = F.try_divide("s_x_y", F.nullif(F.sqrt("s_x_x") * F.sqrt("s_y_y"), F.lit(0.0)))
    return merged_moments(both, [key, "x", "y"], ["x", "y"]).select(key, "x", "y", "n", F.when(~F.isnan(r), r).alias("r"))
