"""Hypothesis tests and least-squares trends as grouped aggregates.

Each test reduces the rows to a handful of sufficient statistics per ``by`` group with
built-in aggregates (combined map-side), then evaluates the statistic and its p-value as
column expressions. Where ranks or medians are needed, the work is done on counts per
distinct value, so memory follows the number of distinct values, not rows.
A degenerate group (too few rows, zero variance, an empty sample) yields NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grist.functions.distributions import chi2_upper_p, erfc, f_upper_p, normal_two_sided_p, t_two_sided_p
from grist.operators.aggregates import exact_median
from grist.operators.positions import with_running_total


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _safe_div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


# ------------------------------------------------------------------------ Student t

def two_sample_t(df: DataFrame, in_second: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Two-sample Student t-test with pooled variance, two-sided.

    ``in_second`` is a boolean column: false rows form the first sample, true rows the second.
    Returns by..., n1, n2, t, dof, p_value.
    """
    v = _d(value)
    first, second = ~F.col(in_second), F.col(in_second)
    g = df.where(F.col(value).isNotNull() & F.col(in_second).isNotNull()).groupBy(*by).agg(
        F.count(F.when(first, v)).alias("n1"), F.count(F.when(second, v)).alias("n2"),
        F.avg(F.when(first, v)).alias("m1"), F.avg(F.when(second, v)).alias("m2"),
        F.var_samp(F.when(first, v)).alias("v1"), F.var_samp(F.when(second, v)).alias("v2"))
    dof = F.col("n1") + F.col("n2") - 2
    pooled = _safe_div((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2"), dof)
    se = F.sqrt(pooled * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    t = F.when((F.col("n1") >= 2) & (F.col("n2") >= 2), _safe_div(F.col("m1") - F.col("m2"), se))
    return g.select(*by, "n1", "n2", t.alias("t"), dof.alias("dof"),
                    F.when(t.isNotNull(), t_two_sided_p(t, dof)).alias("p_value"))


# ------------------------------------------------------------- D'Agostino-Pearson K²

def k2_statistic(n: Column, skew: Column, kurt_excess: Column) -> Column:
    """D'Agostino-Pearson K² from the count and the population skewness and excess kurtosis."""
    n = n.cast("double")
    y = skew * F.sqrt((n + 1) * (n + 3) / ((n - 2) * 6.0))
    beta2 = 3.0 * (n * n + n * 27 - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt((beta2 - 1) * 2) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)
    b2 = kurt_excess + 3
    mean_b2 = (n - 1) * 3.0 / (n + 1)
    var_b2 = n * 24.0 * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - mean_b2) / F.sqrt(var_b2)
    sqrt_beta1 = ((n * n - n * 5 + 2) * 6.0 / ((n + 7) * (n + 9))) * F.sqrt((n + 3) * (n + 5) * 6.0 / (n * (n - 2) * (n - 3)))
    a = F.lit(6.0) + (F.lit(8.0) / sqrt_beta1) * (F.lit(2.0) / sqrt_beta1 + F.sqrt(F.lit(1.0) + F.lit(4.0) / (sqrt_beta1 * sqrt_beta1)))
    term1 = F.lit(1.0) - F.lit(2.0) / (a * 9)
    denom = F.lit(1.0) + x * F.sqrt(F.lit(2.0) / (a - 4))
    z2 = (term1 - F.cbrt((F.lit(1.0) - F.lit(2.0) / a) / denom)) / F.sqrt(F.lit(2.0) / (a * 9))
    return z1 * z1 + z2 * z2


def normality_test(df: DataFrame, value: str, by: Sequence[str] = (), min_rows: int = 8) -> DataFrame:
    """D'Agostino-Pearson K² test per group: by..., n, k2, p_value (NULL below ``min_rows`` or if constant)."""
    v = _d(value)
    g = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.var_pop(v).alias("__var"), F.skewness(v).alias("__skew"),
        F.kurtosis(v).alias("__kurt"))
    ok = (F.col("n") >= min_rows) & (F.col("__var") > 0)
    k2 = F.when(ok, k2_statistic(F.col("n"), F.col("__skew"), F.col("__kurt")))
    return g.select(*by, "n", k2.alias("k2")).withColumn("p_value", F.exp(-F.col("k2") / 2))


# ------------------------------------------------------------------- Brown-Forsythe

def levene_median(df: DataFrame, sample: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Levene's test centred on each sample's median (Brown-Forsythe): by..., k, n, w, p_value.

    The medians are exact (``aggregates.exact_median``, which never holds a sample's values
    in one task) and are joined back to the rows as a small table.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & F.col(sample).isNotNull()).select(*by, sample, _d(value).alias("__x"))
    med = exact_median(rows, [*by, sample], "__x", name="__med")
    dev = rows.join(med, [*by, sample]).withColumn("__z", F.abs(F.col("__x") - F.col("__med")))
    per = dev.groupBy(*by, sample).agg(F.count(F.lit(1)).alias("__n"), F.avg("__z").alias("__zbar"),
                                       F.var_samp("__z").alias("__zvar"))
    per = per.withColumn("__ss", F.coalesce((F.col("__n") - 1) * F.col("__zvar"), F.lit(0.0)))
    tot = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.sum("__n").alias("n"),
        F.sum(F.col("__n") * F.col("__zbar")).alias("__sz"), F.sum(F.col("__n") * F.col("__zbar") * F.col("__zbar")).alias("__szz"),
        F.sum("__ss").alias("__within"))
    between = F.col("__szz") - F.col("__sz") * F.col("__sz") / F.col("n")
    w = F.when((F.col("k") >= 2) & (F.col("n") > F.col("k")),
               _safe_div((F.col("n") - F.col("k")) * between, (F.col("k") - 1) * F.col("__within")))
    return tot.select(*by, "k", "n", w.alias("w"),
                      f_upper_p(w, F.col("k") - 1, F.col("n") - F.col("k")).alias("p_value"))


# ------------------------------------------------------------------- Mann-Whitney U

def mann_whitney(df: DataFrame, in_second: str, value: str, by: Sequence[str] = (),
                 alternative: str = "two-sided") -> DataFrame:
    """Mann-Whitney U test with mid-ranks for ties, tie-corrected variance and continuity
    correction 0.5, by the normal approximation: by..., n1, n2, u1, z, p_value.

    Ranks come from counts per distinct value: a value seen t times with c smaller rows has
    rank c + (t+1)/2. The running count c is a distributed running total over the distinct
    values, so a group with many distinct values is not gathered into one task.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & F.col(in_second).isNotNull())
    counts = rows.groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("__t"), F.count(F.when(~F.col(in_second), F.lit(1))).alias("__t1"))
    ranked = with_running_total(counts, by, value, "__t", "__below")
    t, t1 = F.col("__t").cast("double"), F.col("__t1").cast("double")
    g = ranked.groupBy(*by).agg(
        F.sum("__t1").alias("n1"), (F.sum("__t") - F.sum("__t1")).alias("n2"),
        F.sum(t1 * (F.col("__below") + (t + 1) / 2)).alias("__r1"),
        F.sum(t * t * t - t).alias("__ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u1 = F.col("__r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((big_n + 1) - _safe_div(F.col("__ties"), big_n * (big_n - 1))))
    if alternative == "two-sided":
        z = _safe_div(F.greatest(F.abs(u1 - mu) - 0.5, F.lit(0.0)), sigma)
        p = F.least(normal_two_sided_p(z), F.lit(1.0))
    elif alternative in ("greater", "less"):
        u = u1 if alternative == "greater" else (n1 * n2 - u1)
        z = _safe_div(u - mu - 0.5, sigma)
        p = erfc(z / F.lit(2 ** 0.5)) / 2
    else:
        raise ValueError("alternative must be two-sided, greater or less")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sigma > 0)
    return g.select(*by, "n1", "n2", u1.alias("u1"), F.when(ok, z).alias("z"), F.when(ok, p).alias("p_value"))


# ------------------------------------------------------------------- chi-square 2×2

def chi_square_2x2(a: Column, b: Column, c: Column, d: Column, correction: bool = True) -> tuple[Column, Column]:
    """Chi-square test of independence on the table ((a, b), (c, d)), with Yates' correction
    (each |O-E| reduced by at most 0.5) when ``correction``. Returns (statistic, p_value);
    NULL when a margin is zero."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    cells = [(a, r1, c1), (b, r1, c2), (c, r2, c1), (d, r2, c2)]
    shift = 0.5 if correction else 0.0
    terms = []
    for o, rt, ct in cells:
        e = rt * ct / n
        dev = F.greatest(F.abs(o - e) - shift, F.lit(0.0))
        terms.append(dev * dev / e)
    ok = (r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0)
    stat = F.when(ok, terms[0] + terms[1] + terms[2] + terms[3])
    return stat, chi2_upper_p(stat, F.lit(1.0))


def contingency_test(df: DataFrame, row: str, column: str, count: str) -> DataFrame:
    """Chi-square test of independence of two categories with any number of values, and how far each cell stands out.

    Returns row, column, observed, expected, residual, df, statistic and p_value for every pair of a row and a column
    value, also where none was counted. ``expected`` comes from the margins, ``residual`` is the difference in standard
    errors. The last three columns are the same everywhere. Two by two tables get Yates' correction; a p-value under
    1e-12 is given as 0. With a single row or column value nothing can depend, and the test is NULL. NULL values are left out.
    """
    cells = df.where(F.col(row).isNotNull() & F.col(column).isNotNull()).groupBy(row, column).agg(F.sum(count).cast("long").alias("observed"))
    rows = cells.groupBy(row).agg(F.sum("observed").alias("__r"))
    margin = cells.groupBy(column).agg(F.sum("observed").alias("__c"))
    # both of these have one row
    whole = margin.agg(F.collect_list(F.struct(column, "__c")).alias("__columns"), F.sum("__c").alias("__n"))
    free = rows.agg((F.count("*") - 1).alias("__rows"))
    crossed = rows.crossJoin(whole.crossJoin(free)).select(row, "__r", "__n", (F.col("__rows") * (F.size("__columns") - 1)).alias("df"), F.inline("__columns"))
    expected = F.try_divide(F.col("__r").cast("double") * F.col("__c"), F.col("__n"))
    table = (crossed.join(cells, [row, column], "left").withColumn("observed", F.coalesce("observed", F.lit(0))).withColumn("expected", expected))
    off = F.abs(F.col("observed") - F.col("expected"))
    off = F.when(F.col("df") == 1, F.greatest(off - 0.5, F.lit(0.0))).otherwise(off)
    statistic = table.agg(F.sum(F.try_divide(off * off, F.col("expected"))).alias("__s"))
    error = F.sqrt(F.col("expected") * (1 - F.col("__r") / F.col("__n")) * (1 - F.col("__c") / F.col("__n")))
    tested = F.col("df") > 0
    p = chi2_upper_p(F.col("__s"), F.col("df"))
    return table.crossJoin(statistic).select(
        row, column, "observed", "expected", F.when(tested, F.try_divide(F.col("observed") - F.col("expected"), error)).alias("residual"),
        F.col("df").cast("long").alias("df"), F.when(tested, F.col("__s")).alias("statistic"),
        F.when(tested, F.when(p < 1e-12, 0.0).otherwise(p)).alias("p_value"))


# --------------------------------------------------------------------- linear trend

def linear_trend(df: DataFrame, x: str | Column, y: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of y on x per group: by..., n, slope, intercept, r, stderr, p_value.

    Centred sums (``regr_*``) keep precision when x is large, such as epoch seconds.
    """
    xc, yc = _d(x), _d(y)
    g = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"), F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"), F.regr_sxx(yc, xc).alias("__sxx"),
        F.regr_sxy(yc, xc).alias("__sxy"), F.regr_syy(yc, xc).alias("__syy"))
    ok = (F.col("n") >= 3) & (F.col("__sxx") > 0)
    sxx, sxy, syy = F.col("__sxx"), F.col("__sxy"), F.col("__syy")
    r = F.when(syy > 0, sxy / F.sqrt(sxx * syy))
    resid = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    stderr = F.sqrt(resid / ((F.col("n") - 2) * sxx))
    t = _safe_div(F.col("slope"), stderr)
    p = F.when(stderr == 0, F.lit(0.0)).otherwise(t_two_sided_p(t, F.col("n") - 2))
    return g.select(*by, "n", F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, r).alias("r"),
                    F.when(ok, stderr).alias("stderr"), F.when(ok, p).alias("p_value"))
