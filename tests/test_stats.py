"""Test statistics against published values and independent NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from grist.functions.distributions import chi2_upper_p, f_upper_p, normal_two_sided_p, t_two_sided_p
from grist.operators.histogram import equal_width_histogram
from grist.operators.stats import chi_square_2x2, contingency_test, levene_median, linear_trend, mann_whitney, normality_test, two_sample_t
from grist.operators.tukey import studentized_range_cdf, studentized_range_quantile, tukey_hsd


def t_sf_two_sided(t, dof):
    """Two-sided t tail by numerical integration of the density (independent of the library)."""
    xs = np.linspace(abs(t), abs(t) + 200, 400001)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    dens = c * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
    return 2 * np.trapezoid(dens, xs)


def test_distribution_tails(spark):
    row = spark.range(1).select(
        t_two_sided_p(F.lit(2.228138852), F.lit(10)).alias("t"), chi2_upper_p(F.lit(3.841458821), F.lit(1)).alias("c"),
        normal_two_sided_p(F.lit(1.959963985)).alias("z"), f_upper_p(F.lit(4.964602744), F.lit(1), F.lit(10)).alias("f"),
        t_two_sided_p(F.lit(None).cast("double"), F.lit(5)).alias("n")).first()
    assert row["t"] == pytest.approx(0.05, abs=1e-8)
    assert row["c"] == pytest.approx(0.05, abs=1e-8)
    assert row["z"] == pytest.approx(0.05, abs=1e-8)
    assert row["f"] == pytest.approx(0.05, abs=1e-8)
    assert row["n"] is None


def test_two_sample_t_matches_numpy(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(0, 1, 40), rng.normal(0.5, 1.3, 25)
    df = spark.createDataFrame([(False, float(x)) for x in a] + [(True, float(x)) for x in b], "g boolean, x double")
    row = two_sample_t(df, "g", "x").first()
    sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert row["t"] == pytest.approx(t, rel=1e-10)
    assert row["p_value"] == pytest.approx(t_sf_two_sided(t, len(a) + len(b) - 2), rel=1e-5)


def test_chi_square_yates_on_known_table(spark):
    stat, p = chi_square_2x2(F.lit(10), F.lit(20), F.lit(20), F.lit(10))
    row = spark.range(1).select(stat.alias("s"), p.alias("p")).first()
    assert row["s"] == pytest.approx(5.4)
    empty = spark.range(1).select(chi_square_2x2(F.lit(0), F.lit(0), F.lit(3), F.lit(4))[0].alias("s")).first()
    assert empty["s"] is None


def test_contingency_table_with_an_empty_cell(spark):
    table = np.array([[10, 20, 30, 5], [6, 9, 15, 0], [12, 18, 7, 11]])
    df = spark.createDataFrame([(f"r{i}", j, int(n)) for (i, j), n in np.ndenumerate(table) if n] + [(None, 1, 5)], "r string, c int, n long")
    rows = {(x.r, x.c): x for x in contingency_test(df, "r", "c", "n").collect()}
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    assert len(rows) == 12 and rows["r1", 3].observed == 0
    for (i, j), e in np.ndenumerate(expected):
        x = rows[f"r{i}", j]
        error = math.sqrt(e * (1 - table[i].sum() / table.sum()) * (1 - table[:, j].sum() / table.sum()))
        assert (x.expected, x.residual, x.df) == (pytest.approx(e), pytest.approx((table[i, j] - e) / error), 6)
        assert x.statistic == pytest.approx(((table - expected) ** 2 / expected).sum())
        # with six degrees of freedom the tail has a closed form
        h = x.statistic / 2
        assert x.p_value == pytest.approx(math.exp(-h) * (1 + h + h * h / 2))


def test_contingency_table_of_two_by_two_and_of_one_row(spark):
    two = contingency_test(spark.createDataFrame([("a", 0, 10), ("a", 1, 20), ("b", 0, 20), ("b", 1, 10)], "r string, c int, n long"), "r", "c", "n").first()
    assert (two.df, two.statistic) == (1, pytest.approx(5.4))
    one = contingency_test(spark.createDataFrame([("a", 0, 10), ("a", 1, 20)], "r string, c int, n long"), "r", "c", "n").collect()
    assert [(x.df, x.residual, x.statistic, x.p_value) for x in one] == [(0, None, None, None)] * 2


def test_tukey_by_month_equals_tests_made_apart(spark):
    from grist.operators.tukey import tukey_hsd
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(m, g, float(rng.normal(m * (g == "c"), 1))) for m in (1, 2) for g in "abc" for _ in range(5 + m)], "month int, g string, x double")
    both = sorted(map(tuple, tukey_hsd(df, "g", "x", by=["month"]).collect()))
    apart = sorted((m, *r) for m in (1, 2) for r in tukey_hsd(df.where(F.col("month") == m), "g", "x").collect())
    assert [r[:3] for r in both] == [r[:3] for r in apart] and len(both) == 6
    assert [r[3:7] for r in both] == [pytest.approx(r[3:7]) for r in apart]


def test_mann_whitney_matches_rank_formula(spark):
    a = [1, 2, 2, 3, 5, 5, 5, 9]
    b = [2, 3, 3, 4, 6, 7, 7, 8, 10, 10]
    df = spark.createDataFrame([(False, x) for x in a] + [(True, x) for x in b], "g boolean, x long")
    row = mann_whitney(df, "g", "x").first()
    allv = np.array(a + b, dtype=float)
    order = allv.argsort(kind="stable")
    ranks = np.empty(len(allv))
    for v in np.unique(allv):
        idx = np.nonzero(allv == v)[0]
        below = (allv < v).sum()
        ranks[idx] = below + (len(idx) + 1) / 2
    del order
    n1, n2 = len(a), len(b)
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(allv, return_counts=True)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = max(0.0, abs(u1 - n1 * n2 / 2) - 0.5) / sigma
    assert row["u1"] == pytest.approx(u1)
    assert row["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def k2_numpy(x):
    n = len(x)
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    z1 = math.asinh(y * math.sqrt((w2 - 1) / 2)) / math.sqrt(0.5 * math.log(w2))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    xx = (b2 - e) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    denom = 1 + xx * math.sqrt(2 / (a - 4.0))
    z2 = (1 - 2 / (9.0 * a) - np.cbrt((1 - 2.0 / a) / denom)) / math.sqrt(2 / (9.0 * a))
    return z1 * z1 + z2 * z2


def test_normality_matches_formula_and_degenerate_groups(spark):
    rng = np.random.default_rng(1)
    x = rng.gamma(2.0, 1.0, 60)
    rows = [("g", float(v)) for v in x] + [("few", 1.0)] * 5 + [("flat", 3.0)] * 20
    out = {r["k"]: r for r in normality_test(spark.createDataFrame(rows, "k string, x double"), "x", ["k"]).collect()}
    assert out["g"]["k2"] == pytest.approx(k2_numpy(x), rel=1e-9)
    assert out["g"]["p_value"] == pytest.approx(math.exp(-k2_numpy(x) / 2), rel=1e-9)
    assert out["few"]["k2"] is None and out["flat"]["p_value"] is None


def test_normality_rejection_rate_on_normal_samples(spark):
    rng = np.random.default_rng(7)
    rows = [(i, float(v)) for i in range(2000) for v in rng.normal(size=100)]
    res = normality_test(spark.createDataFrame(rows, "k int, x double"), "x", ["k"])
    rate = res.agg(F.avg((F.col("p_value") < 0.05).cast("double"))).first()[0]
    assert 0.035 < rate < 0.07


def test_levene_median_matches_numpy(spark):
    groups = {"a": [1.0, 2.0, 4.0, 8.0, 9.0], "b": [2.0, 2.5, 3.0, 3.5], "c": [10.0, 0.0, 5.0, 5.0, 6.0, 1.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    got = levene_median(spark.createDataFrame(rows, "g string, x double"), "g", "x").first()
    z = {g: np.abs(np.array(v) - np.median(v)) for g, v in groups.items()}
    n = sum(len(v) for v in z.values())
    k = len(z)
    zbar = np.concatenate(list(z.values())).mean()
    between = sum(len(v) * (v.mean() - zbar) ** 2 for v in z.values())
    within = sum(((v - v.mean()) ** 2).sum() for v in z.values())
    assert got["w"] == pytest.approx((n - k) / (k - 1) * between / within, rel=1e-10)


def test_linear_trend_matches_polyfit(spark):
    rng = np.random.default_rng(2)
    x = 1.4e9 + rng.uniform(0, 8e7, 300)
    y = 3e-8 * x + rng.normal(0, 1, 300)
    row = linear_trend(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double"), "x", "y").first()
    slope, intercept = np.polyfit(x - x.mean(), y, 1)
    assert row["slope"] == pytest.approx(slope, rel=1e-8)
    assert row["intercept"] == pytest.approx(intercept - slope * x.mean(), rel=1e-6)
    assert row["r"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    resid = y - (slope * (x - x.mean()) + intercept)
    se = math.sqrt((resid ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
    assert row["stderr"] == pytest.approx(se, rel=1e-7)


def test_linear_trend_degenerate(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    row = linear_trend(df, "x", "y").first()
    assert row["slope"] is None and row["p_value"] is None


def test_studentized_range_published_values():
    assert studentized_range_cdf(3.877, 3, 10) == pytest.approx(0.95, abs=2e-4)
    assert studentized_range_quantile(0.95, 2, 20) == pytest.approx(2.950, abs=2e-3)
    assert studentized_range_quantile(0.95, 5, 30) == pytest.approx(4.102, abs=2e-3)
    assert studentized_range_quantile(0.95, 4, 1e5) == pytest.approx(3.633, abs=2e-3)


def test_tukey_pairs(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 2, 1)] + [("b", float(v)) for v in (5, 6, 7, 6, 5)] + \
           [("c", float(v)) for v in (1.5, 2.5, 2.0, 2.0, 1.0)]
    out = {(r["group1"], r["group2"]): r for r in tukey_hsd(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()}
    assert set(out) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert out[("a", "b")]["meandiff"] == pytest.approx(4.0) and out[("a", "b")]["reject"]
    assert not out[("a", "c")]["reject"] and out[("a", "c")]["p_adj"] > 0.5
    groups = [np.array([1, 2, 3, 2, 1.0]), np.array([5, 6, 7, 6, 5.0]), np.array([1.5, 2.5, 2.0, 2.0, 1.0])]
    mse = sum(((g - g.mean()) ** 2).sum() for g in groups) / (15 - 3)
    assert out[("a", "b")]["upper"] - out[("a", "b")]["lower"] == pytest.approx(
        2 * studentized_range_quantile(0.95, 3, 12) * math.sqrt(mse / 2 * (2 / 5)), rel=1e-6)


def test_histogram_edges_and_constant(spark):
    vals = [0.0, 1.0, 2.0, 2.5, 10.0, 10.0]
    out = equal_width_histogram(spark.createDataFrame([(v,) for v in vals], "x double"), "x", 4).collect()
    assert [r["count"] for r in out] == [3, 1, 0, 2]
    assert sum(r["density"] * 2.5 for r in out) * len(vals) == pytest.approx(len(vals))
    flat = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 5).collect()
    assert [r["count"] for r in flat] == [2, 0, 0, 0, 0] and flat[0]["density"] is None


def mw_numpy(a, b):
    allv = np.concatenate([a, b]).astype(float)
    ranks = np.array([(allv < v).sum() + ((allv == v).sum() + 1) / 2 for v in allv])
    n1, n2 = len(a), len(b)
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(allv, return_counts=True)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    return u1, math.erfc(max(0.0, abs(u1 - n1 * n2 / 2) - 0.5) / sigma / math.sqrt(2))


def test_mann_whitney_grouped_equals_separate(spark):
    rng = np.random.default_rng(8)
    rows, want = [], {}
    for g in ("x", "y", "z"):
        a, b = np.round(rng.normal(0, 1, 300), 2), np.round(rng.normal(0.2, 1, 200), 2)
        rows += [(g, False, float(v)) for v in a] + [(g, True, float(v)) for v in b]
        want[g] = mw_numpy(a, b)
    out = mann_whitney(spark.createDataFrame(rows, "g string, s boolean, x double"), "s", "x", by=["g"]).collect()
    for r in out:
        assert r["u1"] == pytest.approx(want[r["g"]][0]) and r["p_value"] == pytest.approx(want[r["g"]][1], rel=1e-9)
