"""Tukey's honest significant difference test (Tukey-Kramer for unequal group sizes).

Group moments are one grouped aggregate; the pairs are a self-join of that k-row table,
so the output itself is the only all-pairs object. The studentised range distribution has
no SQL form; its tail probability and quantile are evaluated with NumPy quadrature inside
a pandas UDF over the pair rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

_Z_NODES, _Z_WEIGHTS = np.polynomial.legendre.leggauss(160)
_S_NODES, _S_WEIGHTS = np.polynomial.legendre.leggauss(240)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2.0)).astype(float)


def studentized_range_cdf(q: float, k: int, dof: float) -> float:
    """P(Q <= q) for the range of k standard normals divided by an independent
    sqrt(chi²_dof / dof): ∫ f(s) · k ∫ φ(z) (Φ(z + q s) - Φ(z))^(k-1) dz ds."""
    if not (q > 0) or k < 2 or not (dof > 0):
        return 0.0 if q <= 0 else float("nan")
    spread = 12.0 / math.sqrt(2.0 * dof)
    lo, hi = max(1e-12, 1.0 - spread), 1.0 + spread
    s = 0.5 * (hi - lo) * _S_NODES + 0.5 * (hi + lo)
    sw = 0.5 * (hi - lo) * _S_WEIGHTS
    log_fs = (0.5 * dof * math.log(dof) - math.lgamma(0.5 * dof) - (0.5 * dof - 1) * math.log(2.0)
              + (dof - 1) * np.log(s) - 0.5 * dof * s * s)
    z = 8.0 * _Z_NODES
    zw = 8.0 * _Z_WEIGHTS
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cdf_z = _norm_cdf(z)
    shifted = _norm_cdf(z[None, :] + q * s[:, None])
    inner = k * ((np.clip(shifted - cdf_z[None, :], 0.0, 1.0) ** (k - 1)) * phi[None, :]) @ zw
    return float(np.clip(np.sum(np.exp(log_fs) * inner * sw), 0.0, 1.0))


def studentized_range_quantile(p: float, k: int, dof: float) -> float:
    """The q with P(Q <= q) = p, by bisection."""
    lo, hi = 0.0, 10.0
    while studentized_range_cdf(hi, k, dof) < p:
        hi *= 2
        if hi > 1e300:
            raise ValueError(f"no quantile found for p = {p}, k = {k}, dof = {dof}")
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, dof) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@F.pandas_udf(T.StructType([T.StructField("p_adj", T.DoubleType()), T.StructField("q_crit", T.DoubleType())]))
def _tukey_tail(q: pd.Series, k: pd.Series, dof: pd.Series, level: pd.Series) -> pd.DataFrame:
    crit_cache: dict = {}
    p_out, q_out = [], []
    for qi, ki, di, li in zip(q, k, dof, level):
        if pd.isna(qi) or pd.isna(ki) or pd.isna(di) or di <= 0 or ki < 2:
            p_out.append(None)
            q_out.append(None)
            continue
        key = (int(ki), float(di), float(li))
        if key not in crit_cache:
            crit_cache[key] = studentized_range_quantile(float(li), int(ki), float(di))
        p_out.append(min(1.0, max(0.0, 1.0 - studentized_range_cdf(float(qi), int(ki), float(di)))))
        q_out.append(crit_cache[key])
    return pd.DataFrame({"p_adj": p_out, "q_crit": q_out})


def _group_figures(df: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, m (mean), v (variance), and over all groups k, big_n (rows) and ss (squares within groups)."""
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    stats = rows.groupBy(*by, group).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("m"),
                                         F.var_samp(F.col(value).cast("double")).alias("v"))
    # k rows only: the pooled figures are windows over the whole (tiny) group table.
    everything = Window.partitionBy(*by)
    return stats.withColumns({
        "k": F.count(F.lit(1)).over(everything), "big_n": F.sum("n").over(everything),
        "ss": F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).over(everything)})


def tukey_hsd(df: DataFrame, group: str, value: str, alpha: float = 0.05, by: Sequence[str] = (), p_values: bool = True) -> DataFrame:
    """Every pair of groups (group1 < group2): meandiff, p_adj, lower, upper, reject.

    With ``by``, rows that differ in these columns are tested apart, and the columns come first. Each p-value takes an
    integral; without ``p_values``, p_adj and reject are left out.
    """
    stats = _group_figures(df, group, value, by)
    a = stats.select(*by, F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("m").alias("m1"), "k", "big_n", "ss")
    b = stats.select(*(F.col(c).alias(f"__{c}") for c in by), F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("m").alias("m2"))
    alike = F.col("group1") < F.col("group2")
    for c in by:
        alike = alike & F.col(c).eqNullSafe(F.col(f"__{c}"))
    pairs = a.join(b, alike)
    dof = (F.col("big_n") - F.col("k")).cast("double")
    mse = F.try_divide(F.col("ss"), dof)
    se = F.sqrt(mse / 2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    meandiff = F.col("m2") - F.col("m1")
    q = F.try_divide(F.abs(meandiff), se)
    tail = _tukey_tail(q if p_values else F.when(q.isNotNull(), 0.0), F.col("k"), dof, F.lit(1.0 - alpha))
    out = pairs.select(*by, "group1", "group2", meandiff.alias("meandiff"), se.alias("__se"), tail.alias("__t"))
    tested = out.select(*by, "group1", "group2", "meandiff", F.col("__t.p_adj").alias("p_adj"),
                        (F.col("meandiff") - F.col("__t.q_crit") * F.col("__se")).alias("lower"),
                        (F.col("meandiff") + F.col("__t.q_crit") * F.col("__se")).alias("upper"),
                        (F.col("__t.p_adj") < alpha).alias("reject"))
    return tested if p_values else tested.drop("p_adj", "reject")


def group_intervals(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Each group's n, mean, rank by mean, and an interval such that groups whose intervals don't meet differ.

    The half widths w_i are Hochberg's approximation: w_i + w_j comes as near as it can to the width that the pair
    (i, j) needs. ``indistinct`` lists the groups that ``tukey_hsd`` can't tell from this one. With one group, or
    one row in every group, these figures are NULL.
    """
    stats = _group_figures(df, group, value).withColumn("dof", (F.col("big_n") - F.col("k")).cast("double"))
    share = F.try_divide(F.try_divide("ss", "dof"), F.col("n"))
    stats = stats.select(F.col(group).alias("group"), "n", F.col("m").alias("mean"), "k", "dof", share.alias("share"))
    other = stats.select(F.col("group").alias("other"), F.col("share").alias("other_share"))
    widths = (stats.join(other, F.col("group") != F.col("other")).groupBy("group")
              .agg(F.sum(F.sqrt(F.col("share") + F.col("other_share"))).alias("mine")))
    tested = tukey_hsd(df, group, value, alpha).where("not reject").select("group1", "group2")
    alike = (tested.union(tested.select("group2", "group1")).toDF("group", "other")
             .groupBy("group").agg(F.sort_array(F.collect_list("other")).alias("alike")))
    everything = Window.partitionBy()
    k, total = F.col("k"), F.sum("mine").over(everything) / 2
    width = F.when(k == 2, total / 2).otherwise(F.try_divide((k - 1) * F.col("mine") - total, (k - 1) * (k - 2)))
    half = _tukey_tail(F.lit(0.0), k, F.col("dof"), F.lit(1.0 - alpha))["q_crit"] * F.col("width") / math.sqrt(2.0)
    known = (k > 1) & (F.col("dof") > 0)
    empty = F.array().cast("array<string>")
    return (stats.join(widths, "group", "left").join(alike, "group", "left").withColumn("width", width)
            .withColumn("rank", F.rank().over(Window.orderBy("mean"))).withColumn("half", half)
            .select("group", "n", "mean", "rank", F.when(known, F.col("mean") - F.col("half")).alias("lower"),
                    F.when(known, F.col("mean") + F.col("half")).alias("upper"),
                    F.when(known, F.coalesce("alike", empty)).alias("indistinct")))
