"""Robust LOWESS over series of any length, in blocks.

Each fit weighs the nearest share of a series, so its window grows with the series. Points near the fit and at both ends
of its window are weighed one by one. A block of points between them lies wholly inside the window and on one side of
the fit, where the weight is a polynomial of the distance. Such a block needs only its moments: sums of powers of x,
alone and times y. So a task gets a few blocks of points and one short row for each block further away.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.aggregates import exact_median
from grist.operators.series import spread

#: the tricube weight (1 - u ** 3) ** 3 for u from 0 to 1, by power of u
TRICUBE = {0: 1, 3: -3, 6: 3, 9: -1}
DEGREE = 9
#: smaller weights and residuals count as 0
NO_WEIGHT = 1e-12
NO_RESIDUAL = 1e-9
CELLS = 1 << 20


def _windows(p: np.ndarray, x: np.ndarray, core: np.ndarray, r: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each index in ``core`` the first and last index of its r nearest points, and the greatest of their distances.

    A window moves right as long as its first point is further away than the one behind its end. Points that are
    missing from ``p`` lie beyond any window that gets that far.
    """
    at = p[core]
    last_held = p[np.flatnonzero(np.r_[np.diff(p) > 1, True])[0]]
    low, high = np.maximum(at - r + 1, p[0]), np.minimum(np.minimum(at, n - r), last_held)
    while np.any(low < high):
        mid = (low + high) // 2
        behind = np.minimum(np.searchsorted(p, mid + r), len(p) - 1)
        gap = np.where(p[behind] == mid + r, x[behind], np.inf)
        right = (x[np.searchsorted(p, mid)] + gap < 2 * x[core]) & (low < high)
        low, high = np.where(right, mid + 1, low), np.where(right, high, np.minimum(high, np.maximum(mid, low)))
    first, last = np.searchsorted(p, low), np.searchsorted(p, low + r - 1)
    return first, last, np.maximum(x[core] - x[first], x[last] - x[core])


def _far_sums(x: np.ndarray, h: np.ndarray, far: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Sums of weight, weight * z, weight * z * z, weight * y and weight * z * y over far blocks; z is the distance from x."""
    z, half = far["centre"] - x[:, None], far["half"][None]
    side = np.sign(z)
    u, step = np.abs(z) / h[:, None], side * half / h[:, None]
    sums = np.zeros((5, *z.shape))
    for a in range(DEGREE + 1):
        weight = sum(c * comb(q, a) * u ** (q - a) for q, c in TRICUBE.items() if q >= a) * step ** a
        for i in range(3):
            sums[i] += weight * far["m"][:, a + i]
        for i in range(2):
            sums[3 + i] += weight * far["my"][:, a + i]
    s0, s1, s2, y0, y1 = sums
    return [v.sum(axis=1) for v in (s0, z * s0 + half * s1, z * z * s0 + 2 * z * half * s1 + half * half * s2, y0, z * y0 + half * y1)]


def local_fits(p: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, core: np.ndarray, r: int, n: int,
               far: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """Fitted values at the ``core`` indices of points with positions ``p`` out of ``n``, sorted, and moments of ``far`` blocks."""
    r = min(r, n)
    first, last, h = _windows(p, x, core, r, n)
    out = np.empty(len(core))
    width = int((last - first).max()) + 1
    step = max(1, CELLS // max(width, len(far["centre"]) if far else 0))
    for a in range(0, len(core), step):
        i, lo, hi, reach = core[a:a + step], first[a:a + step], last[a:a + step], h[a:a + step]
        cols = lo[:, None] + np.arange(width)
        held = cols <= hi[:, None]
        cols = np.minimum(cols, len(p) - 1)
        z, ys = x[cols] - x[i][:, None], y[cols]
        with np.errstate(divide="ignore", invalid="ignore"):
            u = np.where(reach[:, None] > 0, np.abs(z) / reach[:, None], z != 0)
        weight = (1 - np.minimum(u, 1) ** 3) ** 3 * w[cols] * held
        weight[weight < NO_WEIGHT] = 0
        s0, s1, s2, y0, y1 = _far_sums(x[i], reach, far) if far else np.zeros((5, len(i)))
        total = weight.sum(axis=1) + s0
        some = np.where(total > 0, total, 1)
        xm = ((weight * z).sum(axis=1) + s1) / some
        ym = ((weight * ys).sum(axis=1) + y0) / some
        dx = z - xm[:, None]
        sxx = (weight * dx * dx).sum(axis=1) + s2 - 2 * xm * s1 + xm * xm * s0
        sxy = (weight * dx * (ys - ym[:, None])).sum(axis=1) + y1 - xm * y0 - ym * (s1 - xm * s0)
        # x values that differ by rounding only are one value
        line = sxx > 1e-28 * ((weight * z * z).sum(axis=1) + s2)
        fit = ym - np.where(line, sxy / np.where(line, sxx, 1), 0) * xm
        out[a:a + step] = np.where(total > 0, fit, y[i])
    return out


def _needed_blocks(block: int):
    """For each block of a series, the blocks whose points its fits need, and those of which the moments will do."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("b")
        low, high = pdf["low"].to_numpy(float), pdf["high"].to_numpy(float)
        n, r, count = int(pdf["n"].iat[0]), int(pdf["r"].iat[0]), len(pdf)
        rows = []
        begins = np.arange(count)
        behind = np.minimum(begins * block + r, n - 1) // block
        inside = begins * block + r < n
        for c in range(count):
            start, end = c * block, min((c + 1) * block, n) - 1
            from_block, to_block = max(0, start - r + 1) // block, min(end, max(0, n - r)) // block
            # where the window of the first point starts at the earliest, and that of the last point at the latest
            after = begins[inside & (low + high[behind] < 2 * low[c])]
            before = begins[~inside | (low + low[behind] >= 2 * high[c])]
            from_block = max(from_block, after[-1] if len(after) else 0)
            to_block = max(from_block, min(to_block, before[0] if len(before) else count - 1))
            ends = (from_block * block + r - 1) // block
            last = min(((to_block + 1) * block - 1 + r) // block, count - 1)
            near = {*range(from_block, to_block + 1), c, *range(min(ends, count - 1), last + 1)}
            rows += [(c, b, b not in near) for b in range(from_block, last + 1)]
        out = pd.DataFrame(rows, columns=["core", "b", "far"])
        out.insert(0, "k", pdf["k"].iat[0])
        return out

    return run


def _moments(points: DataFrame, ends: DataFrame) -> DataFrame:
    """(k, b, centre, half, m, my): the sums of w * t ** a, and of these times y, with t from -1 to 1 over the block."""
    t = points.join(ends.select("k", "b", "low", "high"), ["k", "b"])
    t = t.withColumns({"centre": (F.col("low") + F.col("high")) / 2, "half": (F.col("high") - F.col("low")) / 2})
    t = t.withColumn("t", F.when(F.col("half") > 0, (F.col("x") - F.col("centre")) / F.col("half")).otherwise(0.0))
    power = [F.col("w") * (F.pow("t", F.lit(a)) if a else F.lit(1.0)) for a in range(DEGREE + 3)]
    return t.groupBy("k", "b").agg(F.first("centre").alias("centre"), F.first("half").alias("half"), F.array(*map(F.sum, power)).alias("m"),
                                   F.array(*(F.sum(w * F.col("y")) for w in power[:-1])).alias("my"))


def _fit_block(block: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        far = pdf[pdf["p"].isna()]
        near = pdf[pdf["p"].notna()].sort_values("p")
        p = near["p"].to_numpy(np.int64)
        x, y, w = (near[c].to_numpy(float) for c in ("x", "y", "w"))
        core = np.flatnonzero(p // block == near["core"].iat[0])
        moments = {"centre": far["centre"].to_numpy(float), "half": far["half"].to_numpy(float), "m": np.stack(far["m"]), "my": np.stack(far["my"])} if len(far) else None
        fitted = near.iloc[core][["k", "p", "n", "r", "x", "y"]].astype({"p": "int64", "n": "int64", "r": "int64"})
        return fitted.assign(fit=local_fits(p, x, y, w, core, int(near["r"].iat[0]), int(near["n"].iat[0]), moments))

    return run


def lowess(df: DataFrame, key: str, pos: str, x: str, y: str, frac: float, iterations: int = 3, out: str = "lowess", block: int = 4096) -> DataFrame:
    """Robust locally weighted linear regression of y on x within each series.

    ``df`` has one row per point, a 0-based ``pos`` in x order within ``key`` and no NULL x or y. Each fit uses the
    max(2, floor(frac * n)) nearest points with tricube weights. Between passes, residuals over six times the series'
    median absolute residual become bisquare weights. Residuals under 1e-9 count as 0; with a median of 0, only points
    without a residual keep their weight. Weights under 1e-12 count as 0 too, except within far blocks, where they add
    no more than that. With one weighted point left the fit is its y, with none the point's own. Series longer than a few
    times ``block`` points are fitted in blocks; the result doesn't depend on it.
    """
    base = df.select(F.col(key).alias("k"), F.col(pos).cast("long").alias("p"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    lens = base.groupBy("k").agg(F.count("*").alias("n"), F.min("x").alias("x0"))
    points = base.join(lens, "k").select("k", "p", "n", F.greatest(F.lit(2), F.floor(F.col("n") * F.lit(frac))).cast("long").alias("r"),
                                         (F.col("x") - F.col("x0")).alias("x"), "y", F.lit(1.0).alias("w")).checkpoint()
    of_block = F.floor(F.col("p") / F.lit(block)).cast("long")
    ends = points.groupBy("k", of_block.alias("b")).agg(F.min("x").alias("low"), F.max("x").alias("high"), F.first("n").alias("n"), F.first("r").alias("r"))
    needed = ends.groupBy("k").applyInPandas(_needed_blocks(block), "k string, core long, b long, far boolean").checkpoint()
    any_far = not needed.where("far").isEmpty()
    within = (F.col("p") > F.col("core") * block - F.col("r")) & (F.col("p") < (F.col("core") + 1) * block + F.col("r"))
    for turn in range(iterations + 1):
        points = points.withColumn("b", of_block)
        parts = points.join(needed.where("not far"), ["k", "b"]).where(within).select("k", "core", "p", "n", "r", "x", "y", "w")
        moments = _moments(points, ends).join(needed.where("far"), ["k", "b"]).select("k", "core", "centre", "half", "m", "my") if any_far else \
            df.sparkSession.createDataFrame([], "centre double, half double, m array<double>, my array<double>")
        fitted = (spread(parts.unionByName(moments, allowMissingColumns=True), "k", "core").groupBy("k", "core")
                  .applyInPandas(_fit_block(block), "k string, p long, n long, r long, x double, y double, fit double").checkpoint())
        if turn < iterations:
            off = F.abs(F.col("y") - F.col("fit"))
            off = fitted.withColumn("off", F.when(off < NO_RESIDUAL, 0.0).otherwise(off))
            u = F.when(F.col("med") > 0, F.least(F.lit(1.0), F.col("off") / (F.col("med") * 6))).otherwise(F.signum("off"))
            points = off.join(exact_median(off, ["k"], "off", name="med"), "k").select("k", "p", "n", "r", "x", "y", F.pow(1 - u * u, F.lit(2)).alias("w"))
    return fitted.select(F.col("k").alias(key), F.col("p").alias(pos), F.col("fit").alias(out))
