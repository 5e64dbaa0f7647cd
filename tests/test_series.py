"""Ordered-series operators: positions, next rows and both smoothers, across chunkings."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from grist.operators.kalman import KalmanModel, kalman_smooth
from grist.operators.lowess import local_fits, lowess
from grist.operators.series import with_next, with_series_position
from sequential_smoothers import kalman_rts, lowess as ref_lowess


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(3)
    rows = []
    for host, n in (("long", 180), ("three", 3), ("one", 1), ("mid", 37)):
        ts = np.sort(rng.choice(100_000, n, replace=False)).astype(float)
        for t in ts:
            rows.append((host, float(t), float(np.sin(t / 5000) * 10 + rng.normal()), float(rng.normal() * 3 + 50),
                         float(rng.normal()), 7.0))
    df = spark.createDataFrame(rows, "host string, x double, temperature double, cpu_percent double, "
                                     "sys_load_1 double, fan_rpm double").repartition(5)
    pos = with_series_position(df, "host", ["x"], partitions=6).checkpoint(eager=True)
    return rows, pos


def test_positions_are_dense_and_ordered(series):
    rows, pos = series
    got = pos.toPandas().sort_values(["host", "x"])
    for host, g in got.groupby("host"):
        assert list(g["pos"]) == list(range(len(g)))


def test_with_next(series):
    _, pos = series
    got = with_next(pos, "host", "pos", ["x"]).toPandas().sort_values(["host", "pos"])
    for _, g in got.groupby("host"):
        assert list(g["x_next"].iloc[:-1]) == list(g["x"].iloc[1:]) and pd.isna(g["x_next"].iloc[-1])


def test_kalman_joins_states_not_rows(series):
    _, pos = series
    smooth = kalman_smooth(pos, "host", "pos", ["temperature", "fan_rpm"], KalmanModel(np.eye(2), np.eye(2), np.eye(2)), [1.0, 1.0], chunk=7)
    plan = smooth._jdf.queryExecution().optimizedPlan().toString()
    joined = re.findall(r"Join .*?LogicalRDD \[(.*?)\]", plan, re.S)
    assert joined and not any("z0" in columns for columns in joined)


def test_kalman_single_point_is_its_update():
    model = KalmanModel(np.eye(2), np.eye(2) * 1e-8, np.eye(2))
    z = np.array([[45.0, -73.0]])
    assert np.allclose(kalman_rts(z, model.f, model.q, np.eye(2) * 1e-8, model.p0), z)


def lowess_rows(spark, series, frac, iterations, block):
    """Smoothed values by series; each series is given as its sorted x and its y."""
    rows = [(k, i, float(a), float(b)) for k, (x, y) in series.items() for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "host string, pos long, x double, y double").repartition(5)
    got = lowess(df, "host", "pos", "x", "y", frac, iterations, block=block).toPandas().sort_values(["host", "pos"])
    assert len(got) == len(rows)
    return {k: g["lowess"].to_numpy(float) for k, g in got.groupby("host")}


@pytest.fixture(scope="module")
def smooth_cases():
    rng = np.random.default_rng(7)

    def times(n):
        return 1.5e9 + np.cumsum(rng.uniform(5, 15, n))

    line = np.arange(170) * 0.01 + 40
    spikes = line.copy()
    spikes[rng.choice(170, 12, replace=False)] += 30
    gaps = np.sort(np.r_[times(200), times(200)[:150] + 1e6, times(150) + 1.1e6])
    return {"noisy 130": (times(130), rng.normal(50, 3, 130)), "line with spikes": (times(170), spikes), "line": (times(90), line[:90]),
            "constant": (times(60), np.full(60, 7.0)), "one": (times(1), [5.0]), "two": (times(2), [5.0, 9.0]),
            "gaps": (gaps, np.sin(gaps / 500) * 5 + rng.normal(0, 1, len(gaps)))}


@pytest.mark.parametrize("frac,block", [(0.025, 4096), (0.3, 16), (0.7, 5)])
def test_lowess_matches_brute_force(spark, smooth_cases, frac, block):
    got = lowess_rows(spark, smooth_cases, frac, 3, block)
    for name, (x, y) in smooth_cases.items():
        np.testing.assert_allclose(got[name], ref_lowess(np.array(x), np.array(y), frac, 3), rtol=1e-7, atol=1e-7, err_msg=name)


def test_lowess_far_blocks_come_as_moments(smooth_cases):
    # a task of 10 fits holds the moments of most of the 450 points in each window
    from grist.operators.lowess import _needed_blocks
    x = smooth_cases["gaps"][0]
    ends = pd.DataFrame([("a", b, x[b * 10], x[min(b * 10 + 9, len(x) - 1)], len(x), 300) for b in range(len(x) // 10)], columns=["k", "b", "low", "high", "n", "r"])
    plan = _needed_blocks(10)(ends)
    assert plan["far"].mean() > 0.5
    assert plan[~plan["far"]].groupby("core").size().median() < 12


def test_lowess_moments_equal_points():
    rng = np.random.default_rng(2)
    n, r = 20_000, 9_000
    x, y, w = np.cumsum(rng.exponential(1, n)), rng.normal(0, 1, n), rng.uniform(0, 1, n)
    core = np.arange(10_000, 10_020)
    whole = local_fits(np.arange(n), x, y, w, core, r, n)
    near = np.r_[5_000:6_000, 9_900:10_100, 14_000:15_000]
    blocks = [range(a, a + 100) for a in [*range(6_000, 9_900, 100), *range(10_100, 14_000, 100)]]
    far = {"centre": [], "half": [], "m": [], "my": []}
    for b in blocks:
        c, h = (x[b[0]] + x[b[-1]]) / 2, (x[b[-1]] - x[b[0]]) / 2
        t = (x[b] - c) / h
        far["centre"].append(c)
        far["half"].append(h)
        far["m"].append([np.sum(w[b] * t ** a) for a in range(12)])
        far["my"].append([np.sum(w[b] * t ** a * y[b]) for a in range(11)])
    far = {k: np.array(v) for k, v in far.items()}
    at = np.searchsorted(near, core)
    np.testing.assert_allclose(local_fits(near, x[near], y[near], w[near], at, r, n, far), whole, rtol=1e-9, atol=1e-9)
