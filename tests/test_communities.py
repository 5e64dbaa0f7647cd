"""Threads, typical words and group intervals on small rows with known results."""

from __future__ import annotations

import math

import pytest
from grist.plans.orders import variant_ranking


def _orders(spark, groups):
    return spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "o_orderpriority string, o_totalprice double")


def test_ranked_groups_of_equal_size_have_equal_intervals(spark):
    got = {r["group"]: r for r in variant_ranking(_orders(spark, {"a": [1, 2, 3], "b": [2, 3, 4], "c": [51, 52, 53]})).collect()}
    # 4.339 is the 0.95 quantile of the studentised range for 3 groups and 6 degrees of freedom; the pooled variance is 1
    for name, mean, rank, alike in (("a", 2, 1, ["b"]), ("b", 3, 2, ["a"]), ("c", 52, 3, [])):
        r = got[name]
        assert (r["n"], r["mean"], r["rank"], r["indistinct"]) == (3, mean, rank, alike)
        assert r["upper"] - r["mean"] == pytest.approx(4.339 / math.sqrt(3) / 2, abs=1e-3)
        assert r["mean"] - r["lower"] == pytest.approx(r["upper"] - r["mean"])


def test_ranking_without_a_comparison_has_no_interval(spark):
    for groups in ({"a": [1, 2]}, {"a": [1], "b": [2]}):
        assert all(r["lower"] is None and r["upper"] is None and r["indistinct"] is None for r in variant_ranking(_orders(spark, groups)).collect())
