"""Reshaping and lookup helpers on small rows built here."""

from __future__ import annotations

import pytest

from grist.operators.reshape import column_range, crosstab, describe, lookup, melt


def test_column_range_and_melt(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "city string, `tmax-01` double, `tmax-02` double, `prcp-01` double")
    assert column_range(df, "tmax-01", "tmax-02").columns == ["tmax-01", "tmax-02"]
    long = melt(df, ["city"], ["tmax-01", "prcp-01"]).collect()
    assert sorted((r["variable"], r["value"]) for r in long) == [("prcp-01", 3.0), ("tmax-01", 1.0)]


def test_crosstab_fills_empty_cells(spark):
    df = spark.createDataFrame([("x", 0), ("x", 0), ("y", 2)], "r string, c int")
    rows = {r["r"]: (r["0"], r["1"], r["2"]) for r in crosstab(df, "r", "c", [0, 1, 2]).collect()}
    assert rows == {"x": (2, 0, 0), "y": (0, 0, 1)}


def test_lookup_and_describe(spark):
    df = spark.createDataFrame([("red", 1.0), ("blue", 3.0), ("teal", None)], "name string, v double")
    got = {r["name"]: r["rgb"] for r in lookup(df, "name", {"red": "ff0000", "blue": "0000ff"}, "rgb").collect()}
    assert got == {"red": "ff0000", "blue": "0000ff", "teal": None}
    d = describe(df, ["v"]).first()
    assert (d["n"], d["v_mean"], d["v_min"], d["v_max"]) == (3, 2.0, 1.0, 3.0)
    assert d["v_sd"] == pytest.approx(2 ** 0.5)
