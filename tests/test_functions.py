"""Column expressions on small rows built here, including awkward values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from grist.functions.dates import is_weekend, iso_week, iso_year, parse_yyyymmdd
from grist.functions.geo import haversine_km
from grist.functions.numeric import round_half_even
from grist.functions.text import extract_rating, file_hour, words


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_round_half_even_matches_python_on_exact_values(spark):
    values = [8.125, 1.015, 2.675, 0.125, 0.375, -8.125, -1.015, 1.005, 8.135, 123456.785, 0.0, -0.005, 7.5, 1e-9]
    got = one_col(spark, values, "double").select("v", round_half_even(F.col("v"), 2).alias("r")).collect()
    for row in got:
        assert row["r"] == round(row["v"], 2), row


def test_round_half_even_keeps_null_and_nan(spark):
    rows = one_col(spark, [None, float("nan")], "double").select(round_half_even(F.col("v"), 2).alias("r")).collect()
    assert rows[0]["r"] is None and math.isnan(rows[1]["r"])


@pytest.mark.parametrize("text,want", [
    ("This is Bo. 13/10 would pet", 13.0),
    ("no rating here", None),
    ("a decimal 13.5/10 rating", 13.5),
    ("two ratings 11/10 and 12/10", 11.0),
    ("exactly 25/10", 25.0),
    ("way too high 1776/10", 1776.0),
    ("out of a hundred 5/100", 5.0),
    ("fraction 9/11 then 7/10", 7.0),
])
def test_extract_rating(spark, text, want):
    got = one_col(spark, [text], "string").select(extract_rating(F.col("v")).alias("r")).first()["r"]
    assert got == want


@pytest.mark.parametrize("name,want", [
    ("pagecounts-20160801-120000.gz", "20160801-12"),
    ("pagecounts-20160801-120000", "20160801-12"),
    ("pagecounts-20160801-090033.gz", "20160801-09"),
    ("no-hour-here.gz", None),
])
def test_file_hour(spark, name, want):
    assert one_col(spark, [name], "string").select(file_hour(F.col("v")).alias("h")).first()["h"] == want


def test_words_split_on_ascii_punctuation_and_space_only(spark):
    text = "Don't STOP—now!\tWait… here 😀ok  x_y\x0bz"
    got = one_col(spark, [text], "string").select(words(F.col("v")).alias("w")).first()["w"]
    assert got == ["don", "t", "stop—now", "wait… here", "😀ok", "x", "y", "z"]


def test_dates(spark):
    df = one_col(spark, ["20120101", "20131230", "20130229", "2013123", "20131231"], "string")
    rows = df.select(parse_yyyymmdd(F.col("v")).alias("d")).select(
        "d", iso_year(F.col("d")).alias("y"), iso_week(F.col("d")).alias("w"), is_weekend(F.col("d")).alias("we")).collect()
    assert [(r["y"], r["w"], r["we"]) for r in rows] == [
        (2011, 52, True), (2014, 1, False), (None, None, None), (None, None, None), (2014, 1, False)]


def test_haversine_edges(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, -0.0, 180.0), (1.0, 179.9, 1.0, -179.9),
                                (89.9999, 0.0, 89.9999, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(math.pi * 6372.8)
    assert got[2] == pytest.approx(2 * 6372.8 * math.asin(math.cos(math.radians(1.0)) * math.sin(math.radians(0.1))), rel=1e-9)
    assert all(not math.isnan(x) for x in got)
    assert got[3] < 0.03


def test_words_are_lower_cased_one_by_one(spark):
    from grist.functions.text import words
    row = spark.createDataFrame([("ΟΣ.Α, Big",)], "t string").select(words(F.col("t")).alias("w")).first()
    assert row["w"] == ["ος", "α", "big"]
