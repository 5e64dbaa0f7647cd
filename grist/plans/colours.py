"""Colour features derived from part keys: CIELAB and HSV coordinates of 0-255 RGB channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.colour import channels_from_key, hsv_of_rgb, lab_of_rgb
from grist.sources.tables import read_table


def colours(part: DataFrame) -> DataFrame:
    r, g, b = channels_from_key(F.col("p_partkey"))
    return part.select("p_partkey", r.alias("r"), g.alias("g"), b.alias("b"))


def colour_lab_features(part: DataFrame) -> DataFrame:
    c = colours(part)
    l_, a_, b_ = lab_of_rgb(F.col("r") / 255.0, F.col("g") / 255.0, F.col("b") / 255.0)
    return c.select("p_partkey", "r", "g", "b", l_.alias("lab_l"), a_.alias("lab_a"), b_.alias("lab_b"))


def colour_lab_features_from(spark: SparkSession, tables: str) -> DataFrame:
    return colour_lab_features(read_table(spark, tables, "part", "p_partkey"))


def colour_hsv_features(part: DataFrame) -> DataFrame:
    c = colours(part)
    h, s, v = hsv_of_rgb(F.col("r") / 255.0, F.col("g") / 255.0, F.col("b") / 255.0)
    return c.select("p_partkey", h.alias("h"), s.alias("s"), v.alias("v"))


def colour_hsv_features_from(spark: SparkSession, tables: str) -> DataFrame:
    return colour_hsv_features(read_table(spark, tables, "part", "p_partkey"))


_CHANNELS = """
SELECT p_partkey, CAST(((p_partkey * 37) % 256 + 256) % 256 AS INTEGER) AS r,
       CAST(((p_partkey * 101) % 256 + 256) % 256 AS INTEGER) AS g,
       CAST(((p_partkey * 157) % 256 + 256) % 256 AS INTEGER) AS b FROM part
"""

COLOUR_LAB_SQL = f"""
WITH c AS ({_CHANNELS}),
lin AS (SELECT *, [CASE WHEN ch <= 0.04045 THEN ch / 12.92 ELSE pow((ch + 0.055) / 1.055, 2.4) END
                   FOR ch IN [r / 255.0, g / 255.0, b / 255.0]] AS l FROM c),
xyz AS (SELECT *, (l[1] * 0.412453 + l[2] * 0.357580 + l[3] * 0.180423) / 0.95047 AS x,
                  (l[1] * 0.212671 + l[2] * 0.715160 + l[3] * 0.072169) / 1.0 AS y,
                  (l[1] * 0.019334 + l[2] * 0.119193 + l[3] * 0.950227) / 1.08883 AS z FROM lin),
f AS (SELECT *, CASE WHEN x > 0.008856 THEN cbrt(x) ELSE 7.787 * x + 16.0 / 116 END AS fx,
                CASE WHEN y > 0.008856 THEN cbrt(y) ELSE 7.787 * y + 16.0 / 116 END AS fy,
                CASE WHEN z > 0.008856 THEN cbrt(z) ELSE 7.787 * z + 16.0 / 116 END AS fz FROM xyz)
SELECT p_partkey, r, g, b, 116 * fy - 16 AS lab_l, 500 * (fx - fy) AS lab_a, 200 * (fy - fz) AS lab_b FROM f
"""

COLOUR_HSV_SQL = f"""
WITH c AS (SELECT p_partkey, r / 255.0 AS r, g / 255.0 AS g, b / 255.0 AS b FROM ({_CHANNELS})),
m AS (SELECT *, greatest(r, g, b) AS mx, least(r, g, b) AS mn FROM c),
h AS (SELECT *, CASE WHEN mx = mn THEN 0.0 WHEN b = mx THEN 4 + (r - g) / (mx - mn)
                     WHEN g = mx THEN 2 + (b - r) / (mx - mn) ELSE (g - b) / (mx - mn) END AS sixths FROM m)
SELECT p_partkey, ((sixths / 6) % 1 + 1) % 1 AS h, CASE WHEN mx = 0 THEN 0.0 ELSE (mx - mn) / mx END AS s, mx AS v FROM h
"""
