"""Order totals compared between order priorities, and quantity against price of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators.aggregates import pearson
from grist.operators.reshape import describe
from grist.operators.tukey import group_intervals, tukey_hsd
from grist.sources.tables import read_table


def compare_variants(orders: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Tukey HSD of order totals between priorities: which pairs differ, with intervals."""
    return tukey_hsd(orders, "o_orderpriority", "o_totalprice", alpha)


def compare_variants_from(spark: SparkSession, tables: str) -> DataFrame:
    return compare_variants(read_table(spark, tables, "orders", "o_orderpriority", "o_totalprice"))


PRIORITY_MEAN_DIFFERENCES_SQL = """
WITH g AS (SELECT o_orderpriority AS g, avg(o_totalprice) AS m FROM orders
           WHERE o_orderpriority IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1)
SELECT a.g AS group1, b.g AS group2, b.m - a.m AS meandiff FROM g a JOIN g b ON a.g < b.g
"""


def variant_ranking(orders: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Priorities ranked by mean order total, with simultaneous intervals and the priorities each can't be told from."""
    return group_intervals(orders, "o_orderpriority", "o_totalprice", alpha)


def variant_ranking_from(spark: SparkSession, tables: str) -> DataFrame:
    return variant_ranking(read_table(spark, tables, "orders", "o_orderpriority", "o_totalprice"))


def profile_datasets(points: DataFrame) -> DataFrame:
    """Size, mean, deviation, extremes and correlation of x and y in each ``data_set``; NaN counts as missing."""
    clean = points.select("data_set", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("x", "y")))
    return describe(clean, ["x", "y"], by=["data_set"], more=[pearson(F.col("x"), F.col("y")).alias("corr")])


def profile_datasets_from(spark: SparkSession, tables: str) -> DataFrame:
    """The order lines of each return flag as one data set: quantity against extended price."""
    lines = read_table(spark, tables, "lineitem", "l_returnflag", "l_quantity", "l_extendedprice")
    return profile_datasets(lines.toDF("data_set", "x", "y"))


LINE_PROFILES_SQL = """
WITH p AS (SELECT l_returnflag AS data_set, CASE WHEN NOT isnan(l_quantity) THEN l_quantity END AS x,
                  CASE WHEN NOT isnan(l_extendedprice) THEN l_extendedprice END AS y FROM lineitem)
SELECT data_set, count(*) AS n, avg(x) AS x_mean, stddev_samp(x) AS x_sd, min(x) AS x_min, max(x) AS x_max,
       avg(y) AS y_mean, stddev_samp(y) AS y_sd, min(y) AS y_min, max(y) AS y_max,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(x, y) END AS corr
FROM p GROUP BY 1
"""
