"""Yearly climate rows of known and unknown cities: 60 monthly figures name, project and cluster them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import features as feat
from grist.operators.kmeans import kmeans_assign
from grist.operators.models import pca_scores
from grist.operators.reshape import column_range, crosstab
from grist.operators.svm import linear_svm_predict
from grist.operators.tukey import tukey_hsd
from grist.sources.tables import read_table

DIMS = 60
UNKNOWN = "Unknown"


def _unlabelled() -> Column:
    return F.col("city").eqNullSafe(UNKNOWN) | F.col("city").isNull()


def _with_figures(years: DataFrame) -> DataFrame:
    return years.select("row_id", "city", F.array(*column_range(years, "tmax_01", "snwd_12").columns).alias("figures"))


def classify_site(years: DataFrame, c: float = 0.1) -> DataFrame:
    """City named by a linear support-vector classifier for each validation row and each unlabelled one.

    A quarter of the labelled rows, by ``row_id``, validate. Gaps, centre and scale come from the others alone.
    """
    held_out = F.pmod("row_id", F.lit(4)) == 0
    rows = feat.standardize(_with_figures(years), "figures", DIMS, fit_rows=~_unlabelled() & ~held_out)
    train, test = rows.where(~_unlabelled() & ~held_out), rows.where(_unlabelled() | held_out)
    return linear_svm_predict(train, test, "features", "city", c).select("row_id", "city", "prediction")


def classify_site_from(spark: SparkSession, tables: str) -> DataFrame:
    return classify_site(read_table(spark, tables, "climate_years"))


def write_classify_site(years: DataFrame, output: str) -> float | None:
    """Writes the cities predicted for unlabelled rows as CSV and returns the accuracy on validation rows."""
    named = classify_site(years).checkpoint()
    named.where(_unlabelled()).orderBy("row_id").write.mode("overwrite").option("header", True).csv(output)
    return named.where(~_unlabelled()).agg(F.avg((F.col("prediction") == F.col("city")).cast("double"))).first()[0]


def cluster_sites(years: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Labelled rows on their first two principal components, with one of ``k`` clusters of their unscaled figures."""
    rows = feat.impute_mean(_with_figures(years.where(~F.col("city").eqNullSafe(UNKNOWN))), "figures", DIMS, "filled")
    placed = pca_scores(feat.min_max_scale(rows, "filled", DIMS, "scaled"), "scaled", DIMS, 2)
    return kmeans_assign(placed, "filled", k, seed).select("row_id", "city", "pc1", "pc2", "cluster")


def cluster_sites_from(spark: SparkSession, tables: str) -> DataFrame:
    return cluster_sites(read_table(spark, tables, "climate_years"))


def write_cluster_sites(years: DataFrame, output: str, k: int = 10) -> None:
    """Writes the rows, and the table of cities by cluster with 0 in empty cells, as CSV with headers."""
    placed = cluster_sites(years, k).checkpoint()
    placed.write.mode("overwrite").option("header", True).csv(f"{output}/rows")
    crosstab(placed, "city", "cluster", range(k)).orderBy("city").write.mode("overwrite").option("header", True).csv(f"{output}/counts")


def alike_cities(years: DataFrame) -> DataFrame:
    """Per calendar month, every pair of cities with the difference of their mean maximum temperatures in °C.

    ``alike`` says that the 95 % interval of Tukey's test, made for each month on its own, holds 0.
    """
    months = ", ".join(f"{m}, tmax_{m:02d}" for m in range(1, 13))
    values = years.where(~_unlabelled()).selectExpr("city", f"stack(12, {months}) as (month, tenths)").where("not isnan(tenths)")
    pairs = tukey_hsd(values.withColumn("degrees", F.col("tenths") / 10), "city", "degrees", by=["month"], p_values=False)
    return pairs.select("month", F.col("group1").alias("city1"), F.col("group2").alias("city2"), "meandiff", "lower", "upper",
                        ((F.col("lower") <= 0) & (F.col("upper") >= 0)).alias("alike"))


def alike_cities_from(spark: SparkSession, tables: str) -> DataFrame:
    return alike_cities(read_table(spark, tables, "climate_years"))
