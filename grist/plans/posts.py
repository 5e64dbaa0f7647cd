"""Ratings written into social posts (`N/10`): extraction, their trend over time, the
residuals around it and a density histogram of those residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.dates import epoch_seconds
from grist.functions.text import extract_rating
from grist.operators.histogram import equal_width_histogram
from grist.operators.stats import linear_trend
from grist.sources.tables import read_table

MAX_RATING = 25.0  # ratings above this are jokes, not scores


def post_ratings(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "created_at", extract_rating(F.col("text")).alias("rating"))


def post_ratings_from(spark: SparkSession, tables: str) -> DataFrame:
    return post_ratings(read_table(spark, tables, "rated_posts"))


RATING_PATTERN_SQL = r"""'([0-9]+(\.[0-9]+)?)/10'"""
POST_RATINGS_SQL = f"""
SELECT post_id, created_at, CAST(nullif(regexp_extract(text, {RATING_PATTERN_SQL}, 1), '') AS DOUBLE) AS rating
FROM rated_posts
"""


def kept_ratings(posts: DataFrame, max_rating: float = MAX_RATING) -> DataFrame:
    """Rated posts with rating at most ``max_rating`` (which also drops unrated ones), and x in epoch seconds."""
    return post_ratings(posts).where(F.col("rating") <= max_rating) \
        .withColumn("x", epoch_seconds(F.col("created_at")))


def rating_trend(posts: DataFrame) -> DataFrame:
    return linear_trend(kept_ratings(posts), "x", "rating")


def rating_trend_from(spark: SparkSession, tables: str) -> DataFrame:
    return rating_trend(read_table(spark, tables, "rated_posts"))


def rating_residuals(posts: DataFrame) -> DataFrame:
    """Each kept post with the trend line's prediction and its residual.

    The fit is two numbers; they are read once and applied as literals, so scoring the
    rows is a plain projection.
    """
    kept = kept_ratings(posts)
    fit = linear_trend(kept, "x", "rating").first()
    slope = F.lit(fit["slope"]).cast("double")
    intercept = F.lit(fit["intercept"]).cast("double")
    prediction = intercept + slope * F.col("x")
    return kept.select("post_id", "created_at", "rating", prediction.alias("prediction"),
                       (F.col("rating") - prediction).alias("residual"))


def rating_residuals_from(spark: SparkSession, tables: str) -> DataFrame:
    return rating_residuals(read_table(spark, tables, "rated_posts"))


def rating_residual_histogram(posts: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(rating_residuals(posts), "residual", bins)


def rating_residual_histogram_from(spark: SparkSession, tables: str) -> DataFrame:
    return rating_residual_histogram(read_table(spark, tables, "rated_posts"))


RATING_RESIDUALS_SQL = f"""
WITH k AS (SELECT post_id, created_at, rating, epoch_us(created_at) / 1e6 AS x FROM ({POST_RATINGS_SQL}) WHERE rating <= 25),
fit AS (SELECT regr_slope(rating, x) AS slope, regr_intercept(rating, x) AS intercept FROM k)
SELECT post_id, created_at, rating, intercept + slope * x AS prediction, rating - (intercept + slope * x) AS residual
FROM k CROSS JOIN fit
"""
