"""Ratings typed against free-text movie titles, reconciled with the canonical title list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.numeric import round_half_even
from grist.operators.fuzzy import similarity_join
from grist.sources.tables import read_table

CUTOFF = 0.6


def fuzzy_title_matches(ratings: DataFrame, titles: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """(typed_title, title, score) for each typed and canonical title pair scoring >= cutoff."""
    pairs = similarity_join(ratings, "title", titles, "title", cutoff)
    return pairs.select(F.col("a").alias("typed_title"), F.col("b").alias("title"), "score")


def fuzzy_title_matches_from(spark: SparkSession, tables: str) -> DataFrame:
    return fuzzy_title_matches(read_table(spark, tables, "movie_ratings", "title"),
                               read_table(spark, tables, "movie_titles"))


def reconciled_ratings(ratings: DataFrame, titles: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Mean rating per canonical title over every typed rating matching it, rounded half
    to even to 2 decimals, ordered by title. A typed rating counts for each title it matches."""
    pairs = fuzzy_title_matches(ratings, titles, cutoff).select("typed_title", "title")
    rated = ratings.where(F.col("rating").isNotNull()).select(F.col("title").alias("typed_title"), "rating")
    means = rated.join(pairs, "typed_title").groupBy("title").agg(F.avg("rating").alias("m"))
    return means.select("title", round_half_even(F.col("m"), 2).alias("average_rating")).orderBy("title")


def reconciled_ratings_from(spark: SparkSession, tables: str) -> DataFrame:
    return reconciled_ratings(read_table(spark, tables, "movie_ratings"), read_table(spark, tables, "movie_titles"))


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Canonical titles from a UTF-8 text file, one per line."""
    return spark.read.option("encoding", "UTF-8").text(path).select(F.col("value").alias("title"))


def write_reconciled_ratings(ratings: DataFrame, titles: DataFrame, output: str) -> None:
    """CSV with a header, ordered by title, and no row-index column."""
    reconciled_ratings(ratings, titles).coalesce(1).write.mode("overwrite").option("header", True).csv(output)
