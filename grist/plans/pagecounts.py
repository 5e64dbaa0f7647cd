"""Hourly page-view counts: hourly tables, top pages, rank distributions and period shifts.

The hour of a line is the first ``YYYYMMDD-HH`` in its file name, whatever follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grist.functions.text import file_hour
from grist.operators.aggregates import rows_at_group_max
from grist.operators.positions import with_global_position
from grist.sources.tables import read_table

FRONT_PAGE_TITLES = ("Main_Page", "Main Page")  # both spellings of the front page
SPECIAL_PREFIX = "Special:"
HOUR_A, HOUR_B = "20160801-12", "20160802-12"


def with_hour(counts: DataFrame) -> DataFrame:
    return counts.withColumn("hour", file_hour(F.col("file_name")))


def hourly_rows(counts: DataFrame) -> DataFrame:
    """Every line with a recognisable hour, the hour added in front."""
    return with_hour(counts).where(F.col("hour").isNotNull()) \
        .select("hour", "file_name", "language", "title", "requests", "size")


def pagecounts_hourly_table_from(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_rows(read_table(spark, tables, "pagecounts"))


HOURLY_ROWS_SQL = """
SELECT regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1) AS hour, file_name, language, title, requests, size
FROM pagecounts WHERE regexp_matches(file_name, '[0-9]{8}-[0-9]{2}')
"""


def write_hourly_table(counts: DataFrame, table: str) -> None:
    """Writes the lines partitioned by hour; a reloaded hour replaces only its own partition."""
    spark = counts.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        hourly_rows(counts).repartition("hour").write.mode("overwrite").partitionBy("hour").parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def english_views(counts: DataFrame, language: str = "en", excluded=FRONT_PAGE_TITLES,
                  excluded_prefix: str = SPECIAL_PREFIX) -> DataFrame:
    """(hour, title, views) of one language, front page and special pages left out."""
    kept = counts.where((F.col("language") == language) & ~F.col("title").isin(*excluded)
                        & ~F.col("title").startswith(excluded_prefix))
    return (with_hour(kept).where(F.col("hour").isNotNull())
            .groupBy("hour", "title").agg(F.sum("requests").alias("views")))


def top_page_per_hour(counts: DataFrame) -> DataFrame:
    """Most-viewed page of each hour, ties kept, ordered by hour then title."""
    return rows_at_group_max(english_views(counts), ["hour"], "views").orderBy("hour", "title")


def top_page_per_hour_from(spark: SparkSession, tables: str) -> DataFrame:
    return top_page_per_hour(read_table(spark, tables, "pagecounts", "file_name", "language", "title", "requests"))


TOP_PAGE_PER_HOUR_SQL = """
WITH v AS (
  SELECT regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1) AS hour, title, sum(requests) AS views
  FROM pagecounts
  WHERE language = 'en' AND title NOT IN ('Main_Page', 'Main Page') AND NOT starts_with(title, 'Special:')
    AND regexp_matches(file_name, '[0-9]{8}-[0-9]{2}')
  GROUP BY 1, 2)
SELECT hour, title, CAST(views AS BIGINT) AS views FROM v
WHERE views = (SELECT max(views) FROM v v2 WHERE v2.hour = v.hour)
ORDER BY hour, title
"""


def write_top_page_per_hour(counts: DataFrame, output: str) -> None:
    top_page_per_hour(counts).write.mode("overwrite").option("header", True).csv(output)


def popularity_shift(counts: DataFrame, hour_a: str = HOUR_A, hour_b: str = HOUR_B) -> DataFrame:
    """Views of each (language, title) in two hours side by side; keys missing from the
    second hour keep NULL views.

    One aggregate with conditional sums replaces the outer join of two aggregates. The
    ``contains`` pre-filters reach the scan; the exact hour test follows.
    """
    near = counts.where(F.col("file_name").contains(hour_a) | F.col("file_name").contains(hour_b))
    rows = with_hour(near).where(F.col("hour").isin(hour_a, hour_b))
    in_a, in_b = F.col("hour") == hour_a, F.col("hour") == hour_b
    agg = rows.groupBy("language", "title").agg(
        F.max(in_a).alias("__has_a"), F.sum(F.when(in_a, F.col("requests"))).alias("views_a"),
        F.sum(F.when(in_b, F.col("requests"))).alias("views_b"))
    return agg.where("__has_a").select("language", "title", "views_a", "views_b")


def popularity_shift_from(spark: SparkSession, tables: str) -> DataFrame:
    return popularity_shift(read_table(spark, tables, "pagecounts", "file_name", "language", "title", "requests"))


POPULARITY_SHIFT_SQL = """
WITH h AS (SELECT regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1) AS hour, language, title, requests FROM pagecounts),
a AS (SELECT language, title, CAST(sum(requests) AS BIGINT) AS views_a FROM h WHERE hour = '20160801-12' GROUP BY 1, 2),
b AS (SELECT language, title, CAST(sum(requests) AS BIGINT) AS views_b FROM h WHERE hour = '20160802-12' GROUP BY 1, 2)
SELECT a.language, a.title, a.views_a, b.views_b FROM a LEFT JOIN b USING (language, title)
"""


def page_rank_distribution(counts: DataFrame, hour: str = HOUR_A) -> DataFrame:
    """Views of each page in one hour and its 0-based position by views descending,
    then language and title."""
    rows = with_hour(counts.where(F.col("file_name").contains(hour))).where(F.col("hour") == hour)
    views = (rows.where(F.col("requests").isNotNull())
             .groupBy("language", "title").agg(F.sum("requests").alias("views")))
    return with_global_position(views, [F.desc("views"), F.asc("language"), F.asc("title")])


def page_rank_distribution_from(spark: SparkSession, tables: str) -> DataFrame:
    return page_rank_distribution(read_table(spark, tables, "pagecounts", "file_name", "language", "title", "requests"))


PAGE_RANK_DISTRIBUTION_SQL = """
SELECT language, title, views, row_number() OVER (ORDER BY views DESC, language, title) - 1 AS position FROM (
  SELECT language, title, CAST(sum(requests) AS BIGINT) AS views FROM pagecounts
  WHERE regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1) = '20160801-12' AND requests IS NOT NULL
  GROUP BY 1, 2)
"""


def pagecount_files(counts: DataFrame) -> DataFrame:
    """One row per file: its hour, its number of lines and its summed requests."""
    return (counts.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("requests").alias("requests"))
            .select("file_name", file_hour(F.col("file_name")).alias("hour"), "lines", "requests"))


def pagecount_files_from(spark: SparkSession, tables: str) -> DataFrame:
    return pagecount_files(read_table(spark, tables, "pagecounts", "file_name", "requests"))


PAGECOUNT_FILES_SQL = """
SELECT file_name, nullif(regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1), '') AS hour,
       count(*) AS lines, CAST(sum(requests) AS BIGINT) AS requests
FROM pagecounts GROUP BY file_name
"""


def approx_distinct_titles(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per hour and language."""
    return (with_hour(counts).groupBy("hour", "language")
            .agg(F.approx_count_distinct("title", rsd).alias("approx_titles")))


def approx_distinct_titles_from(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_titles(read_table(spark, tables, "pagecounts", "file_name", "language", "title"))


def trending_pages(counts: DataFrame, top: int = 10) -> DataFrame:
    """Per day and language, the ``top`` titles that gained the most views since the day before, ties kept.

    Days whose day before has no line at all are left out, as nothing can be said about them.
    """
    day = F.to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    views = with_hour(counts).where(F.col("hour").isNotNull()).groupBy(day.alias("day"), "language", "title").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("views"))
    days = views.select(F.date_add("day", 1).alias("day")).distinct()
    before = views.select(F.date_add("day", 1).alias("day"), "language", "title", F.col("views").alias("views_before"))
    rise = F.col("views") - F.col("views_before")
    risen = (views.join(days, "day", "left_semi").join(before, ["day", "language", "title"], "left")
             .withColumn("views_before", F.coalesce("views_before", F.lit(0))).withColumn("rise", rise).where("rise > 0"))
    # first in shares of a language, so that no task has to rank all of its titles
    share = F.pmod(F.xxhash64("title"), F.lit(64))
    for by in (["day", "language", share], ["day", "language"]):
        risen = risen.withColumn("rank", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("rise")))).where(F.col("rank") <= top)
    return risen.select("day", "language", "title", "views", "views_before", "rise", "rank")


def trending_pages_from(spark: SparkSession, tables: str) -> DataFrame:
    return trending_pages(read_table(spark, tables, "pagecounts", "file_name", "language", "title", "requests"))


TRENDING_PAGES_SQL = """
WITH v AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})-[0-9]{2}', 1), '%Y%m%d')::DATE AS day, language, title,
         coalesce(sum(requests), 0)::BIGINT AS views
  FROM pagecounts WHERE regexp_matches(file_name, '[0-9]{8}-[0-9]{2}') GROUP BY 1, 2, 3),
r AS (
  SELECT v.day, v.language, v.title, v.views, coalesce(b.views, 0) AS views_before, v.views - coalesce(b.views, 0) AS rise
  FROM v LEFT JOIN v b ON b.day = v.day - 1 AND b.language = v.language AND b.title = v.title
  WHERE v.day - 1 IN (SELECT day FROM v))
SELECT *, rank() OVER (PARTITION BY day, language ORDER BY rise DESC)::INTEGER AS rank FROM r WHERE rise > 0
QUALIFY rank <= 10
"""
