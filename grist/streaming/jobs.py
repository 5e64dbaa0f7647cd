"""The streaming jobs. Each ``run_*`` function consumes what is available in its source,
keeps its progress and state under ``checkpoint``, and can be stopped and started again
with the same checkpoint and output without losing or repeating anything. Each ``*_from``
function runs the job over a folder of tables, below the session's checkpoint folder, and
returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grist.operators.aggregates import rows_at_group_max
from grist.plans.pagecounts import english_views
from grist.plans.weather import clean_tmax
from grist.session import scratch_path
from grist.sources.schemas import WEATHER_OBS
from grist.sources.tables import stream_table
from grist.streaming.sinks import KeyedTableSink

AVERAGES_SCHEMA = T.StructType([T.StructField("subreddit", T.StringType()), T.StructField("n", T.LongType()),
                                T.StructField("total", T.LongType())])
VIEWS_SCHEMA = T.StructType([T.StructField("hour", T.StringType()), T.StructField("title", T.StringType()),
                             T.StructField("views", T.LongType())])
MINUTES_SCHEMA = T.StructType([T.StructField("host", T.StringType()), T.StructField("minute", T.TimestampType()),
                               T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())])
TMAX_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("date", T.StringType()),
                            T.StructField("tmax", T.DoubleType())])


def _run(query_builder, checkpoint: str, until_idle: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


# -------------------------------------------------------------- community averages

def run_subreddit_averages(comments: DataFrame, table: str, checkpoint: str, until_idle: bool = True):
    """Keeps (subreddit, n, total) of non-NULL scores current in a keyed table."""
    sums = comments.groupBy("subreddit").agg(F.count("score").alias("n"), F.sum("score").alias("total"))
    sink = KeyedTableSink(table, ["subreddit"], AVERAGES_SCHEMA)
    return _run(sums.writeStream.outputMode("update").foreachBatch(sink), checkpoint, until_idle)


def subreddit_averages(table: DataFrame) -> DataFrame:
    return table.select("subreddit", "n", F.try_divide(F.col("total").cast("double"), F.col("n")).alias("avg_score"))


def subreddit_averages_stream_from(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "subreddit_averages")
    run_subreddit_averages(stream_table(spark, tables, "comments"), f"{root}/table", f"{root}/checkpoint")
    return subreddit_averages(KeyedTableSink(f"{root}/table", ["subreddit"], AVERAGES_SCHEMA).latest(spark))


# ------------------------------------------------------------------ top page per hour

def run_top_pages(counts: DataFrame, table: str, checkpoint: str, until_idle: bool = True):
    """Keeps the views per (hour, title) current; rows for old hours still count."""
    views = english_views(counts)
    sink = KeyedTableSink(table, ["hour", "title"], VIEWS_SCHEMA)
    return _run(views.writeStream.outputMode("update").foreachBatch(sink), checkpoint, until_idle)


def top_pages(views: DataFrame) -> DataFrame:
    return rows_at_group_max(views, ["hour"], "views").orderBy("hour", "title")


def top_page_stream_from(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "top_pages")
    run_top_pages(stream_table(spark, tables, "pagecounts"), f"{root}/table", f"{root}/checkpoint")
    return top_pages(KeyedTableSink(f"{root}/table", ["hour", "title"], VIEWS_SCHEMA).latest(spark))


# --------------------------------------------------------------------- observation ETL

def run_observation_etl(obs: DataFrame, output: str, checkpoint: str, until_idle: bool = True):
    """Appends the cleaned maxima as gzip JSON lines; the file sink's log makes it exactly-once."""
    return _run(clean_tmax(obs).writeStream.format("json").option("compression", "gzip")
                .option("path", output).outputMode("append"), checkpoint, until_idle)


def observation_etl_stream_from(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "observation_etl")
    run_observation_etl(stream_table(spark, tables, "weather_obs"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(TMAX_SCHEMA).json(f"{root}/out")


def read_observation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving headerless observation CSV files with the declared eight columns."""
    return spark.readStream.schema(WEATHER_OBS).csv(folder)


# ------------------------------------------------------------------ sensor minute means

def run_minute_means(readings: DataFrame, table: str, checkpoint: str, until_idle: bool = True):
    """Per-host one-minute temperature sums, repeated (host, timestamp) readings once.

    Readings count however late they arrive: without a watermark, all keys and minutes stay in the
    state store, which is spread over the executors and grows with the table.
    """
    deduped = readings.dropDuplicates(["host", "timestamp"])
    per_minute = (deduped.where(F.col("temperature").isNotNull())
                  .groupBy("host", F.window("timestamp", "1 minute").alias("w"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total"))
                  .select("host", F.col("w.start").alias("minute"), "n", "total"))
    sink = KeyedTableSink(table, ["host", "minute"], MINUTES_SCHEMA)
    return _run(per_minute.writeStream.outputMode("update").foreachBatch(sink), checkpoint, until_idle)


def minute_means(table: DataFrame) -> DataFrame:
    return table.select("host", "minute", "n", (F.col("total") / F.col("n")).alias("mean_temp"))


def sensor_minute_means_stream_from(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "minute_means")
    run_minute_means(stream_table(spark, tables, "sensor_readings"), f"{root}/table", f"{root}/checkpoint")
    return minute_means(KeyedTableSink(f"{root}/table", ["host", "minute"], MINUTES_SCHEMA).latest(spark))


SENSOR_MINUTE_MEANS_SQL = """
SELECT host, time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute, count(*) AS n, avg(temperature) AS mean_temp
FROM (SELECT DISTINCT ON (host, timestamp) * FROM sensor_readings) WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

SUBREDDIT_RUNNING_MEANS_SQL = """
SELECT subreddit, count(score) AS n, avg(score) AS avg_score FROM comments GROUP BY subreddit
"""
