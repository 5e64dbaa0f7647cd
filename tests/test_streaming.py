"""Streaming jobs: delivered in several batches, stopped and restarted, replayed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from grist.plans.pagecounts import top_page_per_hour
from grist.plans.weather import clean_tmax
from grist.sources import schemas
from grist.streaming import jobs
from grist.streaming.sinks import KeyedTableSink
from table_checks import rows_of


def deliver(df, folder, parts, name):
    """Writes ``df`` as ``parts`` Parquet files into the landing ``folder``."""
    with_part = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        with_part.where(F.col("__part") == i).drop("__part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}-{i}"))


def stream_of(spark, landing, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="grist-stream-")


def test_replayed_epoch_rewrites_same_version(spark, work):
    schema = "k string, v long"
    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    sink = KeyedTableSink(f"{work}/t", ["k"], st)
    sink(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sink(spark.createDataFrame([("b", 5), ("c", 1)], schema), 1)
    sink(spark.createDataFrame([("b", 5), ("c", 1)], schema), 1)  # the same epoch again
    assert sorted(map(tuple, sink.latest(spark).collect())) == [("a", 1), ("b", 5), ("c", 1)]


def test_top_page_stream_equals_batch(spark, tables_odd, work):
    counts = spark.read.parquet(f"{tables_odd}/pagecounts.parquet")
    landing = f"{work}/in"
    deliver(counts, landing, 4, "p")
    jobs.run_top_pages(stream_of(spark, landing, schemas.PAGECOUNTS), f"{work}/t", f"{work}/c")
    got = jobs.top_pages(KeyedTableSink(f"{work}/t", ["hour", "title"], jobs.VIEWS_SCHEMA).latest(spark))
    assert rows_of(got) == rows_of(top_page_per_hour(counts))


def test_observation_stream_has_no_lost_or_repeated_rows(spark, tables_odd, work):
    obs = spark.read.parquet(f"{tables_odd}/weather_obs.parquet")
    landing, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    a, b = obs.randomSplit([0.6, 0.4], seed=1)
    deliver(a, landing, 2, "a")
    jobs.run_observation_etl(stream_of(spark, landing, schemas.WEATHER_OBS), out, ckpt)
    deliver(b, landing, 2, "b")
    jobs.run_observation_etl(stream_of(spark, landing, schemas.WEATHER_OBS), out, ckpt)
    jobs.run_observation_etl(stream_of(spark, landing, schemas.WEATHER_OBS), out, ckpt)
    got = spark.read.schema(jobs.TMAX_SCHEMA).json(out)
    assert rows_of(got) == rows_of(clean_tmax(obs))


def test_minute_means_count_repeats_once(spark, work):
    rows = [("h", "2018-03-01 00:00:05", 40.0), ("h", "2018-03-01 00:00:05", 40.0), ("h", "2018-03-01 00:00:50", 42.0),
            ("h", "2018-03-01 00:01:10", None), ("g", "2018-03-01 00:00:10", 30.0)]
    late = [("h", "2018-02-20 00:00:01", 10.0), ("h", "2016-02-20 00:00:01", 12.0), ("h", "2018-03-01 00:00:05", 40.0)]
    mk = lambda rs: spark.createDataFrame([(h, t, v, None, None, None, None) for h, t, v in rs],
                                          "host string, timestamp string, temperature double, cpu_percent double, "
                                          "sys_load_1 double, cpu_freq double, fan_rpm double") \
        .withColumn("timestamp", F.to_timestamp("timestamp"))
    landing = f"{work}/in"
    mk(rows).coalesce(1).write.parquet(f"{landing}/a")
    jobs.run_minute_means(stream_of(spark, landing, schemas.SENSOR_READINGS), f"{work}/t", f"{work}/c")
    mk(late).coalesce(1).write.parquet(f"{landing}/b")
    jobs.run_minute_means(stream_of(spark, landing, schemas.SENSOR_READINGS), f"{work}/t", f"{work}/c")
    got = jobs.minute_means(KeyedTableSink(f"{work}/t", ["host", "minute"], jobs.MINUTES_SCHEMA).latest(spark))
    year = lambda t: "2016 " if t.year == 2016 else ""
    out = {(r["host"], year(r["minute"]) + r["minute"].strftime("%m-%d %H:%M")): (r["n"], r["mean_temp"]) for r in got.collect()}
    assert out == {("h", "03-01 00:00"): (2, 41.0), ("g", "03-01 00:00"): (1, 30.0), ("h", "02-20 00:00"): (1, 10.0),
                   ("h", "2016 02-20 00:00"): (1, 12.0)}
