"""Readers for the raw file formats the jobs accept, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grist.sources import schemas


def with_source_file(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Tags each row with the name of the file it came from.

    The hidden ``_metadata`` column, unlike ``input_file_name()``, does not stop filters
    from being pushed into the scan.
    """
    return df.withColumn(name, F.col("_metadata.file_name"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True,
             sep: str = ",", multiline: bool = False) -> DataFrame:
    """CSV with quoted fields; the schema is declared unless ``schema`` is None (then inferred)."""
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"') \
        .option("multiLine", multiline)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """A folder of headerless observation CSV files with the eight declared columns."""
    return read_csv(spark, path, schemas.WEATHER_OBS, header=False)


def read_pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw page-count files: space-separated language, title, requests and size; the file
    name (which carries the hour) becomes a column."""
    lines = spark.read.schema(schemas.PAGECOUNT_LINE).option("sep", " ").option("quote", "\u0000").csv(path)
    return with_source_file(lines).select("file_name", "language", "title", "requests", "size")


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines, plain or gzip. Absent fields are NULL and extra fields are ignored."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a ``value`` column."""
    return spark.read.text(path)


def read_input(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The jobs' input: a Parquet table (default), JSON lines, CSV, text or GPX files."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return read_jsonl(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema, header=False)
    if fmt == "text":
        return read_lines(spark, path)
    if fmt == "gpx":
        return read_gpx_files(spark, path)
    raise ValueError(f"unknown input format {fmt!r}")


def read_gpx_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of GPX documents as (track_file, creator, trk), the same shape as a table of
    tracks: one row per file, points in document order within each segment.

    Spark's XML source parses each ``<gpx>`` element; attributes (lat, lon, creator) carry a
    ``_`` prefix there, and the struct cast renames them by position.
    """
    pt = "_lat double, _lon double, ele double, time timestamp, course double, speed double, sat int, hdop double"
    xml_schema = f"_creator string, trk array<struct<name: string, trkseg: array<struct<trkpt: array<struct<{pt}>>>>>>"
    raw = (spark.read.format("xml").option("rowTag", "gpx").option("attributePrefix", "_")
           .schema(xml_schema).load(path))
    trk_type = schemas.GPX_TRACKS["trk"].dataType
    return raw.select(F.col("_metadata.file_name").alias("track_file"), F.col("_creator").alias("creator"),
                      F.col("trk").cast(trk_type).alias("trk"))
