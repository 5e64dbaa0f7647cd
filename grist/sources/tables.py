"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *cols: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema.

    Naming ``cols`` narrows the read schema itself, so the scan's ``ReadSchema``
    holds only those columns even before Catalyst prunes.
    """
    schema = TABLES[name]
    if cols:
        from grist.sources.schemas import columns
        schema = columns(schema, *cols)
    return spark.read.schema(schema).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of arriving files.

    ``base`` may hold the table as one file or as a folder of delivered files; a
    glob keeps the single-file layout acceptable to the file stream source.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(glob)
