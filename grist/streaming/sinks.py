"""A keyed table maintained by micro-batches, without a table format library.

Version ``v=<epoch>`` of the table is the previous version with the batch's keys replaced
by the batch's rows. Writing a version depends only on the versions before it and on the
batch, so when a failed epoch is replayed it rewrites the same content, and readers only
ever see complete versions (those with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Epoch numbers of the complete versions under ``path``, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table with ``schema``."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]:012d}")


class KeyedTableSink:
    """``foreachBatch`` target: upserts each batch's rows by ``keys`` into a versioned table."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        older = [v for v in complete_versions(spark, self.path) if v < epoch_id]
        rows = batch.select(*self.schema.fieldNames())
        if older:
            current = spark.read.schema(self.schema).parquet(f"{self.path}/v={older[-1]:012d}")
            rows = current.join(rows.select(*self.keys).distinct(), self.keys, "left_anti").unionByName(rows)
        rows.write.mode("overwrite").parquet(f"{self.path}/v={epoch_id:012d}")

    def latest(self, spark: SparkSession) -> DataFrame:
        return read_latest(spark, self.path, self.schema)
