"""Intermediate tables in the shared folder, written once so that a lost executor costs no recomputation."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from grist.session import scratch_path

#: lets Spark remove a statement's shuffle files as soon as it ends, not when the driver's memory is next cleaned
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: the most bytes that Spark hands to Python at once, as 10,000 long texts at a time would fill an executor's memory
BATCH_SIZE, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` as a table read back from a fresh folder below ``spark.checkpoint.dir``.

    Nothing needs the shuffle files of ``df`` once the table is complete, so they go at once. Python gets small batches.
    """
    spark = df.sparkSession
    path, wanted = scratch_path(spark, purpose), {SHUFFLE_CLEANUP: "true", BATCH_SIZE: str(BATCH_BYTES)}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        df.write.parquet(path, compression=compression)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that ``written`` made in this process, once nothing reads them any more."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def own_names(table: DataFrame, used: tuple[str, ...]) -> list[str]:
    """Names for the columns of ``table`` that clash with nothing; the ``used`` ones keep theirs."""
    return [name if name in used else f"_column_{i}" for i, name in enumerate(table.columns)]
