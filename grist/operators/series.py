"""Ordered series: positions and next-row pairing.

A series is the rows of one key in a given order. Neither operator puts a whole series into
one task or one window: positions come from range partitioning and partition offsets;
consecutive rows are paired by an equi-join on (key, position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = (1 << 33) - 1


# ------------------------------------------------------------------------ positions

def with_series_position(df: DataFrame, key: str, order: Sequence[str], name: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row within its key, in ``order``.

    Rows are range-partitioned on (key, order) and sorted, then checkpointed so the layout
    is fixed. A key's rows are contiguous within each partition, so a row's position is
    the count of its key's rows in earlier partitions plus its index among its key's rows
    in its own partition. Only a (partition, key) summary table is aggregated.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(key), *[F.col(c) for c in order]]
    frozen = df.repartitionByRange(n_parts, *ordering).sortWithinPartitions(*ordering).checkpoint(eager=True)
    tagged = frozen.withColumns({"__pid": F.spark_partition_id(),
                                 "__low": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))})
    parts = tagged.groupBy("__pid", key).agg(F.min("__low").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(key).orderBy("__pid")
    parts = parts.withColumn("__off", F.sum("__cnt").over(w) - F.col("__cnt")).drop("__cnt")
    out = tagged.join(parts, ["__pid", key])
    return out.withColumn(name, (F.col("__off") + F.col("__low") - F.col("__first")).cast("bigint")) \
        .drop("__pid", "__low", "__first", "__off")


def with_next(df: DataFrame, key: str, pos: str, cols: Sequence[str], suffix: str = "_next") -> DataFrame:
    """Adds the next row's ``cols`` (NULL on a series' last row) by an equi-join on (key, pos + 1).

    The join hashes on both the key and the position, so a long series spreads over all
    reducers instead of one.
    """
    nxt = df.select(F.col(key).alias("__k"), (F.col(pos) - 1).alias("__p"),
                    *[F.col(c).alias(c + suffix) for c in cols])
    return df.join(nxt, (df[key] == nxt["__k"]) & (df[pos] == nxt["__p"]), "left").drop("__k", "__p")


def chunk_of(pos: Column, size: int) -> Column:
    return F.floor(pos / F.lit(size)).cast("bigint")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions ``df`` on ``keys`` into a fixed number of partitions.

    Stages that run Python per group move little data but do much work per row, so the
    adaptive merging of small shuffle partitions would put every group into one task. A
    fixed partition count is left alone, and the grouped stage that follows reuses this
    partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
