"""Dense global positions (0 .. n-1) in a total order, without a single-task window.

A window with no partition key runs in one task. Instead, the rows are range-partitioned
on the order and sorted within each partition, the result is checkpointed so that the
partitioning is fixed, and each row's position is its partition's offset (from per-partition
counts, one small number per partition) plus its index within the partition, which
``monotonically_increasing_id`` encodes in its low 33 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    frozen = ranged.checkpoint(eager=True)
    tagged = frozen.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("__pid").count().collect())
    offsets, running = {}, 0
    for pid, cnt in counts:
        offsets[pid] = running
        running += cnt
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    position = F.element_at(offset_map, F.col("__pid")) + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
    return tagged.withColumn(name, position.cast("bigint")).drop("__pid", "__mid")


def with_running_total(df: DataFrame, key: Sequence[str], order: str, value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same ``key`` that sort before this row
    in ``order`` (exclusive running total).

    The rows are range-partitioned on (key, order) and checkpointed; a key's total before a
    partition comes from per-(partition, key) sums, and the rest from a window limited to
    one key within one partition, so no key is ever gathered into one task.
    """
    key = list(key)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [*[F.col(k) for k in key], F.col(order)]
    frozen = df.repartitionByRange(n_parts, *ordering).sortWithinPartitions(*ordering).checkpoint(eager=True)
    tagged = frozen.withColumn("__pid", F.spark_partition_id())
    sums = tagged.groupBy("__pid", *key).agg(F.sum(value).alias("__s"))
    w_parts = Window.partitionBy(*key).orderBy("__pid")
    offsets = sums.withColumn("__off", F.coalesce(F.sum("__s").over(w_parts) - F.col("__s"), F.lit(0)))
    w_local = Window.partitionBy("__pid", *key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum(value).over(w_local), F.lit(0)))
    out = local.join(offsets.select("__pid", *key, "__off"), ["__pid", *key])
    return out.withColumn(name, F.col("__off") + F.col("__local")).drop("__pid", "__off", "__local")
