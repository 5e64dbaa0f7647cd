"""Equal-width histograms with the bin edges of ``lo + i·w`` and the last bin closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """(bin, lower, upper, count, density) for ``bins`` equal-width bins from min to max.

    Bounds and count are three numbers read once; rows are then binned by a projection and
    counted with a grouped aggregate, and empty bins come from a left join with the
    ``bins``-row range. The bin index is corrected against the edges themselves, so a value
    on an edge lands where the half-open intervals say. When all values are equal, bin 0
    holds them and density is NULL.
    """
    spark = df.sparkSession
    x = F.col(value).cast("double")
    stats = df.where(x.isNotNull()).agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if not n:
        return spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
                                        F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"),
                                        F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(width)

    if width > 0:
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
        down = F.when((guess > 0) & (x < edge(guess)), guess - 1).otherwise(guess)
        b = F.when((down < bins - 1) & (x >= edge(down + 1)), down + 1).otherwise(down)
    else:
        b = F.lit(0)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin", edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    density = F.col("count") / F.lit(n * width) if width > 0 else F.lit(None).cast("double")
    return out.withColumn("density", density).orderBy("bin")
