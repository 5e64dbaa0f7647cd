"""Small reshaping and lookup operators over native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """The inclusive run of columns from ``first`` to ``last`` in schema order."""
    cols = df.columns
    return df.select(*cols[cols.index(first):cols.index(last) + 1])


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(list(ids), list(values), variable, value)


def crosstab(df: DataFrame, row: str, col: str, col_values: Sequence | None = None) -> DataFrame:
    """Counts per (row, col) category pair as a wide table, empty cells 0.

    Naming ``col_values`` fixes the columns and saves the job that finds them.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(col_values)) if col_values is not None else grouped.pivot(col)
    return pivoted.count().na.fill(0)


def lookup(df: DataFrame, col: str, mapping: Mapping, out: str) -> DataFrame:
    """Maps ``col`` through a constant dictionary (a map literal), NULL when absent."""
    literal = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.try_element_at(literal, F.col(col)))


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of each column per group, then the aggregates in ``more``."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *aggs, *more)
