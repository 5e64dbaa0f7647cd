"""Connected components of a graph of any size, as a table of (node, root) with the smallest node as root."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.llm.scratch import discard, written


def local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) of each batch replaced by (node, smallest node that the batch's edges reach)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, ends = np.unique(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]), return_inverse=True)
        a, b = ends.reshape(2, -1)
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            new = new[new]
            if np.array_equal(new, root):
                break
            root = new
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` holds two BIGINT columns. Returns (node, root) for every node that has an edge to another one.

    Alternates two steps until nothing changes: every larger neighbour of a node is linked to the node's
    smallest neighbour, then every smaller one is. Each step is a grouped minimum and a join, both of which
    Spark spreads, and the number of edges never grows. Batches of edges are first reduced to forests.
    """
    a, b = edges.columns
    now = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null and a <> b")
    now = written(now.mapInArrow(local_forest, "a long, b long").distinct(), "components")
    before = None
    stars = now.select("a").union(now.select("b").distinct()).groupBy("a").count().where("count > 1")
    if stars.isEmpty():
        return now.toDF("node", "root")
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # now a > b on every edge: the neighbours of a are all smaller
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).where("a <> b").distinct())
        done, now = now, written(small, "components")
        discard(done)
