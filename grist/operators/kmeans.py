"""K-means that ends when no row changes its cluster.

Few rows change their cluster in most steps, and those are about as near to a second centre. So each pass over a large table
sets such rows apart, and the steps go on with these alone until they rest. The next pass looks at all rows again. Each
step lowers the squared distances from the centres, so the passes end, and only a pass over all rows can end them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.cells import ROWS_AT_ONCE, distances, vectors

#: a row moves if another centre is nearer by more than this share of the distance
_NEARER = 1e-12
#: tables with more numbers have rows set apart: so many numbers at most, and at most this share of the rows
_LARGE, _APART, _APART_SHARE = 1 << 20, 1 << 22, 0.25
#: numbers in one partition of the rows
_PARTITION = 1 << 23


def _nearest(x: np.ndarray, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cluster of each row by ``now``, which rows had another by ``before``, and all distances. Ties stay where they were."""
    own, far = distances(x, before).argmin(axis=1), distances(x, now)
    moved = far[np.arange(len(x)), own] > far.min(axis=1) * (1 + _NEARER)
    return np.where(moved, far.argmin(axis=1), own), moved, far


def _sums(x: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each cluster, and the sums of their vectors."""
    return np.bincount(own, minlength=k), np.stack([x[own == c].sum(axis=0) for c in range(k)])


def _means(n: np.ndarray, total: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    return np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], otherwise)


def _step(before: np.ndarray, now: np.ndarray, share: float):
    """Per partition: rows that moved, the furthest row of each cluster, rows and sums of the clusters, and ``share`` of the rows set apart.

    Those are the rows whose next centre is hardly further than their own.
    """
    k = len(now)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, moves = np.zeros(k, np.int64), np.zeros(now.shape), 0
        off, outer, apart, theirs = np.full(k, -1.0), now.copy(), [], []
        for x in (part for batch in batches for part in np.split(vectors(batch.column(0)), range(ROWS_AT_ONCE, len(batch), ROWS_AT_ONCE)) if len(part)):
            own, moved, far = _nearest(x, before, now)
            rows = np.arange(len(x))
            mine, moves = far[rows, own], moves + int(moved.sum())
            for c in np.unique(own):
                last = np.flatnonzero(own == c)[mine[own == c].argmax()]
                if mine[last] > off[c]:
                    off[c], outer[c] = mine[last], x[last]
            far[rows, own] = np.inf
            some = int(len(x) * share)
            order = np.argpartition(far.min(axis=1) - mine, some)
            apart.append(x[order[:some]])
            theirs.append(own[order[:some]])
            count, sums = _sums(x[order[some:]], own[order[some:]], k)
            n, total = n + count, total + sums
        if theirs:
            yield pa.RecordBatch.from_pylist([{
                "moved": moves, "n": n.tobytes(), "total": total.tobytes(), "off": off.tobytes(), "outer": outer.tobytes(),
                "apart": np.concatenate(apart).tobytes(), "own": np.concatenate(theirs).astype(np.int64).tobytes()}])

    return run


def _settle(n: np.ndarray, total: np.ndarray, x: np.ndarray, own: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last two sets of centres, after steps in which only the rows ``x`` change their cluster; ``n`` and ``total`` are of all rows."""
    before, centres, length, rows = now, _means(n, total, now), (x * x).sum(axis=1), np.arange(len(x))
    while len(x) and n.all():
        size = (centres * centres).sum(axis=1)
        far = size - 2 * (x @ centres.T)
        best = far.argmin(axis=1)
        # rounding alone moves no row; the next pass over all rows compares exactly
        moved = np.flatnonzero(far[rows, own] - far[rows, best] > 1e-10 * (length + size.max()))
        if not len(moved):
            break
        (left, less), (come, more) = _sums(x[moved], own[moved], len(now)), _sums(x[moved], best[moved], len(now))
        n, total, own[moved] = n - left + come, total - less + more, best[moved]
        before, centres = centres, _means(n, total, centres)
    return before, centres


def _next_centres(rows: DataFrame, before: np.ndarray, now: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray] | None:
    """The next two sets of centres after ``before`` and ``now``; None if no row moves and ``now`` are the means of the clusters.

    An empty cluster starts anew at the row that is furthest from its centre.
    """
    schema = "moved long, n binary, total binary, off binary, outer binary, apart binary, own binary"
    found, (k, d) = rows.mapInArrow(_step(before, now, share), schema).collect(), now.shape
    off, outer = np.stack([np.frombuffer(r.off) for r in found]), np.stack([np.frombuffer(r.outer).reshape(k, d) for r in found])
    x, own = np.concatenate([np.frombuffer(r.apart).reshape(-1, d) for r in found]), np.concatenate([np.frombuffer(r.own, np.int64) for r in found])
    count, sums = _sums(x, own, k)
    n, total = count + sum(np.frombuffer(r.n, np.int64) for r in found), sums + sum(np.frombuffer(r.total).reshape(k, d) for r in found)
    centres, furthest = _means(n, total, now), off.max(axis=0)
    anew = list(zip(np.flatnonzero(n == 0), (c for c in np.argsort(-furthest, kind="stable") if furthest[c] > 0)))
    if anew:
        for c, far in anew:
            centres[c] = outer[off[:, far].argmax(), far]
        return now, centres
    if not any(r.moved for r in found) and np.abs(centres - now).max() <= 1e-7 * furthest.max() + 1e-11 * np.abs(now).max():
        return None
    return _settle(n, total, x, own, now)


def kmeans_assign(df: DataFrame, vec: str, k: int = 10, seed: int = 0) -> DataFrame:
    """``df`` with the cluster of each row, from 0 to k - 1; rows without a vector belong to none and are left out.

    A few steps of Spark's k-means choose the centres to start from. Then each step moves the centres to the means of their
    rows, until no row is nearer to another centre. No cluster is empty if there are k different vectors.
    """
    complete = df.where(F.col(vec).isNotNull())
    found = complete.select(F.col(vec).cast("array<double>").alias("x"))
    numbers = found.agg(F.sum(F.size("x"))).first()[0] or 0
    if numbers > _LARGE:  # few files may hold many rows, and each step works on every row
        found = found.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-numbers // _PARTITION)))
    rows = found.persist()
    try:
        first = KMeans(k=k, seed=seed, maxIter=20, featuresCol="v").fit(rows.select(array_to_vector("x").alias("v"))).clusterCenters()
        before = now = np.array(first + [first[0]] * (k - len(first)), float)
        share = min(_APART_SHARE, _APART / numbers) if numbers > _LARGE else 0
        while following := _next_centres(rows, before, now, share):
            before, now = following
    finally:
        rows.unpersist()

    def nearest(x: pd.Series) -> pd.Series:
        parts = (np.stack(x.iloc[a:a + ROWS_AT_ONCE]) for a in range(0, len(x), ROWS_AT_ONCE))
        return pd.Series(np.concatenate([_nearest(part, before, now)[0] for part in parts]), dtype="int32")

    return complete.withColumn("cluster", F.pandas_udf(nearest, "int")(F.col(vec).cast("array<double>")))
