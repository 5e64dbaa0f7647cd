"""Linear support-vector classifier for many classes, fitted by Newton steps that serve all classes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: partial sums of a class are added up in so many groups first
SHARES = 64


def _sums(weights: np.ndarray, c: float):
    """Per batch and class: the squared hinge loss at ``weights``, its gradient and its curvature, as one array."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 1 + weights.shape[1] + weights.shape[1] ** 2
        total, batch = np.zeros((len(weights), size)), None
        for batch in batches:
            if not len(batch):
                continue
            x = np.c_[np.stack(batch["x"]), np.ones(len(batch))]
            side = np.where(batch["y"].to_numpy()[:, None] == np.arange(len(weights)), 1.0, -1.0)
            short = np.maximum(1 - side * (x @ weights.T), 0)
            total[:, 0] += c * (short ** 2).sum(axis=0)
            total[:, 1:1 + x.shape[1]] -= 2 * c * (short * side).T @ x
            for k in range(len(weights)):
                inside = x[short[:, k] > 0]
                total[k, 1 + x.shape[1]:] += 2 * c * (inside.T @ inside).ravel()
        if batch is not None:
            yield pd.DataFrame({"y": np.arange(len(weights)), "share": np.random.randint(SHARES), "sums": list(total)})

    return run


def _added(keys: list[str]):
    return lambda pdf: pd.DataFrame({**{k: [pdf[k].iat[0]] for k in keys}, "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})


def fit_linear_svm(train: DataFrame, classes: int, c: float, tolerance: float = 1e-8) -> np.ndarray:
    """One row of weights per class, its constant last, from rows (x ARRAY<DOUBLE>, y from 0 to ``classes`` - 1).

    Each class is told from all others. It minimises half the squared length of its weights, plus ``c`` times the sum of
    squared hinge losses. Every pass over the rows adds up what all classes need for a Newton step; a class whose loss rises
    goes back half way. It ends when no gradient is longer than ``tolerance`` times its length at the start. The sums take
    the square of the number of features per class, so features should number some hundreds at most.
    """
    d = len(train.select("x").first().x)
    ridge = np.r_[np.ones(d), 1e-9]
    at, step = np.zeros((classes, d + 1)), np.zeros((classes, d + 1))
    best, start = np.full(classes, np.inf), None
    while True:
        parts = train.mapInPandas(_sums(at + step, c), "y int, share int, sums array<double>")
        parts = parts.groupBy("y", "share").applyInPandas(_added(["y", "share"]), "y int, share int, sums array<double>")
        found = np.stack([r.sums for r in sorted(parts.groupBy("y").applyInPandas(_added(["y"]), "y int, sums array<double>").collect(), key=lambda r: r.y)])
        new = at + step
        loss = found[:, 0] + (ridge * new * new).sum(axis=1) / 2
        # rounding may lift the loss a little once a class has arrived
        better = loss <= best * (1 + 1e-12)
        step[~better] /= 2
        if better.any():
            slope = found[:, 1:d + 2] + ridge * new
            length = np.linalg.norm(slope, axis=1)
            start = length if start is None else start
            curve = found[:, d + 2:].reshape(classes, d + 1, d + 1) + np.diag(ridge)
            at[better], best[better] = new[better], loss[better]
            arrived = length <= tolerance * start
            newton = -np.linalg.solve(curve, slope[..., None])[..., 0]
            step[better] = np.where(arrived[:, None], 0, newton)[better]
        if np.all(np.abs(step).max(axis=1) <= 1e-12 * (1 + np.abs(at).max(axis=1))):
            return at


def linear_svm_predict(train: DataFrame, test: DataFrame, vec: str, label: str, c: float = 0.1, tolerance: float = 1e-8) -> DataFrame:
    """``test`` with the label whose linear model gives the highest value, as ``prediction``; see ``fit_linear_svm``.

    Training rows without a label or vector, and test rows without a vector, are left out.
    """
    train = train.where(F.col(label).isNotNull() & F.col(vec).isNotNull())
    labels = [r[0] for r in train.select(label).distinct().orderBy(label).collect()]
    number = F.array_position(F.lit(labels), F.col(label)) - 1
    rows = train.select(F.col(vec).cast("array<double>").alias("x"), number.cast("int").alias("y")).persist()
    try:
        weights = fit_linear_svm(rows, len(labels), c, tolerance)
    finally:
        rows.unpersist()

    def highest(x: pd.Series) -> pd.Series:
        return pd.Series((np.c_[np.stack(x), np.ones(len(x))] @ weights.T).argmax(axis=1))

    scored = test.where(F.col(vec).isNotNull())
    return scored.withColumn("prediction", F.get(F.lit(labels), F.pandas_udf(highest, "int")(F.col(vec).cast("array<double>"))))
