"""Feature scaling, projections and classifiers on small made-up vectors and on the tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from grist.operators import kmeans
from grist.operators.kmeans import kmeans_assign
from grist.operators.svm import fit_linear_svm, linear_svm_predict
from grist.plans.experiments import holdout_split


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_linear_svm_reaches_the_minimum(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(((i // 4) % 3) * np.array([4.0, 1.0, 0.0]), 1.5)], "abc"[(i // 4) % 3]) for i in range(240)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    pred = linear_svm_predict(df.where("vec_id % 4 != 0"), df.where("vec_id % 4 = 0"), "embedding", "label", 0.1)
    assert pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] > 0.75
    x, y = np.array([r[1] for r in rows]), np.array(["abc".index(r[2]) for r in rows])
    weights = fit_linear_svm(df.selectExpr("embedding x", "cast(ascii(label) - 97 as int) y").repartition(5), 3, 0.1)
    for k, w in enumerate(weights):
        side = np.where(y == k, 1, -1)
        short = np.maximum(1 - side * (x @ w[:3] + w[3]), 0)
        # the gradient of the loss is zero at its only minimum
        slope = np.r_[w[:3], 0] - 0.2 * (short * side) @ np.c_[x, np.ones(len(x))]
        assert np.abs(slope).max() < 1e-5


def test_kmeans_ends_without_moves_on_awkward_rows(spark):
    rng = np.random.default_rng(5)
    # made-up rows: many copies of one vector, a grid full of ties, and a few far away
    x = [[0.0, 0.0]] * 200 + [[float(i % 9), float(i // 9)] for i in range(81)] + (rng.normal(500, 90, (7, 2))).tolist() + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "id long, v array<double>").repartition(4)
    got = kmeans_assign(df, "v", 10, 0).toPandas()
    assert len(got) == len(x) - 1 and set(got["cluster"]) == set(range(10))
    points, cluster = np.stack(got["v"]), got["cluster"].to_numpy()
    centres = np.array([points[cluster == c].mean(axis=0) for c in range(10)])
    off = np.linalg.norm(points[:, None] - centres, axis=2)
    assert np.all(off[np.arange(len(points)), cluster] <= off.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_kmeans_of_a_large_table_takes_few_passes(spark, monkeypatch):
    x = np.random.default_rng(8).normal(size=(6000, 8))
    passes = []
    plain = kmeans._next_centres
    monkeypatch.setattr(kmeans, "_LARGE", 1000, raising=False)
    monkeypatch.setattr(kmeans, "_next_centres", lambda *args: passes.append(1) or plain(*args))
    got = kmeans_assign(spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>"), "v", 10, 0).toPandas()
    points, cluster = np.stack(got["v"]), got["cluster"].to_numpy()
    off = np.linalg.norm(points[:, None] - np.array([points[cluster == c].mean(axis=0) for c in range(10)]), axis=2)
    assert np.all(off[np.arange(len(points)), cluster] <= off.min(axis=1) * (1 + 1e-6))
    assert len(passes) < 20


def test_holdout_split_share_and_stability(spark, tables_small):
    users = spark.read.parquet(f"{tables_small.replace('sf0.01', 'sf0.1')}/search_users.parquet")
    split = holdout_split(users.select("uid"), "uid")
    share = split.agg(F.avg((F.col("part") == "valid").cast("double"))).first()[0]
    assert abs(share - 0.25) <= 0.01
    again = holdout_split(users.select("uid").repartition(7).orderBy(F.rand(5)), "uid")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    other = holdout_split(users.select("uid"), "uid", seed=1)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, split.collect()))
    by_parity = split.groupBy(F.pmod("uid", F.lit(2)).alias("odd")).agg(F.avg((F.col("part") == "valid").cast("double")).alias("s"))
    shares = [r["s"] for r in by_parity.collect()]
    assert max(shares) - min(shares) < 0.02
