"""Kalman smoothing of many series at once, in chunks of equal length that move in step.

The covariances don't depend on the data. So the one at the start of any chunk follows from the first one by repeated
doubling: one step of the filter, two, four and so on, as many as the position needs. From there all chunks of a task take
their next step together, as arrays. What a chunk does to the state before it is one affine map; the maps of a series are
chained, a row per chunk, and then every chunk is finished by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.series import chunk_of, spread

#: rows that one call smooths together, about
CELL_ROWS = 50_000


def _transposed(m: np.ndarray) -> np.ndarray:
    return np.swapaxes(m, -1, -2)


class KalmanModel:
    """Linear-Gaussian state-space model with identity observation matrix.

    ``transition`` (d×d) and ``process_cov`` (d×d, positive definite) are fixed; the observation covariance may
    differ per series, and ``initial_cov`` is either fixed or None, meaning "the series' observation covariance".
    The filter starts from the first observation as its mean and updates it without a prediction step.
    """

    def __init__(self, transition, process_cov, initial_cov=None):
        self.f = np.asarray(transition, dtype=float)
        self.q = np.asarray(process_cov, dtype=float)
        self.p0 = None if initial_cov is None else np.asarray(initial_cov, dtype=float)
        self.d = self.f.shape[0]

    def first_covariance(self, r: np.ndarray) -> np.ndarray:
        """The filtered covariance at position 0, for each observation covariance in ``r``."""
        p0 = r if self.p0 is None else np.broadcast_to(self.p0, r.shape)
        return p0 - p0 @ np.linalg.pinv(p0 + r, hermitian=True) @ p0

    def covariance_after(self, steps: np.ndarray, r: np.ndarray) -> np.ndarray:
        """The filtered covariance so many ``steps`` behind position 0.

        Any number of steps takes a covariance P to a (1 + P j)^-1 P a' + c. Two equal runs of steps join into one of
        twice the length, so the matrices of the powers of two give every number of steps.
        """
        p, one = self.first_covariance(r), np.eye(self.d)
        gain = _transposed(np.linalg.solve(self.q + r, np.broadcast_to(self.q, r.shape)))
        a, c = (one - gain) @ self.f, (one - gain) @ self.q
        j = self.f.T @ np.linalg.solve(self.q + r, np.broadcast_to(self.f, r.shape))
        left = np.maximum(steps, 0)
        while np.any(left):
            odd = left % 2 == 1
            ahead = a @ np.linalg.solve(one + p @ j, p) @ _transposed(a) + c
            p = np.where(odd[:, None, None], ahead, p)
            left = left // 2
            between = np.linalg.solve(one + c @ j, np.concatenate([a, c], axis=2))
            a_next, c_part = between[..., :self.d], between[..., self.d:]
            j = _transposed(a) @ np.linalg.solve(one + j @ c, j @ a) + j
            a, c = a @ a_next, a @ c_part @ _transposed(a) + c
        return p

    def gains(self, start: np.ndarray, r: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Filter and smoother gains of ``length`` positions from each ``start`` on, as arrays (position, chunk, d, d)."""
        p = self.covariance_after(start - 1, r)
        gain, filtered = np.empty((2, length, *r.shape))
        for t in range(length):
            ahead = self.f @ p @ self.f.T + self.q
            gain[t] = _transposed(np.linalg.solve(ahead + r, ahead))
            if t == 0:
                # position 0 takes the observation itself
                gain[0][start == 0] = np.eye(self.d)
                p = np.where((start == 0)[:, None, None], p, ahead - gain[0] @ ahead)
            else:
                p = ahead - gain[t] @ ahead
            filtered[t] = p
        return gain, _transposed(np.linalg.solve(self.f @ filtered @ self.f.T + self.q, self.f @ filtered))


class _Chunks:
    """The rows of a task as an array (position in the chunk, chunk, column); short chunks are filled up at their end."""

    def __init__(self, pdf: pd.DataFrame, model: KalmanModel):
        self.rows = pdf = pdf.sort_values(["k", "c", "p"], ignore_index=True)
        self.first = np.flatnonzero((pdf["k"] != pdf["k"].shift()) | (pdf["c"] != pdf["c"].shift()))
        self.size = np.diff(np.r_[self.first, len(pdf)])
        self.chunk = np.repeat(np.arange(len(self.first)), self.size)
        self.at = np.arange(len(pdf)) - self.first[self.chunk]
        self.heads = pdf.iloc[self.first]
        self.z = np.zeros((self.size.max(), len(self.first), model.d))
        self.z[self.at, self.chunk] = self.columns(pdf, "z")
        self.start = self.heads["p"].to_numpy()
        self.ends = self.start + self.size == self.heads["n"].to_numpy()
        r = np.zeros((len(self.first), model.d, model.d))
        r[:, range(model.d), range(model.d)] = self.columns(self.heads, "r")
        self.gain, self.back = model.gains(self.start, r, len(self.z))
        self.model = model

    def columns(self, pdf: pd.DataFrame, letter: str) -> np.ndarray:
        return pdf[[c for c in pdf.columns if c[0] == letter and c[1:].isdigit()]].to_numpy(float)

    def states(self, pdf: pd.DataFrame, letter: str) -> np.ndarray:
        """The state of each chunk, from a table with a row per chunk."""
        return self.columns(self.heads[["k", "c"]].merge(pdf, "left", ["k", "c"]), letter)[..., None]

    def filtered(self, x: np.ndarray) -> np.ndarray:
        """Filtered states from the ones before each chunk; the last axis holds the state, or a map that ends in its constant."""
        out = np.empty((*self.z.shape, x.shape[-1]))
        for t, (gain, z) in enumerate(zip(self.gain, self.z)):
            x = (np.eye(self.model.d) - gain) @ self.model.f @ x
            x[..., -1] += np.einsum("sij,sj->si", gain, z)
            out[t] = x
        return out

    def smoothed(self, filtered: np.ndarray, s: np.ndarray) -> np.ndarray:
        """Smoothed states from the filtered ones and the smoothed ones behind each chunk, or maps of the latter."""
        out = np.empty((*self.z.shape, s.shape[-1]))
        own = filtered - np.einsum("tsij,jk,tsk->tsi", self.back, self.model.f, filtered)
        for t in range(len(self.z) - 1, -1, -1):
            new = self.back[t] @ s
            new[..., -1] += own[t]
            last = self.ends & (self.size == t + 1)
            new[last] = 0
            new[last, :, -1] = filtered[t, last]
            s = np.where((t < self.size)[:, None, None], new, s)
            out[t] = s
        return out

    def maps(self, m: np.ndarray) -> pd.DataFrame:
        names = [f"m{i}" for i in range(m[0].size)]
        return pd.concat([self.heads[["k", "c"]].reset_index(drop=True), pd.DataFrame(m.reshape(len(m), -1), columns=names)], axis=1)


def _chained(d: int, backwards: bool, name: str):
    """The state that each chunk of a series starts from, by applying the maps of the chunks before it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("c", ascending=not backwards)
        maps = pdf[[f"m{i}" for i in range(d * (d + 1))]].to_numpy(float).reshape(-1, d, d + 1)
        states = np.zeros((len(maps), d))
        for i, m in enumerate(maps[:-1]):
            states[i + 1] = m[:, :d] @ states[i] + m[:, d]
        return pd.concat([pdf[["k", "c"]].reset_index(drop=True), pd.DataFrame(states, columns=[f"{name}{i}" for i in range(d)])], axis=1)

    return run


def kalman_smooth(df: DataFrame, key: str, pos: str, cols: Sequence[str], model: KalmanModel,
                  obs_var: Sequence[str] | Sequence[float], chunk: int = 512, prefix: str = "") -> DataFrame:
    """Forward Kalman filter and Rauch-Tung-Striebel smoother over every series.

    ``df`` holds one row per observation with its 0-based ``pos`` within ``key`` and no NULL in ``cols``. ``obs_var``
    names per-row columns (constant within a key) holding each column's observation variance, or gives constant
    variances. Returns (key, pos) with the smoothed ``cols``, named ``prefix + col``. ``chunk`` positions go together;
    the result doesn't depend on it.
    """
    d = model.d
    variances = [F.col(v) if isinstance(v, str) else F.lit(float(v)) for v in obs_var]
    rows = df.withColumn("__chunk", chunk_of(F.col(pos), chunk)).join(df.groupBy(key).agg(F.count("*").alias("__n")), key)
    rows = rows.select(F.col(key).alias("k"), F.col("__chunk").alias("c"), F.col(pos).alias("p"), F.col("__n").alias("n"),
                       *(F.col(c).cast("double").alias(f"z{i}") for i, c in enumerate(cols)),
                       *(v.cast("double").alias(f"r{i}") for i, v in enumerate(variances))).checkpoint()
    cells = max(df.sparkSession.sparkContext.defaultParallelism, rows.count() // CELL_ROWS + 1)
    cell = F.pmod(F.xxhash64("k", "c"), F.lit(cells)).alias("cell")
    map_columns = "k string, c long, " + ", ".join(f"m{i} double" for i in range(d * (d + 1)))

    def states(name: str) -> str:
        return "k string, c long, " + ", ".join(f"{name}{i} double" for i in range(d))

    def forward_map(pdf: pd.DataFrame) -> pd.DataFrame:
        chunks = _Chunks(pdf, model)
        start = np.broadcast_to(np.eye(d, d + 1), (len(chunks.first), d, d + 1))
        return chunks.maps(chunks.filtered(start)[chunks.size - 1, np.arange(len(chunks.first))])

    def backward_map(pdf: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunks = _Chunks(pdf, model)
        filtered = chunks.filtered(chunks.states(known, "x"))[..., 0]
        return chunks.maps(chunks.smoothed(filtered, np.broadcast_to(np.eye(d, d + 1), (len(chunks.first), d, d + 1)))[0])

    def finish(pdf: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunks = _Chunks(pdf, model)
        filtered = chunks.filtered(chunks.states(known, "x"))[..., 0]
        out = chunks.smoothed(filtered, chunks.states(known, "s"))[chunks.at, chunks.chunk, :, 0]
        return pd.concat([chunks.rows[["k", "p"]], pd.DataFrame(out, columns=[f"s{i}" for i in range(d)])], axis=1)

    # the states, a row per chunk, go to the cells of the rows, so that rows are never shuffled for a join
    cells_of_rows = spread(rows.select("*", cell), "cell").groupBy("cell")

    def with_states(table: DataFrame):
        return cells_of_rows.cogroup(table.select("*", cell).groupBy("cell"))

    before = cells_of_rows.applyInPandas(forward_map, map_columns).groupBy("k").applyInPandas(_chained(d, False, "x"), states("x")).checkpoint()
    behind = with_states(before).applyInPandas(backward_map, map_columns).groupBy("k").applyInPandas(_chained(d, True, "s"), states("s"))
    smoothed = with_states(before.join(behind, ["k", "c"])).applyInPandas(finish, "k string, p long, " + ", ".join(f"s{i} double" for i in range(d)))
    return smoothed.select(F.col("k").alias(key), F.col("p").alias(pos), *(F.col(f"s{i}").alias(prefix + c) for i, c in enumerate(cols)))
