"""Plain sequential NumPy versions of the smoothers, against which the chunked Spark versions are checked."""

from __future__ import annotations

import numpy as np


def kalman_rts(z: np.ndarray, f: np.ndarray, q: np.ndarray, r: np.ndarray, p0: np.ndarray) -> np.ndarray:
    """Filter from the first observation (updated without prediction), then RTS smoothing."""
    n, d = z.shape
    xf = np.zeros((n, d))
    pf = np.zeros((n, d, d))
    pp = np.zeros((n, d, d))
    eye = np.eye(d)
    for k in range(n):
        if k == 0:
            x_pred, p_pred = z[0].copy(), p0.copy()
        else:
            x_pred, p_pred = f @ xf[k - 1], f @ pf[k - 1] @ f.T + q
        gain = p_pred @ np.linalg.pinv(p_pred + r)
        xf[k] = x_pred + gain @ (z[k] - x_pred)
        pf[k] = (eye - gain) @ p_pred
        pp[k] = p_pred
    xs = xf.copy()
    for k in range(n - 2, -1, -1):
        g = pf[k] @ f.T @ np.linalg.pinv(pp[k + 1])
        xs[k] = xf[k] + g @ (xs[k + 1] - f @ xf[k])
    return xs


def lowess(x: np.ndarray, y: np.ndarray, frac: float, iterations: int = 3) -> np.ndarray:
    """Brute-force robust LOWESS: r = max(2, floor(frac·n)) nearest points, tricube weights,
    bisquare robustness weights from 6 × the median absolute residual. Weights under 1e-12 and
    residuals under 1e-9 count as 0."""
    n = len(x)
    x = x - x.min()  # centred, so squared distances keep their precision
    r = min(n, max(2, int(np.floor(frac * n))))
    w_rob = np.ones(n)
    fit = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[r - 1]
            if h > 0:
                u = d / h
                w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
            else:
                w = (d == 0).astype(float)
            w = w * w_rob
            w[w < 1e-12] = 0
            if np.count_nonzero(w) < 2:
                fit[i] = y[np.argmax(w)] if w.any() else y[i]
                continue
            wn = w / w.sum()
            xm, ym = wn @ x, wn @ y
            sxx = wn @ (x - xm) ** 2
            if sxx > 0:
                fit[i] = ym + (wn @ ((x - xm) * (y - ym))) / sxx * (x[i] - xm)
            else:
                fit[i] = ym
        if it < iterations:
            res = np.abs(y - fit)
            res[res < 1e-9] = 0
            med = np.median(res)
            if med > 0:
                u = np.minimum(1.0, res / (6 * med))
            else:
                u = np.where(res == 0, 0.0, 1.0)
            w_rob = (1 - u ** 2) ** 2
    return fit
