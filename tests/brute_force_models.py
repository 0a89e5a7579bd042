"""Brute-force NumPy versions of the trainers and of ROC AUC, used to check
the Spark jobs on small inputs."""

from __future__ import annotations

import numpy as np


def design(rows: list[dict], numeric: list[str], categorical: list[str], train: list[dict] | None = None):
    """Standardised numerics (NULL as 0) and full indicator sets, learned from
    ``train`` (default: ``rows``)."""
    train = rows if train is None else train
    cols = []
    for name in numeric:
        t = np.array([np.nan if r[name] is None else float(r[name]) for r in train])
        mean, dev = np.nanmean(t), np.nanstd(t)
        x = np.array([np.nan if r[name] is None else float(r[name]) for r in rows])
        z = (x - mean) / dev if dev > 0 else np.zeros_like(x)
        cols.append(np.where(np.isnan(x), 0.0, z))
    for name in categorical:
        def text(v):
            return None if v is None else (str(v).lower() if isinstance(v, bool) else v)
        values = sorted({text(r[name]) for r in train}, key=lambda v: (v is not None, v or ""))
        for v in values:
            cols.append(np.array([1.0 if text(r[name]) == v else 0.0 for r in rows]))
    return np.column_stack(cols) if cols else np.zeros((len(rows), 0))


def newton_fit(X: np.ndarray, y: np.ndarray, iterations: int = 100, l2: float = 0.0) -> np.ndarray:
    """The optimum of the log loss plus ``l2 / 2`` times the squared weights, with
    an unpenalised intercept in column 0; least squares steps cope with the
    collinear indicator sets."""
    Xb = np.column_stack([np.ones(len(y)), X])
    beta, penalty = np.zeros(Xb.shape[1]), np.full(Xb.shape[1], l2)
    penalty[0] = 0
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-(Xb @ beta)))
        H = Xb.T @ (Xb * (p * (1 - p))[:, None]) + np.diag(penalty)
        step = np.linalg.lstsq(H, Xb.T @ (y - p) - penalty * beta, rcond=None)[0]
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def fixed_steps(X, y, steps, rate, l1=0.0, l2=0.0):
    n = len(y)
    w, b = np.zeros(X.shape[1]), 0.0
    for _ in range(steps):
        r = 1 / (1 + np.exp(-(X @ w + b))) - y
        u = w - rate * (X.T @ r + l2 * w) / n
        w = np.sign(u) * np.maximum(np.abs(u) - rate * l1 / n, 0)
        b -= rate * r.mean()
    return np.concatenate([[b], w])


def probabilities(X, beta):
    return 1 / (1 + np.exp(-(np.column_stack([np.ones(len(X)), X]) @ beta)))


def auc(y, p):
    """Pairs of a positive and a negative, ties counting half."""
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    order = np.sort(neg)
    below = np.searchsorted(order, pos, side="left")
    equal = np.searchsorted(order, pos, side="right") - below
    return float((below + 0.5 * equal).sum() / (len(pos) * len(neg)))
