"""Least squares from one distributed Gram-matrix aggregate.

``gram`` sums the cross products of the design columns in a single pass
(partial sums per task, merged map-side), so its cost grows with the rows
but its result is a (k + 2)-square matrix. Fits, variance inflation factors
and recursive elimination are then solved on that small matrix; only
residual sums need another pass over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the largest eigenvalue or sum of squares below which a value is rounding.
RANK_TOLERANCE = 1e-11
TIE = 1e-9


@dataclass
class Gram:
    """Sums over the rows of z z' with z = (1, x_1..x_k, y)."""

    names: list[str]
    matrix: np.ndarray
    n: int

    def sub(self, features: Sequence[str]) -> "Gram":
        idx = [0] + [1 + self.names.index(f) for f in features] + [len(self.names) + 1]
        return Gram(list(features), self.matrix[np.ix_(idx, idx)], self.n)


def gram(df: DataFrame, features: Sequence[str | Column], names: Sequence[str], y: str | Column) -> Gram:
    cols = [F.lit(1.0)] + [F.col(f) if isinstance(f, str) else f for f in features] + \
        [F.col(y) if isinstance(y, str) else y]
    m = len(cols)
    aggs = [F.sum(cols[i].cast("double") * cols[j].cast("double")).alias(f"g{i}_{j}")
            for i in range(m) for j in range(i, m)]
    row = df.agg(*aggs).first()
    g = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            v = row[f"g{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else v
    return Gram(list(names), g, int(round(g[0, 0])))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) >= tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        for aa in (m * (b - m) * x / ((qam + m2) * (a + m2)),
                   -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) >= tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) >= tiny else tiny
            step = d * c
            h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return _betainc(dof / 2, 0.5, dof / (dof + t * t))


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    t: np.ndarray
    p: np.ndarray
    r2: float
    adj_r2: float
    sse: float
    n: int


def least_norm_fit(g: Gram) -> tuple[np.ndarray, float, np.ndarray, int]:
    """Feature coefficients, intercept, inverse of the centred cross products, and their rank.

    Of all best fits this is the one with the smallest sum of squared feature
    coefficients, so collinear features have a defined answer too. The inverse
    is a pseudo-inverse where the rank is below the feature count.
    """
    k = len(g.names)
    mean = g.matrix[0, 1:] / g.n
    centred = g.matrix[1:, 1:] - g.n * np.outer(mean, mean)
    values, vectors = np.linalg.eigh(centred[:k, :k])
    used = values > RANK_TOLERANCE * values.max(initial=0.0)
    inverse = (vectors[:, used] / values[used]) @ vectors[:, used].T
    coef = inverse @ centred[:k, k]
    return coef, float(mean[k] - coef @ mean[:k]), inverse, int(used.sum())


def ols(g: Gram) -> OlsFit | None:
    """Least squares with intercept from a Gram matrix (see ``least_norm_fit``).

    None without a row more than the rank and the intercept need. The
    t-statistic and p-value are NaN where the standard error is 0, and both R2
    where y is constant.
    """
    if not g.n or not np.all(np.isfinite(g.matrix)):
        return None
    coef, intercept, inverse, rank = least_norm_fit(g)
    dof = g.n - rank - 1
    if dof <= 0:
        return None
    mean = g.matrix[0, 1:] / g.n
    sst = float(g.matrix[-1, -1] - g.n * mean[-1] ** 2)
    sst = sst if sst > RANK_TOLERANCE * abs(g.matrix[-1, -1]) else 0.0
    sse = sst - float(coef @ (g.matrix[1:-1, -1] - g.n * mean[:-1] * mean[-1]))
    sse = sse if sse > RANK_TOLERANCE * sst else 0.0
    variance = np.append(np.diag(inverse), 1 / g.n + mean[:-1] @ inverse @ mean[:-1]) * sse / dof
    beta, se = np.append(coef, intercept), np.sqrt(np.maximum(variance, 0.0))
    t = np.divide(beta, se, out=np.full(len(beta), np.nan), where=se > 0)
    p = np.array([t_two_sided_p(float(x), dof) for x in t])
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    return OlsFit(g.names + ["const"], beta, se, t, p, r2, 1 - (1 - r2) * (g.n - 1) / dof, sse, g.n)


def predictions(fit: OlsFit, features: Sequence[str | Column]) -> Column:
    """The fitted value of each row as a native expression."""
    expr = F.lit(float(fit.coef[-1]))
    for c, f in zip(fit.coef[:-1], features):
        col = F.col(f) if isinstance(f, str) else f
        expr = expr + F.lit(float(c)) * col
    return expr


def uncentred_vif(g: Gram) -> dict[str, float | None]:
    """1 / (1 - R2_i) of each feature on the others without intercept: G_ii (G^-1)_ii."""
    k = len(g.names)
    x = g.matrix[1: k + 1, 1: k + 1]
    size = np.sqrt(np.diag(x))
    x = x / np.where(size > 0, np.outer(size, size), 1.0)  # so that rounding does not depend on units
    out: dict[str, float | None] = {}
    for i, name in enumerate(g.names):
        others = [j for j in range(k) if j != i]
        b = x[others, i]
        # Least squares, as the other features may be collinear among themselves.
        unexplained = 1 - b @ np.linalg.pinv(x[np.ix_(others, others)], rcond=1e-10, hermitian=True) @ b
        out[name] = None if size[i] == 0 or unexplained <= 1e-9 else float(1 / min(unexplained, 1.0))
    return out


def rfe(g: Gram, keep: int) -> dict[str, int]:
    """Ranking by recursive elimination: refit and drop the smallest |coef|.

    Coefficients closer than TIE to the smallest are tied, and the latest
    feature among them goes.
    """
    current = list(g.names)
    dropped: list[str] = []
    while g.n and len(current) > keep:
        size = np.abs(least_norm_fit(g.sub(current))[0])
        dropped.append(current.pop(int(np.flatnonzero(size < size.min() + TIE)[-1])))
    return {f: 1 for f in g.names} | {f: step + 2 for step, f in enumerate(reversed(dropped))}
