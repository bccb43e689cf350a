"""Logistic regression by Newton steps, each from one sum over the rows."""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.batches import in_blocks, stacked, sum_over

MAX_STEPS = 40


@dataclass(frozen=True)
class LogitFit:
    """Coefficients of the chosen features and, last, of the constant, with the inverse information matrix."""

    columns: tuple[int, ...]
    coef: np.ndarray
    inverse: np.ndarray

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.inverse), 0))

    def probability(self, features: str) -> Column:
        """The fitted probability of class 1 for an array column."""
        terms = [F.element_at(features, i + 1) * float(c) for i, c in zip(self.columns, self.coef)]
        return 1 / (1 + F.exp(-sum(terms, F.lit(float(self.coef[-1])))))

    def unscaled(self, low: np.ndarray, span: np.ndarray) -> "LogitFit":
        """The same probabilities from features as they were before ``(x - low) / span``; those without a span, which were 0, are left out."""
        varies = np.flatnonzero(span[list(self.columns)])
        columns = [self.columns[i] for i in varies]
        coef = self.coef[varies] / span[columns]
        keep = [*varies, -1]
        return LogitFit(tuple(columns), np.r_[coef, self.coef[-1] - coef @ low[columns]], self.inverse[np.ix_(keep, keep)])

    def without(self, column: int) -> "LogitFit":
        """About the fit that leaves ``column`` out, to start from."""
        j = self.columns.index(column)
        coef = self.coef - self.inverse[:, j] * (self.coef[j] / self.inverse[j, j])
        rest = [i for i in range(len(coef)) if i != j]
        return LogitFit(tuple(c for c in self.columns if c != column), coef[rest], self.inverse[np.ix_(rest, rest)])


def _newton(columns: Sequence[int], penalty: float, start: LogitFit | None, tolerance: float) -> Generator[np.ndarray, np.ndarray | None, LogitFit | None]:
    """Yields coefficients, takes the sums over the rows at these, and returns the fit."""
    p = len(columns)
    at, step, last = (start.coef if start else np.zeros(p + 1)), None, np.inf
    ridge = np.r_[np.full(p, penalty), 0.0]
    for _ in range(MAX_STEPS):
        found = yield at
        if found is None:
            return None
        loss = found[0, -1] + (ridge * at * at).sum() / 2
        if step is not None and loss > last * (1 + 1e-12) + 1e-9:
            step = step / 2  # the last step went too far
            at = at + step
            continue
        last = loss
        inverse = np.linalg.pinv(found[:, :-2] + np.diag(ridge), hermitian=True)
        step = inverse @ (found[:, -2] + ridge * at)
        at = at - step
        if not np.isfinite(at).all() or np.abs(at).max() > 1e6:
            return None
        if np.abs(step).max() <= tolerance * (1 + np.abs(at).max()):
            return LogitFit(tuple(columns), at, inverse)
    return None


def fit_logits(blocks: DataFrame, wanted: Sequence[tuple[Sequence[int], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | float]], LogitFit | None]],
               penalty: float = 0.0, tolerance: float = 1e-8) -> list[LogitFit | None]:
    """Several fits on the same rows; each pass over the rows serves all fits that still need steps.

    ``blocks`` comes from ``in_blocks``. Each fit has its columns, a view and a
    fit to start from, if there is one. A view turns a matrix of rows into these
    columns of the rows it fits, their labels and their weights.
    """
    views = [view for _, view, _ in wanted]
    steps, fits = [_newton(list(columns), penalty, start, tolerance) for columns, _, start in wanted], [None] * len(wanted)
    asked = {i: next(step) for i, step in enumerate(steps)}
    while asked:
        def sums(batch, asked=dict(asked)):
            rows, out = stacked(batch), []
            for i, at in asked.items():
                x, y, weight = views[i](rows)
                x = np.c_[x, np.ones(len(x))]
                score = x @ at
                fitted = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
                loss = (weight * (np.logaddexp(0, score) - y * score)).sum()
                out.append(np.c_[(x * (weight * fitted * (1 - fitted))[:, None]).T @ x, x.T @ (weight * (fitted - y)), np.full(len(at), loss)].ravel())
            return np.concatenate(out)

        found, place = sum_over(blocks, sums), 0
        for i, at in list(asked.items()):
            size = len(at) * (len(at) + 2)
            own, place = None if found is None else found[place:place + size].reshape(len(at), -1), place + size
            try:
                asked[i] = steps[i].send(own)
            except StopIteration as end:
                fits[i] = end.value
                del asked[i]
    return fits


def plain_view(columns: Sequence[int]) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]]:
    """Some columns of all rows, with the label that stands last."""
    columns = list(columns)
    return lambda block: (block[:, columns], block[:, -1], 1.0)


def fit_logit(rows: DataFrame, columns: Sequence[int], penalty: float = 0.0, start: LogitFit | None = None,
              tolerance: float = 1e-8, features: str = "features", label: str = "churn") -> LogitFit | None:
    """The fit of ``label`` (0 or 1) on some positions of the array column ``features``.

    ``rows`` may also be blocks of both columns, as ``in_blocks`` makes them.
    ``penalty`` times half the squared coefficients is added to the summed loss;
    the constant is free. None if no finite fit exists, as without a penalty for
    classes that a plane separates, for a single class and for no rows.
    """
    columns = list(columns)
    if "block" in rows.columns:
        return fit_logits(rows, [(columns, plain_view(columns), start)], penalty, tolerance)[0]
    blocks = in_blocks(rows, [features, label]).persist()
    try:
        return fit_logit(blocks, columns, penalty, start, tolerance)
    finally:
        blocks.unpersist()
