"""Logistic regression by Newton's method, with one Spark aggregation per iteration.

MLlib's solvers return coefficients even for collinear features or perfectly separated classes,
which would be reported as meaningless odds ratios, and they take dozens of passes per model.
Newton's method makes both cases easy to detect and needs about five passes, which any number of
models can share.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.functions.columns import ColumnOrName
from holdfast.operators.matrices import ConvergenceError, sum_over_batches

_MAX_ITERATIONS = 60
_MAX_CONDITION_NUMBER = 1e12
# A small penalty that keeps the shared intercept finite when all labels are identical.
_INTERCEPT_PENALTY = 1e-3

FeatureExpansion = Callable[[np.ndarray], np.ndarray]
"""Maps an input matrix to a model's design matrix, row by row."""


def fit_logistic(
    rows: DataFrame, label: str, features: Sequence[ColumnOrName]
) -> np.ndarray | None:
    """Return the maximum-likelihood slopes, then the intercept, or None if no unique fit exists.

    ``rows`` should be materialized, with 0/1 labels and non-null features of moderate magnitude.
    Like every fit in this module, raises ``ConvergenceError`` at the iteration limit.
    """
    no_fold, single_group = lit(-1), lit(0)
    zero_penalties = np.zeros(len(features) + 1)
    solver = _SolverState(zero_penalties, final_step=1e-5)
    (coefficients,) = _fit_models(
        rows, [label, no_fold, single_group, *features], np.asarray, [solver]
    )
    return coefficients


def fit_cross_validated(
    rows: DataFrame,
    label: str,
    inputs: Sequence[ColumnOrName],
    expand: FeatureExpansion,
    *,
    fold: ColumnOrName,
    folds: int,
    group: ColumnOrName,
    groups: int,
    penalty: float,
) -> list[np.ndarray | None]:
    """Fit one model per fold on all other folds; a model is None if it has no training rows.

    Folds and groups are zero-based. The first expanded feature is the constant 1. Each model holds
    one coefficient per feature followed by one offset per group. The ridge ``penalty`` shrinks all
    but the first coefficient towards zero, so a group with no rows has an offset of zero.
    """
    _, num_features = expand(np.zeros((1, len(inputs)))).shape
    penalties = np.array([_INTERCEPT_PENALTY] + [penalty] * (num_features + groups - 1))
    solvers = [_SolverState(penalties, final_step=1e-2) for _ in range(folds)]
    return _fit_models(rows, [label, fold, group, *inputs], expand, solvers)


class _InformationMatrix(NamedTuple):
    """A block Fisher information matrix. The group block is diagonal, so groups scale cheaply."""

    terms: np.ndarray
    mixed: np.ndarray
    groups: np.ndarray

    def solve(self, penalties: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Return the Newton step with ``penalties`` added to the diagonal, via Schur complement."""
        num_features = len(self.terms)
        diagonal = self.groups + penalties[num_features:]
        group_gradient = gradient[num_features:]
        scaled = self.mixed / diagonal
        schur_complement = (
            self.terms + np.diag(penalties[:num_features]) - scaled @ self.mixed.T
        )
        slope_step = np.linalg.solve(
            schur_complement, gradient[:num_features] - scaled @ group_gradient
        )
        return np.concatenate(
            [slope_step, (group_gradient - slope_step @ self.mixed) / diagonal]
        )

    def condition(self) -> float:
        """Return the condition number of the full matrix."""
        blocks = [[self.terms, self.mixed], [self.mixed.T, np.diag(self.groups)]]
        return np.linalg.cond(np.block(blocks))


class _SolverState:
    """Newton solver state for one model.

    Converges on a step below ``final_step``, leaving an error of about the square of that step.
    """

    def __init__(self, penalties: np.ndarray, final_step: float):
        self._prior = penalties
        self._final_step = final_step
        self._best = np.zeros(len(penalties))
        self._best_loss = math.inf
        self.trial: np.ndarray | None = self._best
        self.fitted: np.ndarray | None = None

    def advance(
        self, loss: float, gradient: np.ndarray, information: _InformationMatrix
    ) -> None:
        """Given the statistics at ``trial``, set it to the next iterate, or to None when done."""
        penalty_gradient = self._prior * self.trial
        penalized_loss = loss + penalty_gradient @ self.trial / 2
        if penalized_loss > self._best_loss * (1 + 1e-9):
            self.trial = (self.trial + self._best) / 2
            return
        self._best, self._best_loss, self.trial = self.trial, penalized_loss, None
        if self._is_hopeless(loss, information):
            return
        step = information.solve(self._prior, gradient - penalty_gradient)
        if np.abs(step).max() < self._final_step:
            self.fitted = self._best + step
        else:
            self.trial = self._best + step

    def _is_hopeless(self, loss: float, information: _InformationMatrix) -> bool:
        if self._prior.any():
            # A penalized fit always exists unless there are no training rows, i.e. zero loss.
            return loss == 0
        # One misclassified row costs at least log 2, so a smaller loss proves perfect separation.
        return loss < math.log(2) or information.condition() > _MAX_CONDITION_NUMBER


def _fit_models(
    rows: DataFrame,
    columns: Sequence[ColumnOrName],
    expand: FeatureExpansion,
    solvers: list[_SolverState],
) -> list[np.ndarray | None]:
    """Run each solver with its own fold held out. ``columns`` are label, fold, group and inputs."""
    num_params = len(solvers[0].trial)
    num_features = expand(np.zeros((1, len(columns) - 3))).shape[1]
    end_offsets = np.cumsum(
        [
            1,
            num_params,
            num_features**2,
            num_features * (num_params - num_features),
            num_params - num_features,
        ]
    )
    for _ in range(_MAX_ITERATIONS):
        trials = {
            fold: solver.trial
            for fold, solver in enumerate(solvers)
            if solver.trial is not None
        }
        shape = (len(trials), end_offsets[-1])
        totals = sum_over_batches(
            rows, columns, partial(_compute_batch_stats, expand, trials), shape
        )
        for fold, stats in zip(trials, totals):
            loss, gradient, feature_block, cross_block, group_block = np.split(
                stats, end_offsets[:-1]
            )
            blocks = (
                feature_block.reshape(num_features, num_features),
                cross_block.reshape(num_features, len(group_block)),
                group_block,
            )
            solvers[fold].advance(loss.item(), gradient, _InformationMatrix(*blocks))
        if all(solver.trial is None for solver in solvers):
            return [solver.fitted for solver in solvers]
    raise ConvergenceError(
        f"The logistic regression did not settle in {_MAX_ITERATIONS} passes."
    )


def _compute_batch_stats(
    expand: FeatureExpansion, trials: Mapping[int, np.ndarray], batch: np.ndarray
) -> np.ndarray:
    label, fold, group = batch[:, :3].T.astype(int)
    features = expand(batch[:, 3:])
    return np.array(
        [
            _compute_loss_and_derivatives(
                trials[held_out], label, features, group, fold != held_out
            )
            for held_out in trials
        ]
    )


def _compute_loss_and_derivatives(
    coefficients: np.ndarray,
    label: np.ndarray,
    features: np.ndarray,
    group: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Return the training rows' loss, gradient and information blocks as one flat array."""
    sign = 2 * label - 1
    slopes, intercepts = np.split(coefficients, [features.shape[1]])

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group, values, len(intercepts))

    losses = train_mask * np.logaddexp(
        0, -sign * (features @ slopes + intercepts[group])
    )
    error_prob = -np.expm1(-losses)
    residual = sign * error_prob
    weight = error_prob * (1 - error_prob)
    weighted = features.T * weight
    information = [
        (weighted @ features).ravel(),
        *map(sum_by_group, weighted),
        sum_by_group(weight),
    ]
    return np.hstack(
        [losses.sum(), residual @ features, sum_by_group(residual), *information]
    )
