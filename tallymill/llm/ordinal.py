"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

Each example's score is the weighted sum of its features, and the probability that its grade
exceeds ``k`` is ``sigmoid(score - thresholds[k])``. Weights are shared across grades, and the
thresholds are parameterised by their log gaps to keep them ordered.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

_INITIAL_ACTIVE_FEATURES = 64
_STEPS_PER_PASS = 100
_LBFGS_HISTORY_SIZE = 30
_TOLERANCE = 1e-5
_EPSILON = 1e-12


class Examples(NamedTuple):
    """A sparse feature matrix in COO format, with the grade of each example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def loss_and_gradient(
    examples: Examples, n_features: int, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the log gaps, in that order.
    """
    rows, columns, values, grades = examples
    weights, threshold_params = np.split(params, [n_features])
    scores = np.bincount(rows, values * weights[columns], len(grades))
    edges = np.concatenate([[-np.inf], _decode_thresholds(threshold_params), [np.inf]])
    # For numerical stability: sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a))
    upper_loss = np.logaddexp(0, scores - edges[grades + 1])
    lower_loss = np.logaddexp(0, edges[grades] - scores)
    gaps = np.exp(threshold_params[1:])
    inner_counts = np.bincount(grades)[1:-1]
    loss = upper_loss.sum() + lower_loss.sum() - inner_counts @ np.log(-np.expm1(-gaps))

    upper_grad = -np.expm1(-upper_loss)
    lower_grad = -np.expm1(-lower_loss)
    weight_grad = np.bincount(
        columns, values * (upper_grad - lower_grad)[rows], n_features
    )
    threshold_grad = (
        np.bincount(grades, lower_grad)[1:] - np.bincount(grades, upper_grad)[:-1]
    )
    reparam_grad = np.cumsum(threshold_grad[::-1])[::-1]
    reparam_grad[1:] = gaps * (
        reparam_grad[1:] + inner_counts * np.exp(-gaps) / np.expm1(-gaps)
    )
    return loss, np.concatenate([weight_grad, reparam_grad])


def _lbfgs_direction(
    gradient: np.ndarray, scaling: np.ndarray, history: list[tuple]
) -> np.ndarray:
    """Compute the L-BFGS direction from recent parameter (``s``) and gradient (``y``) deltas."""
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    for s, y in history[-1:]:
        scaling = scaling * (s @ y) / (y @ (scaling * y))
    direction = scaling * direction
    for s, y in history:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def _run_owlqn_steps(
    examples: Examples, n_features: int, penalty: float, params: np.ndarray
) -> np.ndarray:
    """Run one pass of OWL-QN steps, zeroing weights that change sign (Andrew and Gao, 2007)."""
    grade_counts = np.bincount(examples.grades)[1:]
    penalties = np.concatenate(
        [np.full(n_features, penalty), np.zeros(len(grade_counts))]
    )
    squared_norms = np.bincount(examples.columns, examples.values**2, n_features)
    scaling = 1 / (1 + np.concatenate([squared_norms, grade_counts]))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(examples, n_features, params)
    for _ in range(_STEPS_PER_PASS):
        signs = np.sign(np.where(params == 0, -gradient, params))
        is_active = (params != 0) | (np.abs(gradient) > penalties)
        pseudo_grad = (gradient + penalties * signs) * is_active
        pairs = [(s * is_active, y * is_active) for s, y in history]
        direction = _lbfgs_direction(
            pseudo_grad, scaling, [pair for pair in pairs if np.dot(*pair) > _EPSILON]
        )
        while True:
            new_params = params + direction
            new_params[new_params * signs * penalties < 0] = 0
            new_loss, new_gradient = loss_and_gradient(examples, n_features, new_params)
            if new_loss + penalties @ np.abs(new_params) < loss + penalties @ np.abs(
                params
            ):
                break
            direction /= 2
            if not -pseudo_grad @ direction > _EPSILON:
                return params
        history.append((new_params - params, new_gradient - gradient))
        params = new_params
        loss = new_loss
        gradient = new_gradient
    return params


def fit_ordinal(
    examples: Examples, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with L1 regularisation of strength ``penalty`` on the weights.

    Grades must range from 0 to at least 1, and every grade must occur. Most weights end up at 0,
    so each pass optimises only an active set: the features with nonzero weights and the most
    promising candidates. The candidate limit grows with each pass, and fitting stops only when a
    pass that included every candidate fails to improve the objective.
    """
    grade_cdf = np.cumsum(np.bincount(examples.grades))[:-1] / len(examples.grades)
    logits = np.log(grade_cdf / (1 - grade_cdf))
    params = np.concatenate([np.zeros(n_features), logits[:1], np.log(np.diff(logits))])
    weights, threshold_params = np.split(params, [n_features])
    feature_scales = np.sqrt(
        1 + np.bincount(examples.columns, examples.values**2, n_features)
    )
    prev_objective = np.inf
    max_candidates = _INITIAL_ACTIVE_FEATURES
    all_included = False
    while True:
        loss, gradient = loss_and_gradient(examples, n_features, params)
        objective = loss + penalty * np.abs(weights).sum()
        improved = prev_objective - objective > _TOLERANCE * max(objective, 1)
        if all_included and not improved:
            break
        gains, is_active = (
            np.abs(gradient[:n_features]) - penalty
        ) / feature_scales, weights != 0
        candidates = np.flatnonzero(~is_active & (gains > 0))
        is_active[
            candidates[np.argsort(-gains[candidates], kind="stable")[:max_candidates]]
        ] = True
        all_included = len(candidates) <= max_candidates
        prev_objective = objective
        max_candidates = min(2 * max_candidates, n_features)
        rows, columns, values = (
            array[is_active[examples.columns]] for array in examples[:3]
        )
        active_examples = Examples(
            rows, np.cumsum(is_active)[columns] - 1, values, examples.grades
        )
        mask = np.append(is_active, np.ones(len(threshold_params), np.bool_))
        params[mask] = _run_owlqn_steps(
            active_examples, is_active.sum(), penalty, params[mask]
        )
    return weights, _decode_thresholds(threshold_params)
