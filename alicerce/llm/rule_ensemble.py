"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression selects a subset, which is compiled into one Spark expression.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_LEARNING_RATE = 0.3
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.5
_MIN_LEAF_ROWS = 3
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are an intercept plus the weights of all matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]]

    def formula(self, struct_col: str) -> str:
        """Return a SQL expression for the log-odds over the fields of ``struct_col``."""

        def rule_to_sql(rule: Rule) -> str:
            return " AND ".join(
                f"{struct_col}.{feature} {'>' if above else '<='} {threshold!r}D"
                for feature, above, threshold in rule
            )

        terms = [
            f"if({rule_to_sql(rule)}, {weight!r}D, 0D)" for rule, weight in self.rules
        ]
        return _balanced_sum([f"{self.intercept!r}D", *terms])

    def probability(self, struct_col: str) -> Column:
        return expr(f"1 / (1 + exp(-({self.formula(struct_col)})))")

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        rules = [
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        ]
        return cls(payload["intercept"], rules)


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. If a class is missing, use only the smoothed base rate."""
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, [])
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, prior, trees, depth, seed), key=len
    ):
        coverage = _evaluate_rule(rule, features)
        rules_by_coverage.setdefault(
            np.packbits(coverage ^ coverage[0]).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, prior, penalty).tolist()
    return RuleEnsemble(intercept, [pair for pair in zip(rules, weights) if pair[1]])


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, since Spark's analyser recurses once per level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.all(
        [(features[name] > threshold) == above for name, above, threshold in rule], 0
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_candidate_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on sampled rows and features, yielding the path to each node."""
    rng = np.random.default_rng(seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residual = labels - probs
        hessian = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        sampled_features = rng.permutation(list(features))[
            : 1 + int(len(features) * _FEATURE_SAMPLE_FRACTION)
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask = node_mask & sample_mask
            splits = [(0.0, 0.0, "")]
            for name in sampled_features.tolist() if len(path) < depth else []:
                order = sort_indices[name][train_mask[sort_indices[name]]]
                split = _find_best_split(
                    features[name][order], residual[order], hessian[order]
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits)
            if gain <= 0:
                leaf_value = residual[train_mask].sum() / (
                    hessian[train_mask].sum() + 1
                )
                log_odds[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for above in (False, True):
                child_path = (*path, Condition(name, above, threshold))
                nodes.append(
                    (child_path, node_mask & _evaluate_rule(child_path[-1:], features))
                )
                yield child_path


def _find_best_split(
    values: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, float]:
    """Return the second-order gain and midpoint threshold of the best split of sorted values."""
    splits = np.flatnonzero(values[1:] > values[:-1])
    splits = splits[
        (splits >= _MIN_LEAF_ROWS - 1) & (splits < len(values) - _MIN_LEAF_ROWS)
    ]
    if not len(splits):
        return 0.0, 0.0
    cum_residual = np.cumsum(residual)
    cum_hessian = np.cumsum(hessian)
    left = cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
    right = (cum_residual[-1] - cum_residual[splits]) ** 2 / (
        cum_hessian[-1] - cum_hessian[splits] + 1
    )
    gains = left + right - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
    best = splits[gains.argmax()]
    return float(gains.max()), float(values[best : best + 2].mean())


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus an L1 penalty by proximal Newton steps until convergence.

    The ``design`` matrix has one row per term. The first is the intercept, which is not penalised.
    """
    design = design.astype(np.float32)
    penalties = np.r_[0, np.full(len(design) - 1, penalty)]
    weights = np.r_[prior, np.zeros(len(design) - 1)]

    def log_odds(candidate: np.ndarray) -> np.ndarray:
        return (candidate.astype(np.float32) @ design).astype(float)

    def objective(candidate: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * log_odds(candidate)
        ).mean() + penalties @ abs(candidate)

    while True:
        prev_loss = objective(weights)
        probs = _sigmoid(log_odds(weights))
        gradient = design @ (probs - labels).astype(np.float32) / len(labels)
        active = np.flatnonzero((weights != 0) | (abs(gradient) >= penalties))
        scaled = design[active]
        scaled *= np.sqrt(np.maximum(probs * (1 - probs), 1e-4) / len(labels)).astype(
            np.float32
        )
        candidate = weights.copy()
        candidate[active] = _coordinate_descent(
            (scaled @ scaled.T).astype(float),
            gradient[active],
            weights[active],
            penalties[active],
        )
        while (
            objective(candidate) > prev_loss
            and abs(candidate - weights).max() > _TOLERANCE
        ):
            candidate = (candidate + weights) / 2
        if prev_loss - objective(candidate) < _TOLERANCE:
            return candidate
        weights = candidate


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic around ``weights`` by cyclic soft-thresholding."""
    weights = weights.copy()
    gradient = gradient.astype(float)
    max_improvement = np.inf
    while max_improvement > _TOLERANCE / 1000:
        max_improvement = 0.0
        for term, curvature in enumerate(hessian.diagonal()):
            unpenalised = weights[term] - gradient[term] / curvature
            new_weight = np.copysign(
                max(abs(unpenalised) - penalties[term] / curvature, 0), unpenalised
            )
            if delta := new_weight - weights[term]:
                weights[term] = new_weight
                gradient += delta * hessian[term]
                max_improvement = max(max_improvement, curvature * delta**2)
    return weights
