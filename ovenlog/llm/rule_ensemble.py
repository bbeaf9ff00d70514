"""Sparse rule ensembles (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
A lasso logistic regression selects a small subset, which is compiled into one Spark column expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from ovenlog.llm.logistic import fit_logistic, predict_probability, sigmoid

Table = Mapping[str, np.ndarray]

LEARNING_RATE = 0.2


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, statistics: Table | Mapping[str, Column]
) -> np.ndarray | Column:
    """Return a boolean array or Spark column that is true where all of the rule's conditions hold."""
    masks = (
        statistics[name] > threshold if is_above else statistics[name] <= threshold
        for name, is_above, threshold in rule
    )
    return reduce(operator.and_, masks)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, statistics: Mapping[str, Column]) -> Column:
        """Return the probability of label 1 as an expression over the statistic columns."""
        return predict_probability(
            self.intercept,
            (
                (evaluate_rule(rule, statistics), weight)
                for rule, weight in self.weights.items()
            ),
        )

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for rule generation and selection. The lasso penalty is relative to the summed log loss."""

    n_trees: int = 30
    max_depth: int = 3
    min_leaf_rows: int = 3
    lasso_penalty: float = 0.5
    seed: int = 0


def fit_rule_ensemble(
    features: Table, labels: np.ndarray, settings: EnsembleSettings
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. A single class yields no rules, and with no rows every score is 0.5."""
    if not len(labels):
        return RuleEnsemble(0.0, {})
    # Deduplicate rules that match the same rows. The one with the largest margin sorts last and is kept.
    candidates = sorted(
        _generate_boosted_rules(features, labels, settings),
        key=lambda rule: (_margin(rule, features), -len(rule)),
    )
    rules = list(
        {evaluate_rule(rule, features).tobytes(): rule for rule in candidates}.values()
    )
    activations = (
        np.array([evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    _, first_indices, group_ids, counts = np.unique(
        np.packbits(activations, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    positive_rates = np.bincount(group_ids.ravel(), labels) / counts
    intercept, weights = fit_logistic(
        activations[first_indices], positive_rates, counts, l1=settings.lasso_penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _margin(rule: Rule, features: Table) -> float:
    """Return the distance, in standard deviations, from the rule's decision boundary to the nearest row."""
    distances = [
        (features[name] - threshold) / features[name].std() * (1 if is_above else -1)
        for name, is_above, threshold in rule
    ]
    return float(np.abs(np.min(distances, axis=0)).min())


def _generate_boosted_rules(
    features: Table, labels: np.ndarray, settings: EnsembleSettings
) -> Iterator[Rule]:
    """Yield the node paths of gradient-boosted trees. Each tree samples half of the features for diversity."""
    rng = np.random.default_rng(settings.seed)
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    for _ in range(settings.n_trees):
        feature_subset = {
            str(name): features[name]
            for name in rng.choice(
                list(features), (len(features) + 1) // 2, replace=False
            )
        }
        probabilities = sigmoid(log_odds)
        residuals = labels - probabilities
        variances = probabilities * (1 - probabilities)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            if path:
                yield path
            split = len(path) < settings.max_depth and _find_best_split(
                feature_subset, residuals, rows, settings.min_leaf_rows
            )
            if split:
                above = feature_subset[split.statistic][rows] > split.threshold
                nodes += [
                    ((*path, split), rows[above]),
                    ((*path, split._replace(is_above=False)), rows[~above]),
                ]
            else:
                log_odds[rows] += (
                    LEARNING_RATE * residuals[rows].sum() / (variances[rows].sum() + 1)
                )


def _find_best_split(
    features: Table, residuals: np.ndarray, rows: np.ndarray, min_leaf_rows: int
) -> Condition | None:
    """Return the split, midway between adjacent values, that most reduces these rows' residual variance, or None."""
    centred = residuals[rows] - residuals[rows].mean()
    n_below = np.arange(1, len(rows))
    n_above = len(rows) - n_below
    best_split, best_gain = None, 1e-9
    for statistic, column in features.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_below, n_above) >= min_leaf_rows
        )
        gains = (
            is_valid
            * np.cumsum(centred[order])[:-1] ** 2
            * len(rows)
            / (n_below * n_above)
        )
        if gains.max(initial=0) > best_gain:
            index = gains.argmax()
            best_split = Condition(
                statistic, True, float(values[index : index + 2].mean())
            )
            best_gain = gains[index]
    return best_split
