"""A RuleFit quality classifier: a sparse sum of interpretable rules (Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. L1-regularised
logistic regression selects a small subset, which is compiled into a single Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from tablewarden.llm.text_statistics import STATISTICS, with_text_counts
from tablewarden.llm.threshold_rules import (
    MAX_DOCUMENTS,
    Condition,
    QualitySample,
    Rule,
)
from tablewarden.llm.training import fit_logistic, sigmoid

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the `weights` of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality as a Spark expression over the text counts."""
        terms = (
            when(rule.column(), w).otherwise(0.0) for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rule_lines = (
            f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    num_trees: int = 30,
    max_depth: int = 3,
    lasso: float = 1e-3,
) -> RuleEnsemble:
    """Fit an ensemble to `labels` (`doc_id`, `quality`) on the statistics of up to `max_documents`.

    A larger `lasso` penalty selects fewer rules. Null labels are dropped and rows are deduplicated.
    Rules are only learned if both classes are present; with no labels, every score is 0.5.
    """
    sample = QualitySample(documents, labels, max_documents)
    # Deduplicate rules that cover the same documents, keeping the shortest for the regression.
    candidate_rules = sorted(
        _iter_boosted_tree_paths(sample, num_trees, max_depth),
        key=lambda rule: -len(rule.conditions),
    )
    rules = list(
        {sample.covered_by(rule).tobytes(): rule for rule in candidate_rules}.values()
    )

    # Aggregate documents with the same label and rule matches into one weighted training row.
    rows = np.column_stack([sample.is_good, *map(sample.covered_by, rules)])
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(rows, axis=1), axis=0, return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse_idx.ravel(), sample.weights)
    intercept, coefs = fit_logistic(
        rows[unique_idx, 1:], rows[unique_idx, 0], weights, lasso=lasso
    )
    selected_idx = np.argsort(-np.abs(coefs), kind="stable")[: np.count_nonzero(coefs)]
    return RuleEnsemble(intercept, {rules[i]: float(coefs[i]) for i in selected_idx})


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add text counts and a `score` column, the probability of good quality, to `documents`.

    Null text is scored as empty text, whose statistics are all 0. Rows are scored independently.
    Existing columns are preserved unless an output column has the same name.
    """
    return with_text_counts(documents).withColumn("score", ensemble.score())


def _iter_boosted_tree_paths(
    sample: QualitySample, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Boost trees on log loss, sampling half the rows and features for each, and yield the paths."""
    rng = np.random.default_rng(0)
    positive_rate = (sample.weights @ sample.is_good + 0.5) / (len(sample) + 1)
    log_odds = np.full(len(sample), np.log(positive_rate / (1 - positive_rate)))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        grad_hess = sample.weights * np.stack(
            [sample.is_good - probs, probs * (1 - probs)]
        )
        in_bag = rng.random(len(sample)) < 0.5
        features = rng.choice(
            list(STATISTICS), len(STATISTICS) // 2, replace=False
        ).tolist()
        nodes = [Rule()]
        while nodes:
            node = nodes.pop()
            in_node, split = sample.covered_by(node), None
            if len(node.conditions) < max_depth:
                split = sample.best_condition(
                    in_node & in_bag, grad_hess, _split_gain, _MIN_LEAF_ROWS, features
                )
            if split:
                branches = (
                    Condition(split.name, above, split.threshold)
                    for above in (False, True)
                )
                nodes += map(node.narrowed, branches)
            else:
                gradient, hessian = grad_hess[:, in_node].sum(axis=1)
                log_odds[in_node] += _LEARNING_RATE * gradient / (hessian + 1)
            if node.conditions:
                yield node.simplified()


def _split_gain(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute a split's loss reduction from the gradient and Hessian sums of its two children."""
    left, right, parent = (
        sums[0] ** 2 / (sums[1] + 1) for sums in (one, other, one + other)
    )
    return left + right - parent
