"""Learn document quality filters as a decision list: an ordered list of rejection rules.

Uses sequential covering with reduced-error pruning (Cohen, 1995): grow a rule on two thirds of the
remaining documents, prune it on the other third, remove the documents it covers, and repeat.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tablewarden.llm.text_statistics import with_text_counts
from tablewarden.llm.threshold_rules import MAX_DOCUMENTS, QualitySample, Rule

# Stop training after this many consecutive random splits fail to produce an acceptable rule.
_EARLY_STOPPING_PATIENCE = 3


@dataclass(frozen=True)
class DecisionList:
    """Ordered `rules`. The first matching rule rejects a document; if none matches, it is kept."""

    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Build a CASE expression on the text counts: the first matching rule as text, or null."""
        if not self.rules:
            return lit(None).cast("string")
        reason = when(self.rules[0].column(), str(self.rules[0]))
        for rule in self.rules[1:]:
            reason = reason.when(rule.column(), str(rule))
        return reason

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {rule}" for rule in self.rules), "otherwise keep"]
        )


def learn_decision_list(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    min_precision: float = 0.7,
    min_support: int = 3,
) -> DecisionList:
    """Fit rules to `labels` (`doc_id`, `quality`) using text statistics of up to `max_documents`.

    A rule must cover at least `min_support` documents not covered by an earlier rule. Its precision
    at detecting bad documents must reach `min_precision`, both on all of those documents and on
    their holdout subset. Null labels are ignored and duplicate rows count once. The list is empty
    unless both classes are present.
    """
    sample = QualitySample(documents, labels, max_documents)
    weights_by_class = sample.weights * np.stack([~sample.is_good, sample.is_good])

    def meets_min_precision(mask: np.ndarray) -> bool:
        bad, good = weights_by_class[:, mask].sum(axis=1)
        return bad > 0 and bad >= min_precision * (bad + good)

    rng = np.random.default_rng(0)
    rules = []
    remaining = np.ones(len(sample), bool)
    failures = 0
    while failures < _EARLY_STOPPING_PATIENCE:
        holdout = remaining & (rng.random(len(sample)) < 1 / 3)
        unpruned_rule = _grow_rule(sample, remaining & ~holdout, weights_by_class)
        rule = _prune_rule(sample, unpruned_rule, holdout, weights_by_class)
        covered = remaining & sample.covered_by(rule)
        is_valid = (
            covered.sum() >= min_support
            and meets_min_precision(covered)
            and meets_min_precision(covered & holdout)
        )
        if rule.conditions and is_valid:
            rules.append(rule.simplified())
            remaining, failures = remaining & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add text counts and the `base_failed`, `rejected_by` and `kept` columns to `documents`.

    A text fails the base check if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated windows. It is kept if it passes that check
    and no learned rule rejects it.

    Null text is treated as empty, with no words. Rows are evaluated independently. Other columns
    are preserved unless an output column has the same name.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return (
        with_text_counts(documents)
        .withColumns({"base_failed": base_failed, "rejected_by": rules.rejected_by()})
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _grow_rule(
    sample: QualitySample, mask: np.ndarray, weights_by_class: np.ndarray
) -> Rule:
    """Greedily add conditions by information gain until no good document in `mask` is covered."""
    rule = Rule()
    while (mask & sample.is_good).any():
        condition = sample.best_condition(
            mask, weights_by_class, _information_gain, min_rows=1
        )
        if condition is None:
            break
        rule = rule.narrowed(condition)
        mask = mask & sample.covered_by(rule)
    return rule


def _information_gain(kept: np.ndarray, dropped: np.ndarray) -> np.ndarray:
    def log_precision(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(bad / (bad + good), 1e-12))

    return kept[0] * (log_precision(*kept) - log_precision(*(kept + dropped)))


def _prune_rule(
    sample: QualitySample, rule: Rule, mask: np.ndarray, weights_by_class: np.ndarray
) -> Rule:
    """Return the shortest prefix of `rule` with the best smoothed precision on rows in `mask`."""

    def smoothed_precision(prefix: Rule) -> float:
        bad, good = weights_by_class[:, mask & sample.covered_by(prefix)].sum(axis=1)
        return (bad + 1) / (bad + good + 2)

    prefixes = (Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions)))
    return max(prefixes, key=smoothed_precision, default=rule)
