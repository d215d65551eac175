"""Conjunctive threshold rules over text statistics, and the labelled sample used to train them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewarden.llm.text_statistics import STATISTICS, statistic, with_text_counts
from tablewarden.llm.training import (
    count_labels,
    sample_labelled_documents,
    sample_weights,
)

MAX_DOCUMENTS = 10_000


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate on statistic `name`: `> threshold` if `above`, otherwise `<= threshold`."""

    name: str
    above: bool
    threshold: float

    def test(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on an array or Spark column of statistic values."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction (AND) of threshold conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a new rule with `condition` appended."""
        return Rule((*self.conditions, condition))

    def simplified(self) -> "Rule":
        """Return an equivalent rule with each statistic's tightest lower and upper bounds, sorted."""
        loosest_first = sorted(
            self.conditions, key=lambda c: c.threshold * (1 if c.above else -1)
        )
        tightest_bounds = {(c.name, c.above): c for c in loosest_first}
        return Rule(tuple(sorted(tightest_bounds.values())))

    def column(self) -> Column:
        """Convert the rule to a Spark predicate over the text count columns."""
        return reduce(
            and_, (c.test(statistic(c.name)) for c in self.conditions), lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class QualitySample:
    """Text statistics for a sample of up to `max_documents` documents with a `quality` label."""

    def __init__(
        self, documents: DataFrame, labels: DataFrame, max_documents: int
    ) -> None:
        text_counts = with_text_counts(
            sample_labelled_documents(documents, labels, "quality", max_documents)
        )
        statistic_cols = (statistic(name).alias(name) for name in STATISTICS)
        sample = (
            text_counts.select("doc_id", "label", *statistic_cols)
            .toArrow()
            .sort_by("doc_id")
        )
        self.is_good = sample["label"].to_numpy() == 1
        self.weights = sample_weights(
            sample["label"].to_numpy(), count_labels(labels, "quality")
        )
        self._values = {name: sample[name].to_numpy() for name in STATISTICS}
        self._orders = {
            name: np.argsort(values, kind="stable")
            for name, values in self._values.items()
        }

    def __len__(self) -> int:
        return len(self.is_good)

    def covered_by(self, rule: Rule) -> np.ndarray:
        """Return a boolean mask of the documents that match `rule`."""
        masks = (c.test(self._values[c.name]) for c in rule.conditions)
        return reduce(and_, masks, np.ones(len(self), bool))

    def best_condition(
        self,
        row_mask: np.ndarray,
        row_metrics: np.ndarray,
        gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        min_rows: int,
        statistic_names: Iterable[str] = tuple(STATISTICS),
    ) -> Condition | None:
        """Find the split of the rows in `row_mask` with the highest positive gain, if any.

        Each side must have at least `min_rows` rows. `row_metrics` has one column per document.
        `gain_fn` receives its sums over the matching and non-matching rows of each candidate.
        Thresholds are midpoints between adjacent values, and ties are broken by the widest gap.
        """
        best_split, best_score = None, (0.0, np.inf)
        for name in statistic_names:
            sorted_indices = self._orders[name][row_mask[self._orders[name]]]
            values = self._values[name][sorted_indices]
            splits = np.flatnonzero(values[:-1] < values[1:])
            splits = splits[
                (splits + 1 >= min_rows) & (splits + min_rows < len(sorted_indices))
            ]
            if not len(splits):
                continue
            prefix_sums = np.cumsum(row_metrics[:, sorted_indices], axis=1)
            left = prefix_sums[:, splits]
            right = prefix_sums[:, -1:] - prefix_sums[:, splits]
            for above, gains in (
                (False, gain_fn(left, right)),
                (True, gain_fn(right, left)),
            ):
                low, high = values[splits[gains.argmax()] :][:2]
                score = (round(gains.max(), 9), (high - low) / (values[-1] - values[0]))
                if score > best_score:
                    best_split = Condition(name, above, float(low + high) / 2)
                    best_score = score
        return best_split
