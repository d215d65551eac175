"""Tests for text statistics and the quality models (decision list, rule ensemble) that use them."""

import random
from collections import Counter

import numpy as np
import pytest

from tablewarden.llm.decision_list import (
    DecisionList,
    apply_quality_rules,
    learn_decision_list,
)
from tablewarden.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tablewarden.llm.text_statistics import with_text_counts
from tablewarden.llm.threshold_rules import Condition, Rule
from tablewarden.llm.training import fit_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_words,
    split_words,
)

TRAINING_SIZE = 600


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_text_counts_match_reference(spark):
    rng, fragments = random.Random(5), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é#| ",
        "\n",
        " \r\n",
        "a\x0b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    texts.append(" ".join(2 * generate_words(rng, 100_000) + generate_words(rng, 50)))
    input_df = create_documents_df(spark, texts).selectExpr(
        "*", "'x' AS n_words", "'y' AS `other.name`"
    )
    for row, text in zip(
        collect_sorted(with_text_counts(input_df)), texts, strict=True
    ):
        assert (
            reference_counts(text) | {"other.name": "y"}
        ).items() <= row.asDict().items()


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, noisy training labels and ground-truth labels.

    A document is low quality if it is symbol-heavy, or both uppercase and split into short lines.
    """
    rng, texts, is_good = random.Random(6), [], []
    for _ in range(900):
        has_symbols, is_uppercase, has_short_lines = (
            rng.random() < p for p in (0.15, 0.4, 0.4)
        )
        words = [
            word + "#" * has_symbols
            for word in generate_words(rng, rng.randint(30, 200))
        ]
        text = ("\n" if has_short_lines else " ").join(words)
        texts.append(text.upper() if is_uppercase else text)
        is_good.append(not (has_symbols or is_uppercase and has_short_lines))
    noisy_labels = [
        (doc_id, int(label != (doc_id % 40 == 0)))
        for doc_id, label in enumerate(is_good[:TRAINING_SIZE])
    ]
    labels_df = spark.createDataFrame(
        [*noisy_labels, *noisy_labels[:9], (None, 0), (1, None)],
        "doc_id long, quality int",
    )
    return create_documents_df(spark, [*texts, None, ""]), labels_df, np.array(is_good)


def test_sparse_ensemble_classifies_held_out_texts(corpus):
    docs_df, labels_df, is_good = corpus
    ensemble = fit_rule_ensemble(docs_df, labels_df, lasso=0.005)
    *scores, null_score, empty_score = [
        row.score for row in collect_sorted(score_quality(docs_df, ensemble))
    ]
    assert np.mean(((np.array(scores) >= 0.5) == is_good)[TRAINING_SIZE:]) >= 0.98
    assert 0 <= null_score == empty_score <= 1
    assert len(ensemble.weights) <= 30 and " AND " in str(ensemble)


def test_short_decision_list_classifies_held_out_texts(corpus):
    docs_df, labels_df, is_good = corpus
    decision_list = learn_decision_list(docs_df, labels_df)
    *predictions, null_kept, empty_kept = [
        row.kept for row in collect_sorted(apply_quality_rules(docs_df, decision_list))
    ]
    assert np.mean((predictions == is_good)[TRAINING_SIZE:]) >= 0.98
    assert not null_kept and not empty_kept
    assert len(decision_list.rules) <= 4 and " AND " in str(decision_list)


@pytest.mark.parametrize("kept", ["false", "quality = 1", "quality = 0"])
def test_learns_no_rules_without_both_classes(corpus, kept):
    docs_df, labels_df, _ = corpus
    assert learn_decision_list(docs_df, labels_df.where(kept)).rules == ()
    assert fit_rule_ensemble(docs_df, labels_df.where(kept)).weights == {}


def test_base_thresholds_are_strict_and_first_matching_rule_is_reported(spark):
    def make_numeric_text(n_words):
        return " ".join(map(str, range(n_words)))

    decision_list = DecisionList(
        tuple(
            Rule((Condition("n_words", True, threshold),))
            for threshold in (200.0, 100.0)
        )
    )
    repeated_words = "x " * 9
    texts = [
        *map(make_numeric_text, (19, 20, 101, 201)),
        repeated_words + make_numeric_text(21),
        repeated_words + make_numeric_text(20),
    ]
    rows = collect_sorted(
        apply_quality_rules(create_documents_df(spark, texts), decision_list)
    )
    assert [(row.base_failed, row.rejected_by, row.kept) for row in rows] == [
        (True, None, False),
        (False, None, True),
        (False, "n_words > 100", False),
        (False, "n_words > 200", False),
        (False, None, True),
        (True, None, False),
    ]


def test_lasso_selects_informative_features():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 12)) < 0.5
    labels = rng.random(4000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 2] + 2 * features[:, 7])
    )
    _, lasso_weights = fit_logistic(features, labels, np.ones(4000), lasso=0.01)
    assert np.flatnonzero(lasso_weights).tolist() == [2, 7]
    intercept, unregularized_weights = fit_logistic(
        features[:, [2, 7]], labels, np.ones(4000)
    )
    assert np.allclose([intercept, *unregularized_weights], [-1, 3, -2], atol=0.25)
