"""Tests for toxic span tagging and the resulting toxicity scores. All insults are synthetic."""

import json
import random
from itertools import product

import numpy as np
import pytest

from tablewarden.llm.crf import forward_backward
from tablewarden.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    remove_toxic,
    score_toxicity,
)
from tablewarden.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_words,
)

INSULTS = ["zorkface", "zorkbrain", "zorkish", "gnarfwit"]
LABELS = "doc_id long, toxic int"


def test_marginals_match_brute_force_enumeration():
    lengths, transition = [1, 9, 2, 1, 7, 10] * 3, 1.7
    emissions = np.random.default_rng(0).normal(0, 3, sum(lengths))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    unary_marginals, pairwise_marginals = [], []
    for doc_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product([0, 1], repeat=len(doc_emissions))))
        pairs = np.pad(tags[:, :-1] * tags[:, 1:], ((0, 0), (1, 0)))
        weights = np.exp(tags @ doc_emissions + transition * pairs.sum(axis=1))
        unary_marginals.extend(weights @ tags / weights.sum())
        pairwise_marginals.extend(weights @ pairs / weights.sum())
    assert np.allclose(
        forward_backward(emissions, transition, is_first),
        [unary_marginals, pairwise_marginals],
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        words = generate_words(rng, rng.randint(30, 150))
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (300, 0),
        (None, 1),
    ]
    return create_documents_df(spark, [*texts, None]), spark.createDataFrame(
        [*labels, (1, None)], LABELS
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(*labelled)


def test_learns_toxic_spans_from_document_labels_alone(spark, model):
    rng = random.Random(2)
    toxic_text = f"{' '.join(generate_words(rng, 60))} Zorkface, gnarfwit! é zorkbrain"
    long_text = f"{' '.join(generate_words(rng, 700_000))} zorkish"
    texts = [
        toxic_text,
        long_text,
        " ".join(generate_words(rng, 20_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(score_toxicity(create_documents_df(spark, texts), model))
    spans = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in rows
    ]
    assert spans == [
        ["Zorkface, gnarfwit", "zorkbrain"],
        ["zorkish"],
        *[[]] * (len(texts) - 2),
    ]
    assert rows[0].score > 0.9 and all(0 < row.score < 0.1 for row in rows[2:])


def test_clean_rows_are_returned_unchanged(spark, model):
    rows = [(1, "ba ne", "x"), (1, "ba ne", "x"), (None, None, None)]
    input_df = spark.createDataFrame(
        [*rows, (2, " ".join(INSULTS), "x")], ["doc_id", "text", "score"]
    )
    assert list(map(tuple, collect_sorted(remove_toxic(input_df, model, 0.7)))) == rows


def test_model_json_round_trip_preserves_scores(labelled, model):
    restored_model = ToxicityModel.from_row(json.loads(json.dumps(model.as_row())))
    texts = labelled[0].toArrow()["text"].combine_chunks()
    assert restored_model.assess(texts).equals(model.assess(texts))


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, texts, spans = random.Random(3), [], []
    for doc_id in range(200):
        prefix = " ".join(generate_words(rng, 20))
        phrase = ["utter turnip", "boiled turnip", "utter silence"][doc_id % 3]
        texts.append(f"{prefix} {phrase} {' '.join(generate_words(rng, 20))}")
        spans += [(doc_id, len(prefix) + 1, len(prefix) + 13)] * (doc_id % 3 == 0)
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(200)], LABELS
    )
    spans_df = spark.createDataFrame(spans, "doc_id long, start long, end long")
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, texts), labels_df, spans_df
    )
    rows = collect_sorted(
        score_toxicity(
            create_documents_df(spark, ["ba utter turnip", "boiled turnip"]),
            fitted_model,
        )
    )
    assert [list(map(tuple, row.toxic_spans)) for row in rows] == [[(3, 15)], []]


@pytest.mark.parametrize(
    ("kept", "low", "high"), [("false", 0.5, 0.5), ("toxic = 0", 0, 0.01)]
)
def test_flags_nothing_when_trained_without_toxic_examples(
    spark, labelled, kept, low, high
):
    fitted_model = fit_toxicity_model(labelled[0], labelled[1].where(kept))
    for row in score_toxicity(
        create_documents_df(spark, [None, "zorkface"]), fitted_model
    ).collect():
        assert low <= row.score <= high and row.toxic_spans == []


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(labelled):
    docs_df, labels_df = labelled
    row_limited = sample_labelled_documents(
        docs_df.union(docs_df), labels_df, "toxic", 40
    ).collect()
    assert sorted(row.label for row in row_limited) == [0] * 20 + [1] * 20
    byte_limited = sample_labelled_documents(
        docs_df.repartition(5), labels_df, "toxic", 40, max_bytes=8000
    ).collect()
    assert 4000 < sum(len(row.text.encode()) for row in byte_limited) <= 8000
    assert set(byte_limited) < set(row_limited)
