"""Document toxicity scoring and toxic span detection.

A conditional random field estimates the probability that each word is in a toxic span. Logistic
regression converts these marginals into a document score. Both models are fitted on a bounded
sample in a single task, which returns only their weights to the driver. Scoring takes one pass over
the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, collect_set, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.llm.arrays import (
    range_coverage_mask,
    first_occurrences_mask,
    reduce_by_group,
    find_runs,
    to_struct_array,
)
from tablewarden.llm.crf import PREFIXES, WHOLE_WORD, SpanTagger, slice_words
from tablewarden.llm.frames import with_batch_columns
from tablewarden.llm.training import (
    fit_logistic,
    count_labels,
    sample_labelled_documents,
    sample_weights,
    sigmoid,
)
from tablewarden.llm.words import ALPHANUMERIC, SPANS_TYPE, Words

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean documents.
_CUE_RATIO = 10
_MODEL_SCHEMA = (
    "features array<array<string>>, weights array<double>, intercept double, "
    "coefficients array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic span tagger and a logistic regression over features derived from its marginals."""

    tagger: SpanTagger
    intercept: float
    coefficients: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Predict the `score` and `toxic_spans` of each text."""
        words = Words.of(texts, ALPHANUMERIC)
        marginals = self.tagger.marginals(words)
        return to_struct_array(
            score=sigmoid(
                self.intercept
                + _compute_document_features(words, marginals) @ self.coefficients
            ),
            toxic_spans=words.spans(*find_runs(marginals >= 0.5, words.offsets)),
        )

    def as_row(self) -> dict:
        """Serialise the model to plain values that can be stored in a table or as JSON."""
        return {
            "features": [values.to_pylist() for values in self.tagger.features],
            "weights": self.tagger.weights.tolist(),
            "intercept": self.intercept,
            "coefficients": self.coefficients.tolist(),
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "ToxicityModel":
        """Deserialise a model from the output of `as_row`."""
        features = tuple(pa.array(values, pa.string()) for values in row["features"])
        tagger = SpanTagger(features, np.array(row["weights"]))
        return cls(tagger, row["intercept"], np.array(row["coefficients"]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_documents: int = 4000,
    max_bytes: int = 10 * 2**20,
) -> ToxicityModel:
    """Fit a toxicity model on up to `max_documents` texts totalling at most `max_bytes`.

    `labels` (`doc_id`, `toxic`) provides document labels, and `spans` (`doc_id`, `start`, `end`)
    annotates the toxic words. Without `spans`, word labels are inferred from cues: words and
    prefixes that are significantly more frequent in toxic documents than in clean ones.

    Null labels are dropped and texts are deduplicated before training. With no labels, every score
    is 0.5. Other columns are ignored.
    """
    sample = sample_labelled_documents(
        documents, labels, "toxic", max_documents, max_bytes
    )
    if spans is not None:
        spans_by_doc = spans.select("doc_id", "start", "end").dropna().groupBy("doc_id")
        sample = sample.join(
            spans_by_doc.agg(collect_set(array("start", "end")).alias("spans")),
            "doc_id",
            "left",
        )
    label_counts = count_labels(labels, "toxic")
    model_schema = StructType.fromDDL(_MODEL_SCHEMA)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            model = _fit(pa.Table.from_batches(input_batches), label_counts)
            # Release memory because the worker is reused for tasks that need far less of it.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            yield pa.RecordBatch.from_pylist(
                [model.as_row()], to_arrow_schema(model_schema)
            )

    if (
        model_rows := sample.repartition(1)
        .mapInArrow(fit_partition, model_schema)
        .collect()
    ):
        return ToxicityModel.from_row(*model_rows)
    return _fit(to_arrow_schema(sample.schema).empty_table(), label_counts)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` between 0 and 1 and the `toxic_spans` found in `text`.

    A span is a run of words that each have a toxicity probability of at least 0.5. Null or empty
    text has no spans and gets the baseline score of a text with no evidence of toxicity. Rows are
    scored independently. Existing columns are preserved unless an output column has the same name.
    """
    return with_batch_columns(
        documents, model.assess, f"score double, toxic_spans {SPANS_TYPE}"
    )


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows of `documents` with a toxicity score below `threshold`, unchanged."""
    rows = documents.select("text", struct("*").alias("row"))
    return score_toxicity(rows, model).where(col("score") < threshold).select("row.*")


def _fit(sample: pa.Table, label_counts: np.ndarray) -> ToxicityModel:
    sample = _deduplicate_sample(sample.sort_by("doc_id"))
    words = _tokenize(sample)
    labels = sample["label"].to_numpy()
    has_spans = "spans" in sample.column_names
    word_labels = (
        _span_overlap_mask(words, sample["spans"])
        if has_spans
        else _find_cue_words(words, labels == 1)
    )

    tagger = SpanTagger.fit(words, word_labels)
    features = _compute_document_features(words, tagger.marginals(words))
    weights = sample_weights(labels, label_counts)
    return ToxicityModel(tagger, *fit_logistic(features, labels, weights, ridge=1e-4))


def _tokenize(sample: pa.Table) -> Words:
    return Words.of(sample["text"].combine_chunks(), ALPHANUMERIC)


def _compute_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return each text's expected toxic word count and density (both log1p), and max marginal."""
    expected_counts = reduce_by_group(np.add, marginals, words.offsets)
    per_hundred_words = 100 * expected_counts / np.maximum(words.counts, 100)
    max_marginals = reduce_by_group(np.maximum, marginals, words.offsets)
    return np.column_stack(
        [np.log1p(expected_counts), np.log1p(per_hundred_words), max_marginals]
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop texts whose min or max shingle hash matches an earlier text with the same label.

    Otherwise, every rare word in a heavily duplicated toxic text would be selected as a cue.
    """
    words, shingle_size = _tokenize(sample), 5
    hashes = words.window_hashes(shingle_size)
    is_valid = words.starts_window(shingle_size)
    is_first = np.ones(len(sample), bool)
    for hash_variant in (hashes, ~hashes):
        signatures = reduce_by_group(
            np.maximum, hash_variant * is_valid, words.offsets
        ).view(np.int64)
        _, first_indices = np.unique(
            signatures ^ sample["label"].to_numpy(), return_index=True
        )
        is_first &= np.isin(np.arange(len(sample)), first_indices)
    return sample.filter(is_first | (words.counts < shingle_size))


def _span_overlap_mask(words: Words, spans: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the words that overlap a span in their text."""
    _, starts, ends = words.locate(np.arange(len(words)), np.arange(len(words)) + 1)
    word_ranges = [
        (
            first_word
            + np.searchsorted(ends[first_word:end_word], start, side="right"),
            first_word + np.searchsorted(starts[first_word:end_word], end),
        )
        for first_word, end_word, text_spans in zip(
            words.offsets, words.offsets[1:], spans.to_pylist()
        )
        for start, end in text_spans or ()
        if start < end
    ]
    return range_coverage_mask(
        *np.array(word_ranges, np.int64).reshape(-1, 2).T, len(words)
    )


def _find_cue_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words in toxic texts that match a cue exactly or by prefix.

    The search repeats on toxic texts that have no cue yet. This finds cues from rarer languages or
    topics, whose signal is diluted in the full sample.
    """
    text_ids = words.text_numbers()
    pair_word_ids, pair_text_ids = _distinct_pairs(words.ids, text_ids)
    word_slices = slice_words(words, (WHOLE_WORD, *PREFIXES)).values()
    candidate_lookups = [
        word_slice.dictionary_encode().indices.to_numpy() for word_slice in word_slices
    ]
    is_cue = np.zeros(len(words.vocabulary), bool)
    uncovered = is_toxic
    while True:
        for lookup in candidate_lookups:
            is_cue |= _select_discriminative_cues(
                lookup[pair_word_ids], pair_text_ids, uncovered, ~is_toxic
            )[lookup]
        newly_covered = uncovered & (
            reduce_by_group(np.add, is_cue[words.ids], words.offsets) > 0
        )
        if not newly_covered.any():
            return is_cue[words.ids] & is_toxic[text_ids]
        uncovered = uncovered & ~newly_covered


def _distinct_pairs(
    values: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(values.astype(np.int64) << 32 | text_ids)
    pairs = pairs[first_occurrences_mask(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _select_discriminative_cues(
    candidate_ids: np.ndarray,
    text_ids: np.ndarray,
    is_target: np.ndarray,
    is_clean: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the candidates that distinguish target texts from clean texts.

    `candidate_ids` has one entry per distinct word of each text. A cue must be far more frequent
    among target words than clean words. Its document frequency must also pass a likelihood ratio
    test calibrated to allow about one false positive across all candidates.
    """
    class_masks = (is_target, is_clean)
    target_counts, clean_counts = (
        np.bincount(candidate_ids, mask[text_ids]) for mask in class_masks
    )
    exceeds_ratio = (
        target_counts * clean_counts.sum()
        > _CUE_RATIO * clean_counts * target_counts.sum()
    )

    pair_candidate_ids, pair_text_ids = _distinct_pairs(candidate_ids, text_ids)
    target_doc_freq, clean_doc_freq = (
        np.bincount(pair_candidate_ids, mask[pair_text_ids]) for mask in class_masks
    )
    target_share = (target_doc_freq.sum() + 1) / (
        target_doc_freq.sum() + clean_doc_freq.sum() + 2
    )
    log_likelihood_ratio = sum(
        count
        * np.log(
            np.maximum(count, 1)
            / (np.maximum(target_doc_freq + clean_doc_freq, 1) * expected_share)
        )
        for count, expected_share in (
            (target_doc_freq, target_share),
            (clean_doc_freq, 1 - target_share),
        )
    )
    return exceeds_ratio & (
        log_likelihood_ratio
        > np.log(np.count_nonzero(target_doc_freq + clean_doc_freq >= 3) + 20)
    )
