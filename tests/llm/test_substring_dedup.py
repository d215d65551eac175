"""Tests for substring deduplication against a brute-force count of all word windows."""

import random
from collections import Counter

import pytest

from tablewarden.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_words,
    split_words,
)


def reference_dedup_words(texts, window):
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams):
        duplicate_indices = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_indices]


@pytest.mark.parametrize("window", [1, 6, 35])
def test_matches_brute_force_across_lengths_and_alignments(spark, window):
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, "la " * (window + 1), "lu " * window]
    for offset in range(window + 1):
        for length in (window - 1, window, window + 1, 3 * window):
            passage = generate_words(rng, length)
            for prefix_length in (offset, rng.randrange(window)):
                texts.append(
                    " ".join(
                        generate_words(rng, prefix_length)
                        + passage
                        + generate_words(rng, offset % 3)
                    )
                )
    texts.append("\n".join(generate_words(rng, 60_000) + passage))
    rows = collect_sorted(
        remove_repeated_passages(
            create_documents_df(spark, texts), window, shard_bytes=20_000
        )
    )
    assert [split_words(row.text) for row in rows] == list(
        reference_dedup_words(texts, window)
    )
    for row, text in zip(rows, texts):
        removed_words = [
            word
            for span in row.repeats
            for word in split_words(text[span.start : span.end])
        ]
        assert (row.n_words, row.n_removed) == (
            len(split_words(text)),
            len(removed_words),
        )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, " é  a b\tc\n\nend ", 7),
        (None, "start a b c ", 7),
        (2, "x y z", 7),
        (2, "x y z", 7),
        (3, None, None),
        (4, "A B C", 7),
    ]
    input_df = spark.createDataFrame(rows, "doc_id int, text string, shard long")
    result = collect_sorted(remove_repeated_passages(input_df, window=3))
    assert [row.text for row in result] == [" é  end ", "", "", None, "A B C", "start "]
    assert [tuple(span) for span in result[0].repeats] == [(4, 9)]


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, ["a b c", "a b c d"]), window=3
    )
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("== Initial Plan ==")[0].count("ReusedExchange") == 2
