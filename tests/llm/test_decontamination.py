"""Tests for benchmark contamination detection, verified against a brute-force search."""

import random
import re

import pytest

from tablewarden.llm.decontamination import (
    find_benchmark_matches,
    longest_item_matches,
    remove_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    collect_sorted,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_maximal_matches(doc_words, item_words, window_size):
    for doc_start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            pairs = zip([*doc_words[doc_start:], 0], [*item_words[item_start:], 1])
            length = next(
                n
                for n, (doc_word, item_word) in enumerate(pairs)
                if doc_word != item_word
            )
            extends_left = (
                doc_start
                and item_start
                and doc_words[doc_start - 1] == item_words[item_start - 1]
            )
            if length >= min(window_size, len(item_words)) and not extends_left:
                yield doc_start, length, item_start


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(3)

    def generate_text(max_words):
        return "".join(
            rng.choices(["a ", "A, ", "b-", "é\n", "É "], k=rng.randint(2, max_words))
        )

    texts = [*EDGE_CASE_TEXTS, "a " * 30, *(generate_text(60) for _ in range(60))]
    items = [*EDGE_CASE_TEXTS[:-1], "a " * 9, *(generate_text(14) for _ in range(25))]
    benchmark_df = spark.createDataFrame(2 * list(enumerate(items)), BENCHMARK_SCHEMA)
    rows = collect_sorted(
        find_benchmark_matches(
            create_documents_df(spark, texts), benchmark_df, 5, block_bytes
        )
    )
    assert len(rows) == len(texts)
    for row, words in zip(rows, map(reference_tokenize, texts)):
        expected = [
            (*match, str(item_id))
            for item_id, item in enumerate(items)
            for match in find_maximal_matches(words, reference_tokenize(item), 5)
        ]
        matches = [
            (m.first_word, m.n_words, m.item_word, m.item_id) for m in row.matches
        ]
        assert sorted(matches) == sorted(expected)
        matched_positions = {
            start + n for start, length, *_ in expected for n in range(length)
        }
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(matched_positions),
            bool(matched_positions),
        )
        for m in row.matches:
            assert (
                reference_tokenize(row.text[m.start : m.end])
                == words[m.first_word :][: m.n_words]
            )


def test_locates_match_at_end_of_long_document(spark):
    rng = random.Random(4)
    item_words = generate_words(rng, 40)
    texts = [
        " ".join(item_words[:12]),
        " ".join(generate_words(rng, 700_000) + ["then", *item_words[5:]]),
        "clean",
    ]
    benchmark_df = spark.createDataFrame([(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    matches_df = find_benchmark_matches(create_documents_df(spark, texts), benchmark_df)
    (longest,) = longest_item_matches(matches_df).collect()
    assert (longest.item_id, longest.n_matches, longest.doc_id, longest.n_words) == (
        "7",
        2,
        1,
        35,
    )
    assert texts[1][longest.start : longest.end] == " ".join(item_words[5:])


def test_clean_rows_are_returned_unchanged(spark):
    rows = [
        (1, "What is: THIS?", "x"),
        (None, "this is what", "y"),
        (2, None, "z"),
        (2, None, "z"),
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id long, text string, contaminated string"
    )
    benchmark_df = spark.createDataFrame([(None, "what is this")], BENCHMARK_SCHEMA)
    assert list(
        map(tuple, collect_sorted(remove_contaminated(input_df, benchmark_df)))
    ) == [*rows[2:], rows[1]]
    assert remove_contaminated(input_df, benchmark_df.limit(0)).count() == 4
