"""Document-level text counts and the statistics derived from them for quality filtering."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tablewarden.llm.arrays import (
    range_coverage_mask,
    first_occurrences_mask,
    reduce_by_group,
    to_struct_array,
)
from tablewarden.llm.frames import with_batch_columns
from tablewarden.llm.words import NOT_SPACE, Words, combine_hashes, split_binary

REPEAT_WINDOW = 8

# UTF-8 byte values included in each count. Non-ASCII characters are counted by their leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if NOT_SPACE[byte] and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
    "n_sentence_marks": b".?!",
}
COUNTS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

# Maps each statistic to its (numerator, denominator) counts. The denominator is optional.
STATISTICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns computed from `text`. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace and compared exactly. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by n-grams of length `REPEAT_WINDOW` that occur more than once in the text.
    `n_top_word` counts the occurrences of the most frequent word.
    """
    return with_batch_columns(
        documents, _count, ", ".join(f"{name} long" for name in COUNTS)
    )


def statistic(name: str) -> Column:
    """Build the expression for one of the `STATISTICS` from the `COUNTS` columns."""
    numerator, denominator = STATISTICS[name]
    return (
        col(numerator) / greatest(denominator, lit(1))
        if denominator
        else col(numerator).cast("double")
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    encoded_texts = split_binary(words.data, words.text_offsets).to_pylist()
    byte_counts = {
        name: np.array(
            [
                len(text) - len(text.translate(None, byte_values))
                for text in encoded_texts
            ]
        )
        for name, byte_values in _COUNTED_BYTES.items()
    }
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in encoded_texts
    ]
    distinct_counts, top_word_counts = _word_frequencies(words)
    return to_struct_array(
        n_words=words.counts,
        **byte_counts,
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=distinct_counts,
        n_top_word=top_word_counts,
    )


def _word_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the highest word frequency for each text."""
    run_starts = np.flatnonzero(
        first_occurrences_mask(np.sort(words.text_numbers() << 32 | words.ids))
    )
    offsets = np.searchsorted(run_starts, words.offsets)
    return np.diff(offsets), reduce_by_group(
        np.maximum, np.diff(run_starts, append=len(words)), offsets
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    keys = combine_hashes(
        words.text_numbers().view(np.uint64), words.window_hashes(REPEAT_WINDOW)
    )
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    ngram_ids = pa.array(keys[starts]).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return reduce_by_group(
        np.add,
        range_coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.offsets,
    )
