"""Tests for batched word tokenization and suffix array construction."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm.arrays import iter_batch_slices
from tablewarden.llm.suffix_array import SuffixArray
from tablewarden.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab é🧿\n\x0b\x00", max_size=20), max_size=6)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS)
def test_word_spans_use_code_point_offsets(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    spans = words.spans(np.arange(len(words)), np.arange(len(words)) + 1).to_pylist()
    actual = [
        [text[span["start"] : span["end"]] for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert actual == [split_words(text) for text in texts]


@deterministic_settings
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    hashes = words.window_hashes(width)[words.starts_window(width)].tolist()
    tokenized = map(split_words, texts)
    windows = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2**20]), max_size=200))
def test_suffix_array_is_fully_sorted(tokens):
    tokens = [*tokens, 0]
    order = SuffixArray(np.array(tokens, np.int32)).order.tolist()
    assert order == sorted(range(len(tokens)), key=lambda i: tokens[i:])


def test_oversized_value_gets_separate_batch():
    sizes = np.array([2, 3, 9, 0, 4, 2])
    assert [
        sizes[batch_slice].tolist() for batch_slice in iter_batch_slices(sizes, 5)
    ] == [[2, 3], [9], [0, 4], [2]]
