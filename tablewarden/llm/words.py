"""Tokenization of text batches into integer arrays, and word n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tablewarden.llm.arrays import find_group_indices, to_list_array, to_struct_array

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Lookup tables marking the UTF-8 bytes that are part of a word. All non-ASCII bytes are included.
NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Odd multipliers with good bit mixing: 2^64 divided by the golden ratio, and a SplitMix64 constant.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPLITMIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text i contains words `offsets[i]:offsets[i + 1]`, in order.

    `ids` holds each word's index in the `vocabulary` of distinct words. `data` holds the
    concatenated bytes of all texts. `starts` and `ends` are the byte offsets of each word in
    `data`, and `text_offsets` are those of each text.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenize `texts` into maximal runs of `word_bytes`. A null text has no words."""
        data, text_offsets = text_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(in_word[boundaries[:-1]])
        encoded = split_binary(data, boundaries).take(word_segments).dictionary_encode()
        ids = encoded.indices.to_numpy()
        starts = boundaries[word_segments]
        ends = boundaries[word_segments + 1]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(encoded.dictionary, ids, offsets, starts, ends, data, text_offsets)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def starts_window(self, window_size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `window_size` within their text."""
        return np.arange(len(self)) <= np.repeat(
            self.offsets[1:] - window_size, self.counts
        )

    def window_hashes(self, window_size: int, seed: int = 0) -> np.ndarray:
        """Hash the `window_size` words starting at each word; valid where `starts_window` is true.

        Hashes are consistent across batches. Each pass doubles the number of words covered.
        """
        vocabulary_hashes = (
            xxhash.xxh3_64_intdigest(word, seed) for word in self.vocabulary.to_pylist()
        )
        hashes = np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.ids
        ]
        current_size = 1
        while current_size < window_size:
            step = min(current_size, window_size - current_size)
            hashes[:-step] = combine_hashes(hashes[:-step], hashes[step:])
            current_size += step
        return hashes

    def locate(
        self, range_starts: np.ndarray, range_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index and start/end character offsets of each half-open word range."""
        text_ids = find_group_indices(range_starts, self.offsets)
        byte_offsets = np.stack(
            [
                self.text_offsets[text_ids],
                self.starts[range_starts],
                self.ends[range_ends - 1],
            ]
        )
        continuation_bytes = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return text_ids, starts - text_starts, ends - text_starts

    def spans(self, range_starts: np.ndarray, range_ends: np.ndarray) -> pa.ListArray:
        """Convert sorted half-open word ranges to a `SPANS_TYPE` column with one list per text."""
        text_ids, starts, ends = self.locate(range_starts, range_ends)
        return to_list_array(
            text_ids, len(self.counts), to_struct_array(start=starts, end=ends)
        )
