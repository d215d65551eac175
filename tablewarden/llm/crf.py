"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, a tag sequence's score is the sum of the emission scores of its inside words, plus
one transition weight for each inside-to-inside transition. Other transitions fold into the bias.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewarden.llm.words import Words

# Slices of a lower-cased word used as features: the whole word, prefixes and suffixes.
WHOLE_WORD = (0, None)
PREFIXES = tuple((0, length) for length in range(3, 8))
_SUFFIXES = ((-3, None),)
# Each feature template pairs a slice with the relative offset of the word it applies to.
_TEMPLATES = (
    *((bounds, 0) for bounds in (WHOLE_WORD, *PREFIXES, *_SUFFIXES)),
    (WHOLE_WORD, -1),
    (WHOLE_WORD, 1),
)
_CONTEXT_OFFSETS = (-1, 0, 1)

# Non-ASCII punctuation that tokenisation leaves at either end of a word.
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·。、！？"
_MAX_SCORE = 30


def slice_words(words: Words, slices: tuple[tuple, ...]) -> dict[tuple, pa.Array]:
    """Apply each of `slices` to every vocabulary word, lower-cased and trimmed of punctuation."""
    decoded = [word.decode(errors="replace") for word in words.vocabulary.to_pylist()]
    normalized = pc.utf8_lower(
        pc.utf8_trim(pa.array(decoded, pa.string()), _UNICODE_PUNCTUATION)
    )
    return {
        bounds: pc.utf8_slice_codeunits(normalized, *bounds) for bounds in set(slices)
    }


def forward_backward(
    emissions: np.ndarray, transition: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginals: P(word is inside) and P(word and previous word are inside).

    Multiple texts are concatenated into one sequence, where `is_first` marks the start of each.
    """
    unary = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.where(
        is_first, 1.0, np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE))
    )
    forward = _compute_forward_odds(unary, pairwise)
    backward = _compute_forward_odds(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
    odds = forward * backward / unary
    prev_forward = np.where(is_first, 0.0, np.roll(forward, 1))
    both_inside = prev_forward * pairwise * backward
    return odds / (1 + odds), both_inside / (1 + prev_forward + backward + both_inside)


def _compute_forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the forward odds: r[t] = unary[t] * (1 + pairwise[t] * r[t-1]) / (1 + r[t-1]).

    The sequence is split into blocks, and the recursion is vectorised across them. The first pass
    multiplies each block's transfer matrices to get the exact initial odds of every block; the
    second computes the odds within the blocks.
    """
    size = len(unary)
    block_size = isqrt(len(unary)) // 2 + 1
    unary, pairwise = (
        np.pad(potentials, (0, -size % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for potentials in (unary, pairwise)
    )
    # Outside and inside weights, given a block's initial state: outside (row 0) or inside (row 1).
    outside, inside = np.eye(2)[:, :, None] * np.ones(unary.shape[1])
    for step in range(block_size):
        outside, inside = outside + inside, unary[step] * (
            outside + pairwise[step] * inside
        )
        outside, inside = outside / outside[0], inside / outside[0]
    initial_odds = [0.0]
    for out_out, in_out, out_in, in_in in zip(*outside.tolist(), *inside.tolist()):
        initial_odds.append(
            (out_in + initial_odds[-1] * in_in) / (out_out + initial_odds[-1] * in_out)
        )
    odds = np.array(initial_odds[:-1])
    forward_odds = np.empty_like(unary)
    for step in range(block_size):
        forward_odds[step] = odds = (
            unary[step] * (1 + pairwise[step] * odds) / (1 + odds)
        )
    return forward_odds.T.ravel()[:size]


@dataclass(frozen=True)
class SpanTagger:
    """A CRF span tagger.

    `features` holds each template's features. `weights` holds the feature weights, followed by the
    bias and the transition weight. Only features seen inside a span are kept, to limit model size.
    """

    features: tuple[pa.Array, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        words: Words,
        inside: np.ndarray,
        l2_penalty: float = 0.1,
        num_iterations: int = 40,
    ) -> "SpanTagger":
        """Maximise the L2-regularised likelihood of the tags with resilient propagation (Rprop)."""
        substrings = slice_words(words, tuple(bounds for bounds, _ in _TEMPLATES))
        features = []
        for bounds, offset in _TEMPLATES:
            seen_ids = _neighbour_ids(words, offset)[inside]
            features.append(
                substrings[bounds]
                .take(seen_ids[seen_ids < len(words.vocabulary)])
                .unique()
            )
        sequence = _FeatureSequence(words, features)
        observed = sequence.feature_counts(
            inside, inside & np.roll(inside, 1) & ~sequence.is_first
        )

        weights = np.zeros(len(observed))
        weights[-2] = np.log((inside.sum() + 0.01) / (len(inside) + 1))
        step_sizes = np.full(len(weights), 0.3)
        direction = np.zeros(len(weights))
        for _ in range(num_iterations):
            gradient = (
                observed
                - sequence.feature_counts(*sequence.marginals(weights))
                - l2_penalty * weights
            )
            sign_agreement = np.sign(gradient) * direction
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1
            )
            direction = np.where(sign_agreement < 0, 0, np.sign(gradient))
            weights += step_sizes * direction
        return cls(tuple(features), weights)

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span."""
        return _FeatureSequence(words, self.features).marginals(self.weights)[0]


class _FeatureSequence:
    """A word sequence and its features, which are looked up once per distinct word."""

    def __init__(
        self, words: Words, features: list[pa.Array] | tuple[pa.Array, ...]
    ) -> None:
        self.is_first = words.positions() == 0
        self._ids = {
            offset: _neighbour_ids(words, offset) for offset in _CONTEXT_OFFSETS
        }
        self._id_count = len(words.vocabulary) + 1
        substrings = slice_words(words, tuple(bounds for bounds, _ in _TEMPLATES))
        # The (word id, feature index) pairs for each context offset.
        pairs = {offset: [] for offset in _CONTEXT_OFFSETS}
        self._feature_count = 0
        for (bounds, offset), template_features in zip(_TEMPLATES, features):
            feature_indices = (
                pc.index_in(substrings[bounds], template_features)
                .fill_null(-1)
                .to_numpy()
            )
            word_ids = np.flatnonzero(feature_indices >= 0)
            pairs[offset].append(
                np.stack([word_ids, feature_indices[word_ids] + self._feature_count])
            )
            self._feature_count += len(template_features)
        self._pairs = {offset: np.hstack(arrays) for offset, arrays in pairs.items()}

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bias, transition = weights[-2:]
        emissions = bias + sum(
            np.bincount(word_ids, weights[feature_indices], self._id_count)[
                self._ids[offset]
            ]
            for offset, (word_ids, feature_indices) in self._pairs.items()
        )
        return forward_backward(emissions, transition, self.is_first)

    def feature_counts(self, inside: np.ndarray, both_inside: np.ndarray) -> np.ndarray:
        """Return each weight's feature count: observed given tags, or expected given marginals."""
        counts = np.zeros(self._feature_count)
        for offset, (word_ids, feature_indices) in self._pairs.items():
            word_counts = np.bincount(self._ids[offset], inside, self._id_count)
            counts += np.bincount(
                feature_indices, word_counts[word_ids], self._feature_count
            )
        return np.append(counts, [inside.sum(), both_inside.sum()])


def _neighbour_ids(words: Words, offset: int) -> np.ndarray:
    """Return the id of the word at `offset` from each word.

    Positions outside the word's text get a padding id equal to the vocabulary size.
    """
    in_bounds = words.starts_window(offset + 1) & (words.positions() + offset >= 0)
    return np.where(
        in_bounds, np.roll(words.ids, -offset), len(words.vocabulary)
    ).astype(np.intp)
