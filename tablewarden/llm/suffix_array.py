"""A suffix array over a sequence of token ids, with vectorised multi-pattern search."""

import numpy as np


class SuffixArray:
    """Stores the sorted suffix offsets in `order`. Token ids are positive; 0 terminates each text."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `order` whose suffixes start with each `patterns[start:start + length]`.

        Binary search narrows all ranges one token at a time. Patterns must not contain 0.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.tokens))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            token = patterns[starts[active] + depth]
            low[active] = self._first_at_least(token, depth, low[active], high[active])
            high[active] = self._first_at_least(
                token + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, token: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < token[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass re-sorts ties using a prefix twice as long."""
    size = len(tokens)
    # Pack as many tokens as fit into the first-pass key, adding 1 to reserve 0 for end padding.
    bits_per_token = int(tokens.max(initial=0) + 1).bit_length()
    prefix_length = 63 // bits_per_token
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_length, size)):
        keys <<= bits_per_token
        keys[: size - offset] |= tokens[offset:] + 1

    order, tied = np.arange(size), np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = 1 + np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order
