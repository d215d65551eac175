"""Segment words into vocabulary pieces using Viterbi search over an Aho-Corasick automaton.

The search is vectorized across all words in a batch and advances one byte at a time.
"""

from collections.abc import Callable, Mapping

import numpy as np

from tablewarden.llm.arrays import sizes_to_offsets

NO_PIECE = -1

# Vectorized predicate on pairs of pieces: whether the second may follow the first.
Compatibility = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Automaton:
    """A byte-level Aho-Corasick automaton built from `pieces`, a mapping of piece to ID.

    Each state is a prefix of a piece; state 0 is the empty prefix. `moves[state, byte]` is the
    transition table, with failure links already resolved. `piece[state]` is the ID of the piece
    equal to the prefix, if any. `output_link[state]` is the state of the prefix's longest proper
    suffix that is a piece.
    """

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        prefix_set = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        prefixes = [b"", *sorted(prefix_set, key=lambda prefix: (len(prefix), prefix))]
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        self.depth = np.array([len(prefix) for prefix in prefixes])
        self.piece = np.array([pieces.get(prefix, NO_PIECE) for prefix in prefixes])
        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.output_link = np.zeros(len(prefixes), np.int64)

        for depth in range(1, self.depth[-1] + 1):
            level = np.flatnonzero(self.depth == depth)
            # Parents still hold their failure state's transitions, giving each child's failure link.
            failure = self.moves[parents[level], last_bytes[level]]
            self.moves[parents[level], last_bytes[level]] = level
            self.moves[level] = self.moves[failure]
            is_piece = self.piece[failure] != NO_PIECE
            self.output_link[level] = np.where(
                is_piece, failure, self.output_link[failure]
            )


def viterbi(
    automaton: Automaton,
    scores: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    may_follow: Compatibility | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece IDs and end offsets of each word's highest-scoring segmentation.

    Word i is `data[offsets[i]:offsets[i + 1]]`. Bytes are scanned in a single pass. At each byte,
    the output links enumerate the pieces ending there, and each piece relaxes the best score for
    that position. A byte at which no piece ends is emitted as `NO_PIECE`.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    word_starts = offsets[:-1][longest_first]
    active_counts = len(lengths) - sizes_to_offsets(np.bincount(lengths))[1:-1]

    # Position p is the boundary after byte p - 1. Position 0 represents the start of every word.
    best_scores = np.append(0.0, np.full(len(data), -np.inf))
    last_piece = np.full(len(data) + 1, NO_PIECE)
    backpointers = np.zeros(len(data) + 1, np.int64)
    fallback_score = scores.min(initial=0) - 10
    states = np.zeros(len(lengths), np.int64)
    for bytes_read, n_active in enumerate(active_counts.tolist(), 1):
        positions = word_starts[:n_active] + bytes_read
        states = automaton.moves[states[:n_active], data[positions - 1]]
        match_states = np.where(
            automaton.piece[states] != NO_PIECE, states, automaton.output_link[states]
        )
        ends = positions
        while len(matched := np.flatnonzero(match_states)):
            match_states = match_states[matched]
            ends = ends[matched]
            piece = automaton.piece[match_states]
            length = automaton.depth[match_states]
            piece_starts = np.where(length < bytes_read, ends - length, 0)
            score = best_scores[piece_starts] + scores[piece]
            improved = np.flatnonzero(score > best_scores[ends])
            if may_follow:
                improved = improved[
                    may_follow(last_piece[piece_starts[improved]], piece[improved])
                ]
            relaxed = ends[improved]
            best_scores[relaxed], last_piece[relaxed] = score[improved], piece[improved]
            backpointers[relaxed] = piece_starts[improved]
            match_states = automaton.output_link[match_states]
        unreached = positions[last_piece[positions] == NO_PIECE]
        backpointers[unreached] = unreached - 1 if bytes_read > 1 else 0
        best_scores[unreached] = best_scores[backpointers[unreached]] + fallback_score

    on_path = np.zeros(len(data) + 1, bool)
    ends = offsets[1:]
    while len(ends := ends[ends > 0]):
        on_path[ends] = True
        ends = backpointers[ends]
    return last_piece[on_path], np.flatnonzero(on_path)


class MergeOrder:
    """Determines which pieces can be adjacent in a byte-pair encoding (BPE).

    A segmentation equals the BPE output if and only if re-encoding each adjacent pair on its own
    yields the same pair (Berglund and van der Merwe, 2023). This holds unless a merge across their
    boundary precedes the last merge within them. To check this, each piece's merge history is
    recorded: the score of each merge and the leftmost and rightmost symbols before it.
    """

    def __init__(self, pieces: Mapping[bytes, int], scores: np.ndarray) -> None:
        ids = {piece.decode(): piece_id for piece, piece_id in pieces.items()}
        piece_scores = scores.tolist()
        self._width = len(scores) + 1
        # Step 0 is reserved for `NO_PIECE`, which never merges.
        steps = [(-np.inf, NO_PIECE, NO_PIECE)]
        self._first_step = np.zeros(self._width, np.int64)
        self._is_reachable = np.zeros(self._width, bool)
        merges = {self._width**2: -np.inf}
        for text, piece in ids.items():
            self._first_step[piece], symbols = len(steps), list(text)
            while True:
                pairs = [
                    ids.get(left + right) for left, right in zip(symbols, symbols[1:])
                ]
                pair_scores = [
                    -np.inf if pair is None else piece_scores[pair] for pair in pairs
                ]
                score = max(pair_scores, default=-np.inf)
                steps.append(
                    (
                        score,
                        ids.get(symbols[0], NO_PIECE),
                        ids.get(symbols[-1], NO_PIECE),
                    )
                )
                if score == -np.inf:
                    break
                idx = pair_scores.index(score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._is_reachable[piece] = len(symbols) == 1
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merges[self.key(ids[text[:split]], ids[text[split:]])] = (
                        piece_scores[piece]
                    )
        self._next_score, self._leftmost, self._rightmost = map(np.array, zip(*steps))
        self._merge_keys, self._merge_scores = map(
            np.array, zip(*sorted(merges.items()))
        )

    def key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Encode each pair of piece IDs as a unique non-negative integer."""
        return (left + 1) * self._width + right + 1

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check each pair by replaying its merges, highest score first and leftmost on ties."""
        allowed = self._is_reachable[right]
        pairs = np.arange(len(left))
        left_step = self._first_step[left]
        right_step = self._first_step[right]
        while len(pairs):
            keys = self.key(self._rightmost[left_step], self._leftmost[right_step])
            idx = np.searchsorted(self._merge_keys, keys)
            boundary_score = np.where(
                self._merge_keys[idx] == keys, self._merge_scores[idx], -np.inf
            )
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pairs = pairs[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return allowed

    def remembering(self, cache_size: int = 1_048_573) -> Compatibility:
        """Wrap `may_follow` in a direct-mapped cache, since a few pairs recur often in text."""
        cache = np.full(cache_size, -1)

        def cached_may_follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            keys = self.key(left, right)
            entries = cache[keys % cache_size]
            if len(misses := np.flatnonzero(entries >> 1 != keys)):
                entries[misses] = keys[misses] << 1 | self.may_follow(
                    left[misses], right[misses]
                )
                cache[keys[misses] % cache_size] = entries[misses]
            return entries & 1 == 1

        return cached_may_follow
