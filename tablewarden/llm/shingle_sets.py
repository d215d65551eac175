"""Hashed word shingle sets, their bottom-k sketches, and Jaccard comparison within a tile."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewarden.llm.arrays import (
    first_occurrences_mask,
    sizes_to_offsets,
    reduce_by_group,
    concat_ranges,
    to_struct_array,
)
from tablewarden.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. A sketch holds the `sketch_size` smallest hashes of a set.
    For pairs at the threshold, each of the two sketch filters has a false negative rate of at most
    `miss_rate`, or zero if the union of the sets fits in one sketch.

    Each posting list in the inverted index is keyed by `list_values` consecutive sketch values.
    With a single value, the posting list of a common shingle would grow with the corpus.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    list_values: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and min(self.shingle_words, self.list_values) >= 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )
        if self.sure_list_share <= 0 or self.likely_runs(self.list_values) < 1:
            raise ValueError(
                "this threshold needs fewer list_values or a larger sketch_size"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so pairs on the boundary are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def sure_list_share(self) -> Fraction:
        """The minimum fraction of posting lists near duplicates share if both fit in their sketches.

        Each value present in only one of the sets affects at most `list_values` posting lists.
        """
        return 1 - self.list_values * (1 - self.exact_threshold)

    def likely_runs(self, run_length: int) -> int:
        """Return a probabilistic lower bound on the number of runs of `run_length` shared values.

        Models the union sketch of near duplicates: each value is shared with probability `threshold`.
        """
        # Joint distribution of the current run length and the number of runs completed so far.
        probs = np.zeros((run_length, self.sketch_size + 1))
        probs[0, 0] = 1
        for _ in range(self.sketch_size):
            next_probs = np.zeros_like(probs)
            next_probs[0] = (1 - self.threshold) * probs.sum(axis=0)
            next_probs[1:] = self.threshold * probs[:-1]
            next_probs[-1, 1:] += self.threshold * probs[-1, :-1]
            probs = next_probs
        return int(
            np.searchsorted(probs.sum(axis=0).cumsum(), self.miss_rate, side="right")
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute `n_shingles`, a 128-bit `set_hash` and the `sketch` of each text's shingle set.

        The sketch stores only the low 32 bits of each hash, which is enough for posting list keys.
        """
        sets = self._sets(texts)
        bottom_k = [shingles[: self.sketch_size].astype(np.int32) for shingles in sets]
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            set_hash=pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            sketch=pa.array(bottom_k, pa.list_(pa.int32())),
        )

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sorted, distinct shingle hashes as `shingles`."""
        return to_struct_array(
            shingles=pa.array(self._sets(texts), pa.list_(pa.int64()))
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.window_hashes(self.shingle_words).view(np.int64)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if 0 < end - start < self.shingle_words:
                full_text = b" ".join(
                    words.vocabulary.take(words.ids[start:end]).to_pylist()
                )
                return np.frombuffer(xxhash.xxh3_64_digest(full_text), np.int64)
            sorted_hashes = np.sort(
                hashes[start : max(start, end - self.shingle_words + 1)]
            )
            return sorted_hashes[first_occurrences_mask(sorted_hashes)]

        return list(
            map(
                build_shingle_set,
                words.offsets[:-1].tolist(),
                words.offsets[1:].tolist(),
            )
        )


class TileLinker:
    """Finds edges that connect each probe in a tile to its near duplicates among the members.

    A tile has the columns `id`, `label`, `is_probe`, `also_probes` and `shingles`. Sets with the
    same label are already connected and not compared, so a tile of near duplicates takes one pass.
    """

    def __init__(self, similarity: Similarity) -> None:
        self._sketch_size = similarity.sketch_size
        self._threshold = similarity.exact_threshold
        self._least_common = min(
            similarity.likely_runs(1), ceil(self._threshold * self._sketch_size) - 1
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Map each merged label (`id`) to the smallest label connected to it in the tile (`other`)."""
        ids = tile["id"].to_numpy()
        initial_labels = tile["label"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        also_probes = tile["also_probes"].to_numpy()
        sets = _Sets(tile["shingles"].combine_chunks(), self._sketch_size)
        labels = initial_labels.copy()
        for probe in np.flatnonzero(is_probe):
            # If both sets are probes, compare the pair only from the one with the smaller id.
            is_candidate = (
                ~is_probe
                & (labels != labels[probe])
                & ~(also_probes & (ids < ids[probe]))
            )
            matches = self._alike(sets, probe, np.flatnonzero(is_candidate))
            if len(matches):
                connected_labels = np.unique(labels[np.append(matches, probe)])
                labels[np.isin(labels, connected_labels)] = connected_labels[0]
        old_labels, new_labels = np.unique(
            np.stack([initial_labels, labels])[:, labels < initial_labels], axis=1
        )
        return pa.table({"id": old_labels, "other": new_labels})

    def _alike(self, sets: "_Sets", probe: int, candidates: np.ndarray) -> np.ndarray:
        n_common, n_sampled = sets.union_sketch_counts(probe, candidates)
        candidates = candidates[
            n_common * self._sketch_size >= self._least_common * n_sampled
        ]
        n_common = sets.intersection_sizes(probe, candidates)
        n_union = sets.sizes[probe] + sets.sizes[candidates] - n_common
        return candidates[
            n_common * self._threshold.denominator
            >= n_union * self._threshold.numerator
        ]


class _Sets:
    """Sorted sets with dictionary-encoded values, so a membership test is an array lookup."""

    def __init__(self, sets: pa.ListArray, sketch_size: int) -> None:
        encoded = sets.flatten().dictionary_encode()
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._values, self._starts = (
            encoded.indices.to_numpy(),
            sizes_to_offsets(self.sizes)[:-1],
        )
        self._ranks = np.arange(1, sketch_size + 1, dtype=np.int32)
        self._sketch_sizes = np.minimum(self.sizes, sketch_size)
        # Pad short sketches with a sentinel index outside the dictionary.
        self._sketches = np.full((len(sets), sketch_size), len(encoded.dictionary))
        bottom_k = self._values[concat_ranges(self._starts, self._sketch_sizes)]
        self._sketches[self._ranks <= self.sizes[:, None]] = bottom_k
        self._marks = np.zeros(len(encoded.dictionary) + 1, np.int32)

    def union_sketch_counts(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the shared and total values in the bottom-k sketch of each pair's union."""
        probe_sketch = self._sketches[probe, : self._sketch_sizes[probe]]
        probe_ranks = self._look_up(
            probe_sketch, self._ranks[: len(probe_sketch)], self._sketches[candidates]
        )
        common_cumsum = np.cumsum(probe_ranks > 0, axis=1, dtype=np.int32)
        is_shared = (probe_ranks > 0) & (
            probe_ranks + self._ranks - common_cumsum <= len(self._ranks)
        )
        n_union = (
            len(probe_sketch) + self._sketch_sizes[candidates] - common_cumsum[:, -1]
        )
        return is_shared.sum(axis=1), np.minimum(n_union, len(self._ranks))

    def intersection_sizes(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the `probe` set with each of the `candidates`."""
        probe_values = self._values[self._starts[probe] :][: self.sizes[probe]]
        candidate_values = self._values[
            concat_ranges(self._starts[candidates], self.sizes[candidates])
        ]
        return reduce_by_group(
            np.add,
            self._look_up(probe_values, 1, candidate_values),
            sizes_to_offsets(self.sizes[candidates]),
        )

    def _look_up(
        self, keys: np.ndarray, values: np.ndarray | int, query_keys: np.ndarray
    ) -> np.ndarray:
        self._marks[keys] = values
        result = self._marks[query_keys]
        self._marks[keys] = 0
        return result
