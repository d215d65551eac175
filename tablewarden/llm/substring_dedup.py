"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors.

Each text is split into blocks of half a window. Every window contains a complete block, so wherever
a window repeats, that block matches a rolling window of the same width. There are three steps:

1. Index the blocks and probe the index with every rolling window. Matched blocks are anchors.
2. Extend each hit in both directions to all full windows that contain it, and compare those.
3. Merge duplicate windows into maximal spans and remove them.

Texts are shuffled once, into fixed-size shards. In the first two steps each shard emits only its
distinct fingerprints and receives those that matched. A passage therefore costs one entry per shard
regardless of how many documents contain it, and occurrences are never compared pairwise.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tablewarden.llm.arrays import (
    range_coverage_mask,
    first_occurrences_mask,
    find_group_indices,
    to_list_array,
    reduce_by_group,
    find_runs,
)
from tablewarden.llm.words import SPANS_TYPE, Words, split_binary
from tablewarden.session import compute_task_count

SHARD_BYTES = 4 * 2**20
_SHARDS_PER_TASK = 4
_SHARDS_PER_BUCKET = 8


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `repeats` spans per row.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if it is part of `window` consecutive words that also occur elsewhere, even in the same
    text. All occurrences are removed. `n_words` and `repeats` refer to the original text. Windows
    are considered equal if two independent hashes match: a bucket hash and a 64-bit key.

    Each task needs about 30 times `shard_bytes` of memory. Larger shards shuffle fewer, larger rows.

    Null or empty text has no words and is returned unchanged. Each row is a separate occurrence, so
    duplicate rows count as repeats of each other. `doc_id` may be null. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = documents.select("doc_id", "text")
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
    min_tasks = compute_task_count(documents.sparkSession)
    shard_count = max(ceil((total_bytes or 0) / shard_bytes), 2 * min_tasks)
    partition_count = max(shard_count // _SHARDS_PER_TASK, min_tasks)
    search = _ShardSearch(
        window, buckets=max(shard_count // _SHARDS_PER_BUCKET, min_tasks)
    )

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(partition_count, key).groupBy(key)

    def match_postings(postings_df: DataFrame, key_type: str) -> GroupedData:
        schema = f"shard long, keys array<{key_type}>"
        return repartition_and_group(
            "shard",
            repartition_and_group("bucket", postings_df).applyInArrow(
                _match_bucket, schema
            ),
        )

    def build_postings_schema(key_type: str) -> str:
        return f"bucket long, shard long, indexed array<{key_type}>, probes array<{key_type}>"

    shard_id = pmod(xxhash64("doc_id", "text"), lit(shard_count))
    shards = repartition_and_group("shard", texts_df.withColumn("shard", shard_id))
    blocks_df = shards.applyInArrow(
        lambda shard: search.post_blocks(shard), build_postings_schema("int")
    )
    windows_df = shards.cogroup(match_postings(blocks_df, "int")).applyInArrow(
        lambda shard, anchors: search.extend_hits(shard, anchors),
        build_postings_schema("long"),
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return shards.cogroup(match_postings(windows_df, "long")).applyInArrow(
        lambda shard, duplicates: search.cut_repeats(shard, duplicates),
        f"doc_id {id_type}, text string, n_words long, n_removed long, repeats {SPANS_TYPE}",
    )


@dataclass(frozen=True)
class _ShardSearch:
    """Per-shard logic for the three deduplication steps."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def post_blocks(self, shard: pa.Table) -> pa.Table:
        """Emit postings with aligned blocks as index keys and other rolling windows as probes.

        32-bit keys are enough, because a hash collision only adds windows that the next step rejects.
        """
        words = _tokenize(shard)
        hashes = words.window_hashes(self.block)
        in_bounds = words.starts_window(self.block)
        is_aligned = words.positions() % self.block == 0
        blocks = np.sort(hashes[in_bounds & is_aligned])
        probes = np.sort(hashes[in_bounds & ~is_aligned])
        blocks = blocks[first_occurrences_mask(blocks, 2)]
        probes = probes[first_occurrences_mask(probes)]
        return self._postings(
            shard,
            indexed=self._by_bucket(blocks, blocks.astype(np.int32)),
            probes=self._by_bucket(probes, probes.astype(np.int32)),
        )

    def extend_hits(self, shard: pa.Table, anchors: pa.Table) -> pa.Table:
        """Emit postings for every full window that contains an anchor hit."""
        words = _tokenize(shard)
        is_anchor = _is_matched_key(
            words.window_hashes(self.block).astype(np.int32), anchors
        )
        hits = np.flatnonzero(is_anchor & words.starts_window(self.block))
        is_candidate = range_coverage_mask(
            np.maximum(hits - (self.window - self.block), 0), hits + 1, len(words)
        )
        starts = np.flatnonzero(is_candidate & words.starts_window(self.window))
        bucket_hashes = words.window_hashes(self.window, seed=1)
        starts = starts[np.argsort(bucket_hashes[starts])]
        starts = starts[first_occurrences_mask(bucket_hashes[starts], 2)]
        keys = words.window_hashes(self.window).view(np.int64)
        return self._postings(
            shard,
            indexed=self._by_bucket(bucket_hashes[starts], keys[starts]),
            probes=self._by_bucket(bucket_hashes[:0], keys[:0]),
        )

    def cut_repeats(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove them from the texts."""
        words = _tokenize(shard)
        is_duplicate = _is_matched_key(
            words.window_hashes(self.window).view(np.int64), duplicates
        )
        starts = np.flatnonzero(is_duplicate & words.starts_window(self.window))
        is_removed = range_coverage_mask(starts, starts + self.window, len(words))
        span_starts, span_ends = find_runs(is_removed, words.offsets)
        deduplicated = _remove_word_spans(words, span_starts, span_ends).cast(
            shard["text"].type, safe=False
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": pc.if_else(shard["text"].is_valid(), deduplicated, None),
                "n_words": words.counts,
                "n_removed": reduce_by_group(np.add, is_removed, words.offsets),
                "repeats": words.spans(span_starts, span_ends),
            }
        )

    def _by_bucket(self, sorted_hashes: np.ndarray, keys: np.ndarray) -> pa.ListArray:
        return to_list_array(
            ((sorted_hashes >> 32) * self.buckets) >> 32, self.buckets, keys
        )

    def _postings(
        self, shard: pa.Table, indexed: pa.ListArray, probes: pa.ListArray
    ) -> pa.Table:
        shard_ids = pa.repeat(shard["shard"][0], self.buckets)
        postings = pa.table(
            [np.arange(self.buckets), shard_ids, indexed, probes],
            names=["bucket", "shard", "indexed", "probes"],
        )
        return postings.filter(
            pc.greater(pc.add(indexed.value_lengths(), probes.value_lengths()), 0)
        )


def _match_bucket(postings: pa.Table) -> pa.Table:
    """Return each shard's keys that are indexed more than once, or both indexed and probed."""
    indexed = postings["indexed"].combine_chunks()
    probes = postings["probes"].combine_chunks()
    index = np.sort(indexed.flatten().to_numpy())
    probe_hits = pc.is_in(probes.flatten(), pa.array(index))
    duplicate_keys = pa.array(index[~first_occurrences_mask(index)])
    matched_keys = pa.concat_arrays(
        [duplicate_keys, probes.flatten().filter(probe_hits)]
    )

    def select_matches(key_lists: pa.ListArray, hits: pa.BooleanArray) -> pa.Table:
        row_idx = pc.list_parent_indices(key_lists).filter(hits).to_numpy()
        keys = to_list_array(row_idx, len(key_lists), key_lists.flatten().filter(hits))
        has_matches = pc.greater(keys.value_lengths(), 0)
        return pa.table({"shard": postings["shard"], "keys": keys}).filter(has_matches)

    index_hits = pc.is_in(indexed.flatten(), matched_keys)
    return pa.concat_tables(
        [select_matches(indexed, index_hits), select_matches(probes, probe_hits)]
    )


def _tokenize(shard: pa.Table) -> Words:
    return Words.of(shard["text"].combine_chunks())


def _is_matched_key(keys: np.ndarray, matches: pa.Table) -> np.ndarray:
    is_matched = pc.is_in(pa.array(keys), matches["keys"].combine_chunks().flatten())
    return is_matched.to_numpy(zero_copy_only=False)


def _remove_word_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Remove the word spans `span_starts:span_ends` and their trailing whitespace from the texts."""
    text_ends = words.text_offsets[find_group_indices(span_starts, words.offsets) + 1]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends
    )
    boundaries = np.concatenate(
        ([0], np.stack([byte_starts, byte_ends], axis=1).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offset_shifts = np.append(0, np.cumsum(byte_ends - byte_starts))[
        np.searchsorted(byte_starts, words.text_offsets)
    ]
    return split_binary(words.data[keep_mask], words.text_offsets - offset_shifts)
