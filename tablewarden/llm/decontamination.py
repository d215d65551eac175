"""Detect benchmark contamination in training documents using suffix arrays over the training text.

Each task processes its documents in small shards, building a suffix array per shard and searching
it for every suffix of every benchmark item. The benchmark is shipped to the tasks, so the search
does not shuffle the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablewarden.llm.arrays import (
    find_group_indices,
    to_list_array,
    iter_batch_slices,
    concat_ranges,
    to_struct_array,
)
from tablewarden.llm.frames import (
    with_batch_columns,
    left_join_null_safe,
    staging_workspace,
)
from tablewarden.llm.suffix_array import SuffixArray
from tablewarden.llm.words import ALPHANUMERIC, Words
from tablewarden.storage.scratch import checkpoint

BLOCK_BYTES = 8 * 2**20
_OCCURRENCE_BATCH_SIZE = 2**20
_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<first_word: bigint, n_words: bigint, start: bigint, "
    "end: bigint, item_id: string, item_word: bigint>>"
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the `n_words`, `matches`, `n_hit` and `contaminated` columns to `documents`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A match is a maximal span shared by a document and an
    item that covers at least `window` words, or the whole item if it is shorter. Each match records
    its `first_word`, `n_words`, `start` and `end` in the document, the `item_id` as a string, and
    `item_word`, its word offset in the item. `n_hit` counts the words covered by any match.

    A benchmark larger than `block_bytes` is split into blocks of about that size, one per pass.

    Null and empty texts have no words and match nothing. Items are deduplicated; an item with a
    null ID matches like any other. Document rows are evaluated independently. Other columns are
    preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        items = block.toArrow()
        item_ids = items["item_id"]
        item_words = _tokenize(items["text"].combine_chunks())
        search_fn = partial(
            _search_shard, item_ids.combine_chunks(), item_words, window
        )
        return with_batch_columns(df, search_fn, _MATCHES_SCHEMA)

    first_block, *remaining_blocks = _split_into_blocks(benchmark, block_bytes)
    matches_df = search_block(documents, first_block)
    if remaining_blocks:
        texts = documents.select("text", md5("text").alias("digest"))
        matches_df = _merge_matches(
            matches_df, (search_block(texts, block) for block in remaining_blocks)
        )
    return matches_df.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "contaminated": size("matches") > 0,
        }
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `documents`, unchanged, that have no match in `find_benchmark_matches`."""
    packed_df = documents.select("text", struct("*").alias("row"))
    return (
        find_benchmark_matches(packed_df, benchmark, window)
        .where("NOT contaminated")
        .select("row.*")
    )


def longest_item_matches(matches_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and location from `find_benchmark_matches` output.

    Ties are broken by the smallest `doc_id`, then by the earliest position in that document.
    """
    ranked_match = struct(
        (-col("n_words")).alias("rank"), "doc_id", "start", "end", "n_words"
    )
    return (
        matches_df.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(count("*").alias("n_matches"), F.min(ranked_match).alias("longest"))
        .select("item_id", "n_matches", "longest.*")
        .drop("rank")
    )


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def _merge_matches(
    matches_df: DataFrame, block_results: Iterator[DataFrame]
) -> DataFrame:
    """Append the matches in `block_results` to `matches_df`, materializing one block at a time."""
    with staging_workspace(matches_df.sparkSession) as materialize:
        staged_dfs = (
            materialize(df.select("digest", explode("matches").alias("match")))
            for df in block_results
        )
        by_digest = reduce(DataFrame.unionByName, staged_dfs).groupBy("digest")
        extra_matches_df = checkpoint(
            materialize(by_digest.agg(collect_set("match").alias("further")))
        )
    packed_df = matches_df.select("text", struct("*").alias("row"))
    matches = concat("row.matches", coalesce("further", array()))
    joined_df = left_join_null_safe(
        packed_df, extra_matches_df, {"digest": md5("text")}
    )
    return joined_df.select(
        col("row").withField("matches", matches).alias("row")
    ).select("row.*")


def _count_covered_words(sorted_matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["first_word"] + match["n_words"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["first_word"])
        return struct(n_covered.alias("words"), end.alias("end"))

    return aggregate(
        sorted_matches, expr("named_struct('words', 0L, 'end', 0L)"), add_match
    )["words"]


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _search_shard(
    item_ids: pa.Array, items: Words, window: int, texts: pa.Array
) -> pa.StructArray:
    words = _tokenize(texts)
    index = SuffixArray(np.insert(words.ids + 1, words.offsets[1:], 0))
    # In the patterns, -1 marks both a word missing from the shard's vocabulary and an item's end.
    shard_token_ids = (
        pc.index_in(items.vocabulary, words.vocabulary).fill_null(-2).to_numpy() + 1
    )
    patterns = np.insert(shard_token_ids[items.ids], items.offsets[1:], -1)
    suffixes = np.arange(len(items)) + items.text_numbers()
    min_lengths = np.repeat(np.minimum(items.counts, window), items.counts)
    shard_pos, pattern_pos, length = _find_maximal_matches(
        index, patterns, suffixes, min_lengths
    )

    word_idx = shard_pos - find_group_indices(shard_pos, _separated_offsets(words))
    text_idx, start, end = words.locate(word_idx, word_idx + length)
    item_idx = find_group_indices(pattern_pos, _separated_offsets(items))
    matches = to_struct_array(
        first_word=word_idx - words.offsets[text_idx],
        n_words=length,
        start=start,
        end=end,
        item_id=item_ids.take(item_idx),
        item_word=pattern_pos - _separated_offsets(items)[item_idx],
    )
    return to_struct_array(
        n_words=words.counts, matches=to_list_array(text_idx, len(texts), matches)
    )


def _separated_offsets(words: Words) -> np.ndarray:
    """Return the start offsets of the texts with a separator token appended to each."""
    return words.offsets + np.arange(len(words.offsets))


def _find_maximal_matches(
    index: SuffixArray,
    patterns: np.ndarray,
    suffixes: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Return each match's shard position, pattern position and length, sorted by shard position.

    All occurrences that form one match lie on the same diagonal (shard position minus pattern
    position). Match starts and ends alternate along a diagonal, so sorting pairs them up.
    """
    low, high = index.find(patterns, suffixes, min_lengths)
    counts = high - low
    starts = [np.empty((2, 0), np.int64)]
    ends = [np.empty((2, 0), np.int64)]
    for batch_slice in iter_batch_slices(counts, _OCCURRENCE_BATCH_SIZE):
        shard_pos = index.order[concat_ranges(low[batch_slice], counts[batch_slice])]
        pattern_pos, length = (
            np.repeat(values[batch_slice], counts[batch_slice])
            for values in (suffixes, min_lengths)
        )
        is_start = index.tokens[shard_pos - 1] != patterns[pattern_pos - 1]
        is_end = index.tokens[shard_pos + length] != patterns[pattern_pos + length]
        starts.append(np.stack([shard_pos, shard_pos - pattern_pos])[:, is_start])
        ends.append(np.stack([shard_pos + length, shard_pos - pattern_pos])[:, is_end])
    starts, ends = np.hstack(starts), np.hstack(ends)
    (start, diagonal), (end, _) = (
        starts[:, np.lexsort(starts)],
        ends[:, np.lexsort(ends)],
    )
    return np.stack([start, start - diagonal, end - start])[:, np.argsort(start)]
