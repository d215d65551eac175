"""Join strategies for data that is skewed toward one project, identity or table.

* `skew_join`: for joins with little fan-out. Relies on adaptive query execution (AQE) to split
  skewed partitions.
* `Lookup`: for a table much smaller than the other side of the join, and for streams, where AQE
  is unavailable. Uses a broadcast join if the table is small enough, and `salted_join` otherwise.
* `tiled_join`: for many-to-many joins, where Spark cannot predict output skew from the inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tablewarden.session import (
    STORED_BYTES_PER_TASK,
    get_broadcast_threshold,
    run_concurrently,
    compute_task_count,
)
from tablewarden.storage.files import get_input_bytes
from tablewarden.storage.scratch import Materializer, checkpoint, checkpoint_if_shuffled

MIN_SALTS = 8
TILE_SIZE = 128
TILES_PER_TASK = 32
MAX_TILED_KEYS = 100_000

# Skip the size scan if a lookup's files are smaller than the broadcast threshold by this factor.
_SMALL_SIZE_THRESHOLD = 64


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed to process `dfs` from their input file sizes."""
    return compute_task_count(dfs[0].sparkSession, sum(map(get_input_bytes, dfs)))


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all tasks before a compute-heavy step."""
    # Hash the keys, or Spark would reuse an earlier shuffle on them and coalesce small partitions.
    return df.repartition(estimate_task_count(df), xxhash64(*keys))


def range_partition_and_sort(df: DataFrame, *order: str | Column) -> DataFrame:
    """Globally sort `df` into balanced partitions, splitting duplicate rows across them."""
    # The source partition ID breaks ties and, unlike a random salt, is stable across retries.
    tagged_df = df.withColumn("_source", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        estimate_task_count(df), *order, "_source"
    )
    return partitioned_df.drop("_source").sortWithinPartitions(*order)


def estimate_salt_count(df: DataFrame, lookup_df: DataFrame) -> int:
    """Estimate the salts needed to spread a key holding a third of `df` over a third of its tasks.

    The count is capped so that the replicated `lookup_df` does not exceed the combined input size
    of all tasks, but is never below `MIN_SALTS`.
    """
    num_tasks = estimate_task_count(df)
    max_salts = num_tasks * STORED_BYTES_PER_TASK // max(get_input_bytes(lookup_df), 1)
    return max(MIN_SALTS, min(num_tasks // 3, max_salts))


def _key_hash(on: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(on)}) AS _key_hash")


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step depends on the join's partitioning. Aggregating by the join key just before or after the
    join prevents this. Adding the key's hash to the join keys avoids both cases and sorts faster.
    """
    key_hash = _key_hash(on)
    joined_df = df.select("*", key_hash).join(
        other.select("*", key_hash), ["_key_hash", *on], how
    )
    return joined_df.drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner or left join, salting `df` by `spread_by` to spread each key across tasks.

    `lookup_df` is replicated once per salt. AQE splits any partitions that are still too large.
    """
    num_salts = estimate_salt_count(df, lookup_df)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores replication and could pick a broadcast.
    return skew_join(salted_df, replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A size-aware lookup table with few rows per `key`, for joining to large tables or streams.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle the large
    side even for a tiny lookup. Measuring the actual size lets small lookups be broadcast instead.
    """

    table: DataFrame
    key: Sequence[str]
    is_small: bool

    @classmethod
    def of(
        cls,
        table: DataFrame,
        key: Sequence[str],
        materialize: Materializer = checkpoint,
    ) -> "Lookup":
        """Materialize `table` and compare its size with the session's broadcast threshold."""
        materialized_df = materialize(table)
        threshold = get_broadcast_threshold(table.sparkSession)
        if 0 < get_input_bytes(materialized_df) * _SMALL_SIZE_THRESHOLD <= threshold:
            return cls(materialized_df, key, True)
        (size_bytes,) = materialized_df.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()
        return cls(materialized_df, key, size_bytes <= threshold)

    def where(self, condition: str) -> "Lookup":
        """Filter the lookup by a SQL `condition`."""
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: str | Column) -> "Lookup":
        """Project the lookup to its key and the given `columns`."""
        return replace(self, table=self.table.select(*self.key, *columns))

    def keys(self, materialize: Materializer = checkpoint) -> "Lookup":
        """Return a key-only lookup, which may be broadcastable even if the full table is not."""
        key_lookup = self.select()
        return (
            key_lookup
            if self.is_small
            else Lookup.of(key_lookup.table, self.key, materialize)
        )

    def join(
        self, df: DataFrame, how: str = "inner", *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Inner- or left-join `df` to the lookup. `spread_by` should vary within a hot key."""
        if self.is_small:
            return df.join(broadcast(self.table), list(self.key), how)
        return salted_join(df, self.table, self.key, how, spread_by=spread_by)

    def matching(self, df: DataFrame, *, spread_by: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key exists in the lookup (left semi join)."""
        return self.join(df, "left_semi", spread_by=spread_by)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    rows_repeat: bool = False,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each key's output into tiles of `tile_side` squared.

    For each key, left rows are assigned to grid rows and right rows to grid columns, so every pair
    is joined in exactly one tile. Rows are salted by content hash or, if `rows_repeat` is set, by
    position, which spreads duplicates at the cost of a sort within each partition. Both inputs are
    computed once, and the task count scales with the output size derived from per-key row counts.
    """
    spark = left.sparkSession
    left, right = run_concurrently(
        spark,
        partial(checkpoint_if_shuffled, left),
        partial(checkpoint_if_shuffled, right),
    )
    grids, total_pairs = _compute_tile_grids(left, right, on, tile_side)
    num_tasks = max(
        estimate_task_count(left, right),
        ceil(total_pairs / (TILES_PER_TASK * tile_side**2)),
    )
    tile_key = ["_key_hash", *on, "_row", "_column"]
    broadcast_grids = broadcast(spark.createDataFrame(grids))

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        hashed_df = df.select("*", _key_hash(on), expr("xxhash64(*) AS _lot"))
        if rows_repeat and len(grids):
            # Sort first so that row positions are deterministic across task retries.
            position_hash = xxhash64(monotonically_increasing_id())
            hashed_df = hashed_df.sortWithinPartitions("_lot").withColumn(
                "_lot", position_hash
            )
        tiled_df = hashed_df.join(broadcast_grids, "_key_hash", "left").selectExpr(
            *df.columns,
            "_key_hash",
            f"pmod(_lot, coalesce({salt_axis}s, 1)) AS {salt_axis}",
            f"explode(sequence(0, coalesce({replicate_axis}s, 1) - 1)) AS {replicate_axis}",
        )
        return tiled_df.repartition(num_tasks, *tile_key)

    joined_df = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), tile_key
    )
    return joined_df.drop("_key_hash", "_row", "_column")


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int
) -> tuple[pa.Table, float]:
    """Return grid dimensions (`_rows`, `_columns`) for multi-tile keys, and the overall pair count.

    If more than `MAX_TILED_KEYS` keys exceed one tile, the tile size grows to stay within that
    limit. This keeps the grid table to a few megabytes while still joining every key in chunks of
    at most one tile.
    """
    key_sizes = (
        left.select(_key_hash(on), lit(True).alias("is_left"))
        .unionByName(right.select(_key_hash(on), lit(False).alias("is_left")))
        .groupBy("_key_hash")
        .agg(
            expr("double(greatest(count_if(is_left), 1)) AS height"),
            expr("double(greatest(count_if(NOT is_left), 1)) AS width"),
        )
        .groupBy(
            expr(f"if(height * width > {tile_side**2}, _key_hash, NULL) AS _key_hash")
        )
        .agg(F.max("height").alias("height"), expr("sum(height * width) AS pairs"))
        .orderBy(isnotnull("_key_hash"), desc("pairs"), "_key_hash")
        .limit(MAX_TILED_KEYS + 1)
        .toArrow()
    )
    hot_keys = key_sizes.drop_null()
    left_counts = hot_keys["height"].to_numpy()
    pair_counts = hot_keys["pairs"].to_numpy()
    pairs_per_tile = (
        pair_counts[-1] if len(key_sizes) > MAX_TILED_KEYS else tile_side**2
    )
    tile_counts = np.ceil(pair_counts / pairs_per_tile)
    grid_rows = np.minimum(np.ceil(left_counts / np.sqrt(pairs_per_tile)), tile_counts)
    grid_dims = {
        "_rows": grid_rows.astype(np.int64),
        "_columns": np.ceil(tile_counts / grid_rows).astype(np.int64),
    }
    return (
        pa.table({"_key_hash": hot_keys["_key_hash"], **grid_dims}),
        key_sizes["pairs"].to_numpy().sum(),
    )
