"""Running aggregates over ordered groups that are too large for a single task.

A standard window function processes each group in one task. These operators range-partition the
rows instead, aggregate each partition independently, and then combine the result with the
aggregate of the group's preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tablewarden.operators.skew import skew_join, range_partition_and_sort
from tablewarden.storage.scratch import checkpoint


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a consecutive bigint row number that starts at 1 in each group."""
    return number_sorted_rows(
        range_partition_with_position(df, group_cols, order_cols),
        group_cols,
        output_col,
    )


def number_sorted_rows(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Like `with_row_number`, for rows already sorted by `range_partition_with_position`."""
    partition_cols = [*group_cols, "_range"]
    preceding_count = zeroifnull(
        F.sum("_rows").over(_preceding_ranges_window(group_cols))
    )
    offsets = (
        sorted_df.groupBy(*partition_cols)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*partition_cols, (preceding_count + 1 - col("_first")).alias("_offset"))
    )
    joined_df = skew_join(sorted_df, offsets, partition_cols, "left")
    data_cols = sorted_df.drop("_range", "_place").columns
    return joined_df.select(
        *data_cols, (col("_place") + col("_offset")).alias(output_col)
    )


def with_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_col: str,
) -> DataFrame:
    """Replace `value_col` with its running maximum per group, including the current row."""
    sorted_df = range_partition_with_position(df, group_cols, order_cols)
    partition_cols = [*group_cols, "_range"]
    preceding_max_df = (
        sorted_df.groupBy(*partition_cols)
        .agg(F.max(value_col).alias(value_col))
        .select(
            *partition_cols,
            F.max(value_col).over(_preceding_ranges_window(group_cols)).alias("_before")
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn(value_col, F.max(value_col).over(running_window))
        .join(preceding_max_df, partition_cols, "left")
        .withColumn(value_col, greatest(value_col, "_before"))
        .select(*df.columns)
    )


def range_partition_with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort `df`, adding a partition ID (`_range`) and position (`_place`).

    Positions are consecutive within each partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to keep them stable across reuse and retries.
    return checkpoint(
        range_partition_and_sort(df, *group_cols, *order_cols).withColumns(
            position_cols
        )
    )


def _preceding_ranges_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_last_row_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`.

    Uses an aggregate so that hot keys are reduced map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    last_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_last")
    return df.groupBy(*key).agg(last_row).select(*key, "_last.*").select(*df.columns)
