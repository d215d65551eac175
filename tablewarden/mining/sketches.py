"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
)

from tablewarden.keys import IDENTITY_KEY, PROJECT_KEY, SCHEMA_KEY, TABLE_KEY
from tablewarden.operators.stored_state import get_stored_rights

# 2**13 registers: at most about 8 KB per sketch, with a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def _estimate_cardinality(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def build_access_sketches(access_state: DataFrame) -> DataFrame:
    """Build sketches of the accessible tables and schemas per project and identity."""

    def build_sketch(key: tuple[str, ...]) -> Column:
        return hll_sketch_agg(when(col("rights") > 0, xxhash64(*key)), HLL_LG_CONFIG_K)

    return (
        get_stored_rights(access_state)
        .groupBy(*PROJECT_KEY, *IDENTITY_KEY)
        .agg(
            build_sketch(TABLE_KEY).alias("table_sketch"),
            build_sketch(SCHEMA_KEY).alias("schema_sketch"),
        )
        .where(hll_sketch_estimate("table_sketch") > 0)
    )


def estimate_accessible_objects(sketches: DataFrame) -> DataFrame:
    """Estimate accessible table and schema counts per identity across the projects in `sketches`."""
    return sketches.groupBy(*IDENTITY_KEY).agg(
        _estimate_cardinality("table_sketch").alias("table_estimate"),
        _estimate_cardinality("schema_sketch").alias("schema_estimate"),
    )


def estimate_headcount(
    df: DataFrame, group_col: str, person_col: str, timestamp_col: str
) -> DataFrame:
    """Estimate distinct `person_col` values per `group_col` and `period` (each month, plus 'all').

    Sketches are built once per month of `timestamp_col`, then merged for the overall count.
    """
    return (
        df.groupBy(group_col, trunc(timestamp_col, "month").alias("month"))
        .agg(hll_sketch_agg(person_col, HLL_LG_CONFIG_K).alias("sketch"))
        .where("month IS NOT NULL")
        .select(
            group_col,
            "sketch",
            explode(array(date_format("month", "yyyy-MM"), lit("all"))).alias("period"),
        )
        .groupBy(group_col, "period")
        .agg(_estimate_cardinality("sketch").alias("headcount"))
        .where("headcount > 0")
    )
