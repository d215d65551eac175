"""Warehouse catalog lookups: existing tables and views, and their columns' mask types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode_outer, expr, lower, when

from tablewarden.functions.mask_types import base_type, mask_type_of
from tablewarden.functions.nodes import object_kind
from tablewarden.keys import (
    CATALOG_COLUMN_KEY,
    CATALOG_TABLE_KEY,
    COLUMN_KEY,
    NODE_KEY,
    TABLE_KEY,
    TableName,
)
from tablewarden.operators.skew import skew_join


def rename_table_to_model(df: DataFrame) -> DataFrame:
    """Rename the catalog's `table_name` column to `model_name`, as used by projects."""
    return df.withColumnRenamed("table_name", "model_name")


def rename_model_to_table(df: DataFrame) -> DataFrame:
    """Rename `model_name` to `table_name`, reversing `rename_table_to_model`."""
    return df.withColumnRenamed("model_name", "table_name")


def filter_by_table(df: DataFrame, table: TableName) -> DataFrame:
    """Filter catalog rows to a single table."""
    for key_col, value in zip(CATALOG_TABLE_KEY, table, strict=True):
        df = df.where(col(key_col) == value)
    return df


def get_declared_types(
    catalog_columns: DataFrame, table: TableName, columns: Sequence[str]
) -> dict[str, str]:
    """Return the declared type of each of `columns` that exists in the table."""
    matched_columns = filter_by_table(catalog_columns, table).where(
        col("column_name").isin(*columns)
    )
    return dict(matched_columns.select("column_name", "data_type").take(len(columns)))


def filter_existing_tables(df: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Keep rows whose table exists in the catalog, regardless of object kind."""
    tables = rename_table_to_model(catalog_columns).select(*TABLE_KEY).distinct()
    return skew_join(df, tables, TABLE_KEY, "left_semi")


def _get_catalog_objects(catalog_columns: DataFrame) -> DataFrame:
    kind = when(lower("table_type") == "base table", "table").otherwise("view")
    return rename_table_to_model(catalog_columns).select(
        *TABLE_KEY, kind.alias("object_kind")
    )


def filter_existing_objects(df: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Keep rows whose table exists with an object kind that matches their materialization."""
    objects = _get_catalog_objects(catalog_columns).distinct()
    with_kind = df.withColumn("object_kind", object_kind())
    return skew_join(with_kind, objects, objects.columns, "left_semi").select(
        *df.columns
    )


def with_object_status(df: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Add `object_status`: 'exists', 'kind_mismatch' (table vs. view) or 'missing'."""
    objects = (
        _get_catalog_objects(catalog_columns)
        .groupBy(*TABLE_KEY)
        .agg(
            expr("bool_or(object_kind = 'view') AS _as_view"),
            expr("bool_or(object_kind = 'table') AS _as_table"),
        )
    )
    kind_matches = when(object_kind() == "view", col("_as_view")).otherwise(
        col("_as_table")
    )
    status = (
        when(kind_matches, "exists")
        .when(~kind_matches, "kind_mismatch")
        .otherwise("missing")
    )
    joined = skew_join(df, objects, TABLE_KEY, "left")
    return joined.select(*df.columns, status.alias("object_status"))


def node_object_status(nodes: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Report whether each governed node exists in the warehouse. Plans skip those that do not."""
    return with_object_status(nodes, catalog_columns).selectExpr(
        *NODE_KEY, *TABLE_KEY, "object_kind", "object_status AS status"
    )


def get_column_mask_types(catalog_columns: DataFrame) -> DataFrame:
    """Return each column's `data_type`, `base_type` and `mask_type` (null if unsupported)."""
    return _with_mask_type(catalog_columns.select(*CATALOG_COLUMN_KEY, "data_type"))


def _with_mask_type(columns: DataFrame) -> DataFrame:
    return columns.withColumn("base_type", base_type()).withColumn(
        "mask_type", mask_type_of()
    )


def with_column_types(df: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Add the `data_type` and `mask_type` of each row's column; both null if it does not exist."""
    column_types = rename_table_to_model(catalog_columns).select(
        *COLUMN_KEY, "data_type"
    )
    return _with_mask_type(skew_join(df, column_types, COLUMN_KEY, "left")).drop(
        "base_type"
    )


def with_column_spellings(df: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Like `with_column_types`, but also add `spelling`, the first case-insensitive name match.

    Expects distinct rows. Both lookups share one join on the lowercased name, so the catalog is
    shuffled only once.
    """
    lowercase_name = lower("column_name").alias("_folded")
    columns = rename_table_to_model(catalog_columns).select(
        *TABLE_KEY, lowercase_name, col("column_name").alias("spelling"), "data_type"
    )
    exact_match_type = when(col("spelling") == col("column_name"), col("data_type"))
    resolved = (
        skew_join(
            df.select("*", lowercase_name), columns, [*TABLE_KEY, "_folded"], "left"
        )
        .groupBy(*df.columns)
        .agg(
            F.min("spelling").alias("spelling"),
            collect_list(exact_match_type).alias("data_type"),
        )
        .withColumn("data_type", explode_outer("data_type"))
    )
    return _with_mask_type(resolved).drop("base_type")
