"""Resolve masking rules to the masked columns of each governed node."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    min_by,
    posexplode_outer,
    struct,
    transform,
)

from tablewarden.keys import NODE_KEY, TABLE_KEY
from tablewarden.operators.skew import skew_join

MODEL_KEY = ("project_name", "model_name")


def clean_masked_columns(masked_columns: Column) -> Column:
    """Drop null or unnamed elements and null user or role names. Null arrays become empty."""

    def compact_names(element: Column, field: str) -> Column:
        return coalesce(array_compact(element[field]), array()).alias(field)

    named_columns = F.filter(
        masked_columns, lambda element: element["column_name"].isNotNull()
    )
    cleaned = transform(
        named_columns,
        lambda element: struct(
            element["column_name"].alias("column_name"),
            compact_names(element, "users_with_access"),
            compact_names(element, "roles_with_access"),
        ),
    )
    return coalesce(cleaned, array())


def deduplicate_entries(masking_rules: DataFrame) -> DataFrame:
    """Keep each model's first entry in file order, even if it lists no columns."""
    return masking_rules.groupBy(*MODEL_KEY).agg(
        F.min("entry_id").alias("entry_id"),
        min_by("masked_columns", "entry_id").alias("masked_columns"),
    )


def join_masking_rules(nodes: DataFrame, masking_rules: DataFrame) -> DataFrame:
    """Return every node with its `entry_id` and `masked_columns` (null and empty if unmatched).

    Entries reference a model without its schema, so one entry can match several nodes.
    """
    return skew_join(
        nodes, deduplicate_entries(masking_rules), MODEL_KEY, "left"
    ).select(
        *NODE_KEY,
        *TABLE_KEY,
        "materialization",
        "entry_id",
        clean_masked_columns(col("masked_columns")).alias("masked_columns"),
    )


def explode_masked_columns(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode `masked_columns` into one row per element, with its `column_name`."""
    return df.select(
        *passthrough_cols, explode("masked_columns.column_name").alias("column_name")
    )


def flatten_masked_columns(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Flatten `masked_columns` into a 1-based `position`, `column_name`, `users` and `roles`.

    User and role names are newline-separated. Rows with no masked columns are kept at position 0.
    """
    return df.select(*passthrough_cols, posexplode_outer("masked_columns")).select(
        *passthrough_cols,
        expr("coalesce(pos + 1, 0) AS position"),
        "col.column_name",
        array_join("col.users_with_access", "\n").alias("users"),
        array_join("col.roles_with_access", "\n").alias("roles"),
    )


def get_columns_to_mask(
    masking_rules: DataFrame, project_name: str, model_name: str
) -> list[str]:
    """Return the distinct column names in a model's effective (first) entry."""
    matches_model = (col("project_name") == project_name) & (
        col("model_name") == model_name
    )
    entries = masking_rules.where(matches_model).orderBy("entry_id")
    entry = entries.select("masked_columns.column_name").first()
    names = (entry and entry.column_name) or []
    return [name for name in dict.fromkeys(names) if name is not None]
