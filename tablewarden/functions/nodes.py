"""Column expressions for a manifest node's governance status, object type and path."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    replace,
    substring_index,
    when,
)

# SQL engines that the generated scripts are compatible with.
SUPPORTED_ENGINES = ("redshift",)


def is_supported_engine(adapter_type: Column) -> Column:
    """Check whether scripts can be generated for the engine. Null input returns false."""
    return coalesce(lower(adapter_type).isin(*SUPPORTED_ENGINES), lit(False))


def model_type(unique_id: Column) -> Column:
    """Extract the node type (e.g. model, seed or test) from the first segment of `unique_id`."""
    return substring_index(unique_id, ".", 1)


def is_governed(node: DataFrame | Mapping[str, Column], project_name: Column) -> Column:
    """Check whether the node belongs to the project and is materialized as a table or view."""
    node_type = model_type(node["unique_id"])
    is_materialized = node_type.isin("seed", "snapshot") | (
        (node_type == "model") & (node["materialization"] != "ephemeral")
    )
    is_project_node = node["package_name"] == project_name
    return is_project_node & node["database_name"].isNotNull() & is_materialized


def object_kind(materialization_col: str = "materialization") -> Column:
    """Map a node's materialization to its object type: 'view' or 'table'."""
    return when(lower(materialization_col) == "view", "view").otherwise("table")


def path_key(file_path: Column, node_type: Column) -> Column:
    """Normalize a path for rule prefix matching: `models/hr/staff.sql` becomes `/models/hr/staff/`.

    The trailing slash lets a rule target a single table the same way it targets a folder.
    """
    extension = when(node_type == "seed", ".csv").otherwise(".sql")
    slash = lit("/")
    return concat(
        slash, replace(replace(file_path, lit("\\"), slash), extension, slash)
    )


def path_depth(path_col: str) -> Column:
    """Count the slashes in the path."""
    return expr(
        f"octet_length({path_col}) - octet_length(replace({path_col}, '/', ''))"
    )


def folder_at(path_col: str, depth: Column) -> Column:
    """Return the path prefix before the `depth`-th slash. The root folder is ''."""
    return call_function("substring_index", col(path_col), lit("/"), depth)
