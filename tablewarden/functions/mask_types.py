"""Map declared column types to mask types, and build and parse masking policy names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# Warehouse type names covered by each mask type.
MASK_TYPE_NAMES = {
    "varchar": ("varchar", "character varying", "nvarchar", "text"),
    "char": ("char", "character", "nchar", "bpchar"),
    "smallint": ("smallint", "int2"),
    "int": ("integer", "int", "int4"),
    "bigint": ("bigint", "int8"),
    "decimal": ("decimal", "numeric"),
    "real": ("real", "float4"),
    "double_precision": ("double precision", "float8", "float"),
    "date": ("date",),
    "timestamp": ("timestamp", "timestamp without time zone"),
    "timestamptz": ("timestamptz", "timestamp with time zone"),
    "time": ("time", "time without time zone"),
    "timetz": ("timetz", "time with time zone"),
    "boolean": ("boolean", "bool"),
    "super": ("super",),
}
MASK_TYPES = tuple(MASK_TYPE_NAMES)
_MASK_TYPE_BY_NAME = {
    name: mask_type for mask_type, names in MASK_TYPE_NAMES.items() for name in names
}
_POLICY_SUFFIX_PATTERN = rf"(_(?:un)?mask_)({'|'.join(MASK_TYPES)})\z"

# Exemptions take priority over the mask attached to PUBLIC.
PUBLIC_PRIORITY = 0
EXEMPT_PRIORITY = 10


def resolve_mask_type(declared_type: str) -> str | None:
    """Return the mask type for a declared type, e.g. 'decimal' for 'NUMERIC(12,2)'."""
    return _MASK_TYPE_BY_NAME.get(declared_type.lower().partition("(")[0].strip())


def base_type(data_type_col: str = "data_type") -> Column:
    """Lowercase the declared type and strip its size parameters and surrounding whitespace."""
    type_name = lower(substring_index(data_type_col, "(", 1))
    return regexp_extract(type_name, r"(?sU)\S(?:.*\S)?", 0)


def mask_type_of(base_type_col: str = "base_type") -> Column:
    """Look up the mask type for a base type, returning null for unsupported types."""
    entries = ", ".join(
        f"{name!r}, {mask_type!r}" for name, mask_type in _MASK_TYPE_BY_NAME.items()
    )
    return expr(f"map({entries})[{base_type_col}]")


def policy_name(is_mask: Column) -> Column:
    """Build the mask or unmask policy name from the `project_name` and `mask_type` columns."""
    return concat(
        "project_name", when(is_mask, "_mask_").otherwise("_unmask_"), "mask_type"
    )


def policy_type(policy_col: str = "policy_name") -> Column:
    """Extract the mask type suffix from a generated policy name, or null for other policies."""
    return nullif(regexp_extract(policy_col, _POLICY_SUFFIX_PATTERN, 2), lit(""))


def policy_project(policy_col: str = "policy_name") -> Column:
    """Extract the project prefix from a generated policy name."""
    return regexp_replace(policy_col, _POLICY_SUFFIX_PATTERN, "")


def retyped_policy(policy_col: str = "policy_name") -> Column:
    """Replace the type suffix of a generated policy name with the row's `mask_type`."""
    return concat(regexp_replace(policy_col, _POLICY_SUFFIX_PATTERN, "$1"), "mask_type")


def is_unmask_policy(policy_col: str = "policy_name") -> Column:
    """Check for an unmask policy. All others, including manually created ones, count as masks."""
    return col(policy_col).contains("_unmask_")
