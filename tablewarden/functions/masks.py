"""Type-preserving masks implemented as native column expressions.

Text and integer keys are hashed with nulls preserved, so joins and grouping behave the same on
masked and raw tables. All other types are replaced with a constant, including their nulls.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    md5,
    parse_json,
    pmod,
    substring_index,
    trunc,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from tablewarden.errors import MaskPolicyError
from tablewarden.functions.hashing import fnv1a_64, murmur3_32
from tablewarden.functions.mask_types import MASK_TYPES, resolve_mask_type

Mask = Callable[[Column], Column]

# Hash function and its Spark input type for each hashed mask type.
_HASH_MASKS = {
    "varchar": (md5, "string"),
    "int": (murmur3_32, "int"),
    "bigint": (fnv1a_64, "bigint"),
}

# Replacement value for each mask type that is not hashed.
_CONSTANT_MASKS = {
    "char": "***",
    "smallint": -999,
    "decimal": -999,
    "real": -999,
    "double_precision": -999,
    "date": "0001-01-01",
    "timestamp": "0001-01-01 00:00:00",
    "timestamptz": "0001-01-01 00:00:00+00:00",
    "time": "00:00:00",
    "timetz": "00:00:00",
    "boolean": False,
    "super": '{"*": "*"}',
}

_MASK_TYPE_BY_SPARK_TYPE = {
    StringType: "varchar",
    VarcharType: "varchar",
    ByteType: "smallint",
    ShortType: "smallint",
    IntegerType: "int",
    LongType: "bigint",
    DecimalType: "decimal",
    FloatType: "real",
    DoubleType: "double_precision",
    DateType: "date",
    TimestampNTZType: "timestamp",
    TimestampType: "timestamptz",
    TimeType: "time",
    BooleanType: "boolean",
    VariantType: "super",
}
_TEXT_MAP = "map<string,string>"

# Spark reads a char(n) column as a string and stores its declared type under this metadata key.
CHAR_TYPE_METADATA = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class ColumnType:
    """A column's Spark data type, mask type (None if unsupported) and declared width."""

    stored: DataType
    mask_type: str | None
    width: int | None = None

    @classmethod
    def of(cls, field: StructField, declared_type: str | None = None) -> "ColumnType":
        """Resolve the type of `field`, using the warehouse's `declared_type` to disambiguate.

        For example, fixed-width text, times of day and JSON documents are all read as strings.
        """
        declared_type = declared_type or field.metadata.get(CHAR_TYPE_METADATA)
        if declared_type:
            width_match = re.search(r"\(\s*(\d+)", declared_type)
            return cls(
                field.dataType,
                resolve_mask_type(declared_type),
                width_match and int(width_match[1]),
            )
        if field.dataType.simpleString() == _TEXT_MAP:
            return cls(field.dataType, "super")
        return cls(field.dataType, _MASK_TYPE_BY_SPARK_TYPE.get(type(field.dataType)))


def builtin_mask(value: Column, column_type: ColumnType) -> Column:
    """Apply the built-in mask for `column_type`. Results that cannot be cast to it become null."""
    mask_type = column_type.mask_type
    spark_type = column_type.stored
    if mask_type in _HASH_MASKS:
        hash_func, input_type = _HASH_MASKS[mask_type]
        return hash_func(value.try_cast(input_type)).try_cast(spark_type)
    constant = _CONSTANT_MASKS[mask_type]
    if mask_type == "char":
        return lit(constant[: column_type.width or 1])
    if isinstance(spark_type, VariantType):
        return parse_json(lit(constant))
    if isinstance(spark_type, (MapType, StructType, ArrayType)):
        return from_json(lit(constant), spark_type)
    return lit(constant).try_cast(spark_type)


class MaskRegistry:
    """Registry of user-defined masking policies, keyed by name. Built-in masks are unaffected.

    >>> registry = MaskRegistry().register("year_only", "date", lambda day: F.trunc(day, "year"))
    """

    def __init__(self) -> None:
        self._policies: dict[str, tuple[str, Mask]] = {}

    def register(self, name: str, input_type: str, mask: Mask) -> "MaskRegistry":
        """Register a policy for columns of `input_type`, a mask type or a warehouse type name."""
        mask_type = (
            input_type if input_type in MASK_TYPES else resolve_mask_type(input_type)
        )
        if mask_type is None:
            raise MaskPolicyError(
                f"policy {name!r} has the unknown input type {input_type!r}"
            )
        if name in self._policies:
            raise MaskPolicyError(f"policy {name!r} is registered already")
        self._policies[name] = (mask_type, mask)
        return self

    def mask(self, name: str, value: Column, column_type: ColumnType) -> Column:
        """Apply the named policy. Results that cannot be cast to the column's type become null."""
        if name not in self._policies:
            raise MaskPolicyError(f"no policy named {name!r} is registered")
        mask_type, mask = self._policies[name]
        if mask_type != column_type.mask_type:
            actual_type = column_type.mask_type or column_type.stored.simpleString()
            raise MaskPolicyError(
                f"policy {name!r} masks {mask_type} columns, not {actual_type}"
            )
        return mask(value).try_cast(column_type.stored)


def email_domain_only(address: Column) -> Column:
    """Mask an email address up to its last '@', or entirely if it contains no '@'."""
    masked_address = concat(lit("***@"), substring_index(address, "@", -1))
    return when(address.contains("@"), masked_address).when(address.isNotNull(), "***")


def year_only(day: Column) -> Column:
    """Truncate a date to 1 January of its year."""
    return trunc(day, "year")


def amount_band(width: int) -> Mask:
    """Return a mask that rounds an amount down to the nearest multiple of `width`."""
    return lambda amount: amount - pmod(amount, lit(width))
