"""Mask columns of a batch or streaming DataFrame in one projection, with no shuffle or Python UDF."""

import logging
from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from tablewarden.errors import MaskPolicyError, UnsupportedColumnTypeError
from tablewarden.functions.masks import ColumnType, MaskRegistry, builtin_mask
from tablewarden.sources.schemas import create_literal_df

log = logging.getLogger(__name__)

OnUnsupported = Literal["raise", "null", "skip"]


def column(name: str) -> Column:
    """Return a top-level column by name, escaping any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def get_maskable_columns(schema: StructType) -> list[str]:
    """Return the names of the columns whose type has a built-in mask."""
    return [field.name for field in schema if ColumnType.of(field).mask_type]


class MaskOutcome(NamedTuple):
    """Masking result for a requested column: 'masked', 'blanked', 'readable' or 'missing'."""

    column_name: str
    outcome: str
    policy: str | None = None


class TableMasks:
    """Mask expressions for the requested `columns` of a table with the given `schema`.

    Name matching is exact and case-sensitive. Unknown names are only reported in `outcomes`.

    Args:
        declared_types: warehouse types for columns whose Spark type is not specific enough.
        policies: maps columns to a `registry` policy that overrides their built-in mask.
        on_unsupported: how to handle a column whose type has no mask: 'raise' an error, set it to
            'null', or 'skip' it, which leaves it unmasked.
    """

    def __init__(
        self,
        schema: StructType,
        columns: Iterable[str],
        *,
        declared_types: Mapping[str, str] | None = None,
        policies: Mapping[str, str] | None = None,
        registry: MaskRegistry | None = None,
        on_unsupported: OnUnsupported = "raise",
    ) -> None:
        if on_unsupported not in ("raise", "null", "skip"):
            raise ValueError(
                f"on_unsupported must be raise, null or skip, not {on_unsupported!r}"
            )
        if policies and registry is None:
            raise MaskPolicyError("policies need the registry that defines them")
        declared_types = declared_types or {}
        policies = policies or {}
        fields = {field.name: field for field in schema}

        self.masks: dict[str, Column] = {}
        self.outcomes: list[MaskOutcome] = []
        for name in dict.fromkeys([*columns, *policies]):
            if name not in fields:
                log.warning("column %s is listed for masking but does not exist", name)
                self.outcomes.append(MaskOutcome(name, "missing"))
                continue
            column_type = ColumnType.of(fields[name], declared_types.get(name))
            if name in policies:
                self.masks[name] = registry.mask(
                    policies[name], column(name), column_type
                )
                self.outcomes.append(MaskOutcome(name, "masked", policies[name]))
            elif column_type.mask_type:
                self.masks[name] = builtin_mask(column(name), column_type)
                self.outcomes.append(MaskOutcome(name, "masked", column_type.mask_type))
            else:
                self._handle_unsupported(name, column_type, on_unsupported)

    def _handle_unsupported(
        self, name: str, column_type: ColumnType, mode: OnUnsupported
    ) -> None:
        message = (
            f"column {name} of type {column_type.stored.simpleString()} has no mask"
        )
        if mode == "raise":
            raise UnsupportedColumnTypeError(message)
        if mode == "null":
            self.masks[name] = lit(None).cast(column_type.stored)
            self.outcomes.append(MaskOutcome(name, "blanked"))
        else:
            log.warning("%s and stays readable", message)
            self.outcomes.append(MaskOutcome(name, "readable"))

    def projection(
        self, names: Iterable[str], unless: Callable[[str], Column] | None = None
    ) -> list[Column]:
        """Return column expressions for `names`, masked except where `unless(name)` is true."""

        def project_column(name: str) -> Column:
            if name not in self.masks:
                return column(name)
            if unless is None:
                return self.masks[name].alias(name)
            # Avoid `when`: inside a branch, Spark would recompute a hash's common subexpressions.
            return array(self.masks[name], column(name))[
                unless(name).cast("int")
            ].alias(name)

        return [project_column(name) for name in names]

    def apply(self, df: DataFrame) -> DataFrame:
        """Mask `df` with no exemptions, preserving all columns, their order and their types."""
        return df.select(*self.projection(df.columns))

    def digest(self) -> str:
        """Return a short hash that changes whenever a column's mask is added, changed or removed."""
        masked_outcomes = sorted(
            outcome for outcome in self.outcomes if outcome.column_name in self.masks
        )
        return sha256(repr(list(map(tuple, masked_outcomes))).encode()).hexdigest()[:12]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return `outcomes` as a DataFrame."""
        schema = "column_name string, outcome string, policy string"
        return create_literal_df(spark, self.outcomes, schema)


def mask_columns(df: DataFrame, columns: Iterable[str], **options) -> DataFrame:
    """Mask `columns` in a batch or streaming DataFrame. `options` are passed to `TableMasks`."""
    return TableMasks(df.schema, columns, **options).apply(df)
