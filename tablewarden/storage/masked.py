"""Masking metadata stored with masked copies, so that later runs can detect mask changes."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewarden.errors import ExposedVersionsError
from tablewarden.operators.column_masks import TableMasks, column
from tablewarden.storage.versioned import VersionedTable

# Parquet column metadata key indicating that the column was masked before it was written.
_MASKED_METADATA_KEY = "tablewarden.masked"


def mask_for_storage(df: DataFrame, masks: TableMasks) -> DataFrame:
    """Apply `masks` to `df` and flag the masked columns in their metadata."""
    return mark_masked(masks.apply(df), masks)


def mark_masked(df: DataFrame, masks: TableMasks) -> DataFrame:
    """Flag the columns covered by `masks` in their metadata. `df` must already be masked."""
    columns = (
        (
            column(field.name).alias(
                field.name, metadata=field.metadata | {_MASKED_METADATA_KEY: True}
            )
            if field.name in masks.masks
            else column(field.name)
        )
        for field in df.schema
    )
    return df.select(*columns)


def find_unmasked_columns(stored_schema: StructType, masks: TableMasks) -> list[str]:
    """Return the columns that are covered by `masks` but were stored unmasked."""
    return [
        f.name
        for f in stored_schema
        if f.name in masks.masks and _MASKED_METADATA_KEY not in f.metadata
    ]


def check_no_exposed_versions(masks: TableMasks, table: VersionedTable) -> None:
    """Raise `ExposedVersionsError` if an earlier version has unmasked columns that `masks` cover.

    Only versions whose label lacks the digest of these masks are read. An incomplete version
    that cannot be read is treated as exposed.
    """

    def is_exposed(path: str) -> bool:
        try:
            return bool(
                find_unmasked_columns(table.spark.read.parquet(path).schema, masks)
            )
        except AnalysisException:
            return True

    candidate_paths = (
        version.path
        for version in table.attempts()
        if masks.digest() not in version.label
    )
    if exposed_paths := list(filter(is_exposed, candidate_paths)):
        raise ExposedVersionsError(exposed_paths)
