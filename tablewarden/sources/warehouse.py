"""Read warehouse tables exported to one folder as `<name>.parquet` files or folders."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tablewarden.sources.schemas import SCHEMAS, create_empty_df
from tablewarden.storage import files

# Caps the micro-batch size, so that a stream processes a backlog in resumable steps.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(path)


class TableSource(Protocol):
    """A source of tables for read-only jobs: a `Warehouse` or a `GovernanceStore`."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...


class Warehouse:
    """Reads tables by name: `Warehouse(spark, folder)["identities"]`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist.

        State tables, for example, do not exist before the first run.
        """
        if files.exists(self.spark, self._path(name)):
            return self[name]
        return create_empty_df(self.spark, SCHEMAS[name])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table's files as a stream."""
        # A file stream requires a folder or a glob; using a glob lets the path be a single file.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return read_file_stream(
            self.spark, glob_pattern, SCHEMAS[name], max_files_per_trigger
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
