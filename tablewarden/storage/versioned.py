"""Versioned outputs with atomic commits on plain files.

Every write goes to a new subfolder, a *version*, which is committed once its success marker is
written. Readers therefore see either the old or the new content, an interrupted job leaves the old
content readable, and a job can read the table that it replaces. A version may have a label, such
as a run time or a batch number, which lets a restarted job identify work it has already committed.

Nothing is overwritten or deleted; versions before the latest full snapshot may be removed manually
once no job reads them. Each output supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewarden.storage import files

MERGE_NUMBER = "merge_number"
COMPLETION_MARKER = "_SUCCESS"
_COMPACTED_LABEL = "compacted"
_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(whole|added)-([\w .-]+)")


def save_with_success_marker(writer: DataFrameWriter, path: str) -> None:
    """Save to the new folder `path` with a success marker, even if the session disables markers."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


class Version(NamedTuple):
    """A single write: a full snapshot if `whole`, otherwise rows appended to earlier versions."""

    path: str
    number: int
    whole: bool
    label: str


class VersionedFolder:
    """A folder of numbered versions, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._newest_first(), None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.newest() is not None

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(
            self._is_complete(version)
            for version in self.attempts()
            if version.label == label
        )

    def attempts(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
        )
        return [
            Version(
                f"{self.path}/{match[0]}", int(match[1]), match[2] == "whole", match[3]
            )
            for match in matches
            if match
        ]

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{COMPLETION_MARKER}")

    def _newest_first(self) -> Iterator[Version]:
        return filter(self._is_complete, reversed(self.attempts()))

    def _next_number(self) -> int:
        return max((version.number for version in self.attempts()), default=0) + 1

    def _commit(
        self, save: Callable[[str], None], is_snapshot: bool, label: str
    ) -> None:
        name = (
            f"{self._next_number():010d}-{'whole' if is_snapshot else 'added'}-{label}"
        )
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"the label {label!r} cannot be part of a folder name")
        save(f"{self.path}/{name}")


class VersionedTable(VersionedFolder):
    """A Parquet table with atomic replace and append.

    Args:
        initial: returns the table's contents until it is first written.
        schema: the read schema, regardless of the files' columns. Defaults to the last one written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Callable[[], DataFrame] | None = None,
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._initial = initial
        self._declared_schema = schema
        self._written_schema = None

    def read(self) -> DataFrame:
        """Read the table's current contents; later writes do not affect the result."""
        live_versions = self._live_versions()
        if live_versions:
            return self._read_versions(live_versions)
        if self._initial is None:
            raise FileNotFoundError(f"no completed version in {self.path}")
        return self._initial()

    def replace(self, df: DataFrame, label: str = "write") -> DataFrame:
        """Replace the table with `df`, regardless of its previous schema, and read it back."""
        self._write(df, True, label)
        return self.read()

    def append(self, df: DataFrame, label: str = "write") -> None:
        """Append `df` without rewriting previously stored rows."""
        if self._initial is not None and not self.exists():
            self._write(self._initial().unionByName(df), True, label)
        else:
            self._write(df, False, label)

    def is_stored_as_declared(self) -> bool:
        """Return whether a latest version exists and has exactly the declared column names."""
        latest_version = self.newest()
        if latest_version is None:
            return False
        declared_columns = set(StructType.fromDDL(self._declared_schema).names)
        mismatched_columns = declared_columns.symmetric_difference(
            self.spark.read.parquet(latest_version.path).columns
        )
        return mismatched_columns <= {MERGE_NUMBER}

    def _write(self, df: DataFrame, is_snapshot: bool, label: str) -> None:
        self._commit(
            partial(save_with_success_marker, df.write.format("parquet")),
            is_snapshot,
            label,
        )
        self._written_schema = df.schema

    def _live_versions(self) -> list[Version]:
        """Return the latest full snapshot and the versions appended since, oldest first."""
        live_versions = []
        for version in self._newest_first():
            live_versions.append(version)
            if version.whole:
                break
        return live_versions[::-1]

    def _read_versions(self, versions: list[Version]) -> DataFrame:
        schema = self._declared_schema or self._written_schema
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(version.path for version in versions))


class MergedTable(VersionedTable):
    """A keyed merge-on-read table, where merging a batch writes only that batch.

    A merge appends its rows with an increasing `MERGE_NUMBER`, and `resolve` selects the current
    rows at read time. Every `compact_after` merges, those rows are compacted into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame],
        initial: Callable[[], DataFrame] | None = None,
        schema: str | None = None,
        compact_after: int = 32,
    ) -> None:
        super().__init__(
            spark, path, initial, schema and f"{schema}, {MERGE_NUMBER} int"
        )
        self._resolve = resolve
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the current rows, with all merges resolved."""
        return super().read().drop(MERGE_NUMBER)

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge `df` atomically, unless a merge with this label has already been committed."""
        if self.has(label):
            return
        self.append(df.withColumn(MERGE_NUMBER, lit(self._next_number())), label)
        if len(self._live_versions()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a full snapshot, so that reads become a plain scan."""
        live_versions = self._live_versions()
        if live_versions and not live_versions[-1].whole:
            self._write(self._read_versions(live_versions), True, _COMPACTED_LABEL)

    def last_change(self) -> str | None:
        """Return the label of the latest commit other than a compaction, or None if there is none."""
        labels = (version.label for version in self._newest_first())
        return next((label for label in labels if label != _COMPACTED_LABEL), None)

    def _read_versions(self, versions: list[Version]) -> DataFrame:
        stored_df = super()._read_versions(versions)
        return stored_df if versions[-1].whole else self._resolve(stored_df)
