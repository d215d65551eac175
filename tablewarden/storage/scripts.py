"""Scripts to run on the warehouse: per-project text files and a table of per-build scripts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat, lit, struct, when

from tablewarden.keys import PROJECT_KEY
from tablewarden.operators.ordering import (
    number_sorted_rows,
    range_partition_with_position,
)
from tablewarden.operators.skew import range_partition_and_sort
from tablewarden.storage.text_folders import save_lines
from tablewarden.storage.versioned import VersionedFolder, VersionedTable

# Removals run before additions: REVOKE ALL after GRANT SELECT would undo the grant.
PHASES = ("revoke", "grant", "create", "detach", "attach", "error")


def phase_order() -> Column:
    """Return the sort position of the row's `phase` within a script."""
    return array_position(lit(list(PHASES)), col("phase"))


class Scripts(VersionedFolder):
    """One SQL script per `key`, in folders such as `project_name=<name>`, one statement per line.

    Statements are sorted by phase, then by `order`. A long script is split across several files,
    so that no single task has to write all of it. The file names sort in execution order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = PROJECT_KEY,
        order: Sequence[str | Column] = ("statement",),
    ) -> None:
        super().__init__(spark, path)
        self._key, self._order = key, order

    def write(self, plan: DataFrame) -> str:
        """Write rows with the key columns, `phase` and `statement`, and return the output folder.

        Errors are written as SQL comments, so that every script can be executed as is.
        """
        self._write_lines(
            range_partition_and_sort(plan, *self._key, phase_order(), *self._order)
        )
        return self.location()

    def write_numbered(self, plan: DataFrame) -> DataFrame:
        """Like `write`, but return the rows with their line number in `seq`. Sorts only once."""
        partitioned_df = range_partition_with_position(
            plan, self._key, [phase_order(), *self._order]
        )
        # The writer sorts by the partition columns unless it knows the rows are already sorted.
        self._write_lines(partitioned_df.sortWithinPartitions(*self._key, "_place"))
        return number_sorted_rows(partitioned_df, self._key, "seq")

    def _write_lines(self, sorted_df: DataFrame) -> None:
        comment_prefix = when(col("phase") == "error", "-- error: ").otherwise("")
        lines = sorted_df.select(
            *self._key, concat(comment_prefix, "statement").alias("line")
        )
        self._commit(partial(save_lines, lines, self._key), True, "scripts")

    def location(self) -> str:
        """Return the folder that contains the latest scripts."""
        return self.newest().path


class BuildScripts(VersionedTable):
    """Stores the scripts of many builds in one table to avoid the small files problem.

    Each row is a statement of the build `run_id`. Where the order of a build's statements matters,
    the `line_order` column is the sort key.
    """

    @staticmethod
    def lines(statements: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Return `statements` as script lines, clustered by `run_id` for cheap per-build reads."""
        clustered_df = statements.sortWithinPartitions("run_id", *order)
        return (
            clustered_df.withColumn("line_order", struct(*order))
            if order
            else clustered_df
        )

    def script(self, run_id: int) -> DataFrame:
        """Return the statements of one build in execution order."""
        statements = self.read().where(
            (col("run_id") == run_id) & col("statement").isNotNull()
        )
        sort_columns = [
            name for name in ("line_order", "statement") if name in statements.columns
        ]
        return statements.orderBy(*sort_columns).select("statement")
