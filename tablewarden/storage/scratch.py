"""Intermediate results, kept in the folder that `spark.checkpoint.dir` names.

That folder is shared by all executors, so whatever is kept there outlives the loss of any of them.
"""

import re
import tempfile
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import MissingCheckpointFolderError
from tablewarden.storage import files

# A function that materializes a DataFrame for reuse: `checkpoint` or `Staging.keep`.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|Window)\b", re.MULTILINE
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local mode defaults to a temp folder."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise MissingCheckpointFolderError(
                "set spark.checkpoint.dir to a shared folder"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tablewarden-")
        )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint folder."""
    return files.qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage, for results that are reused or iterated on."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_if_shuffled(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` for reuse if the plan requires a shuffle; otherwise return them unchanged."""
    analyzed_plan = rows._jdf.queryExecution().analyzed().toString()
    return checkpoint(rows) if _SHUFFLE_OPERATOR_PATTERN.search(analyzed_plan) else rows


class Staging:
    """A staging area for a job's temporary tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_scratch_folder(self._spark, self._folder)

    def keep(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` to Parquet and read them back, so that later steps do not recompute them.

        Filters on the `partition_by` columns then benefit from partition pruning.
        """
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by))
        return self._spark.read.schema(rows.schema).parquet(path)
