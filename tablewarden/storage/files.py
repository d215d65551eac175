"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from functools import cache, reduce

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@cache
def _get_jvm_class(context: SparkContext, name: str):
    """Look up a JVM class. Cached because each part of the name costs a Py4J call."""
    return reduce(getattr, name.split("."), context._jvm)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a JVM array to strings in bulk, avoiding a Py4J call per element."""
    wrapped = _get_jvm_class(spark.sparkContext, "scala.Predef").genericWrapArray(
        java_array
    )
    return list(filter(None, wrapped.mkString("\0").split("\0")))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names from one listing of `folder`, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    to_paths = _get_jvm_class(
        spark.sparkContext, "org.apache.hadoop.fs.FileUtil"
    ).stat2Paths
    paths = _java_array_to_strings(spark, to_paths(file_system.listStatus(hadoop_path)))
    return sorted(path.rpartition("/")[2] for path in paths)


def list_input_file_names(rows: DataFrame) -> list[str]:
    """Return the names of the input files that Spark listed for `rows`, including empty files."""
    return [
        path.rpartition("/")[2]
        for path in _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())
    ]


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files and checkpoints of `rows` without running a job."""
    total_bytes = 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        if node_name == "LogicalRelation":
            total_bytes += leaf.relation().sizeInBytes()
        elif (
            node_name == "LogicalRDD"
            and (checkpoint_path := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            file_system, hadoop_path = _get_filesystem_and_path(
                rows.sparkSession, checkpoint_path.get()
            )
            total_bytes += file_system.getContentSummary(hadoop_path).getLength()
    # A source of unknown size reports Long.MaxValue.
    return total_bytes if total_bytes < 2**62 else 0


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on a uniquely named folder the caller just created."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
