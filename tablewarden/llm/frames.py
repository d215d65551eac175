"""DataFrame helpers for the text operators: batched Arrow UDFs, null-safe joins and staging."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewarden.llm.arrays import iter_batch_slices
from tablewarden.session import session_defaults
from tablewarden.storage.scratch import Materializer, Staging

# Per-word arrays use about 20x the memory of their source text, so keep batches small.
BATCH_SIZE = 2**20


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], pa.StructArray],
    schema: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing existing columns with the same names.

    `batch_fn` computes them from batches of the `source` column. A batch holds at most `BATCH_SIZE`
    text bytes or list elements, unless it is a single larger value. Other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(values.type)
                else pc.binary_length
            )
            for batch_slice in iter_batch_slices(
                length_fn(values).fill_null(0).to_numpy(), BATCH_SIZE
            ):
                yield batch_fn(values[batch_slice]).cast(arrow_type)

    # If deterministic, the UDF would run twice: once for a filter on its result and again after it.
    batch_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = _temp_column_name()
    result_df = df.withColumn(result_col, batch_udf(source))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def left_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join `left_df` to `right_df`, treating null join keys as equal.

    `on` maps each key column of `right_df` to an expression on `left_df`. The non-key columns of
    `right_df` are added, replacing any with the same names, and are null for unmatched rows.
    """
    key_col = _temp_column_name()
    value_col = _temp_column_name()
    added_columns = [name for name in right_df.columns if name not in on]
    keyed_df = left_df.withColumn(
        key_col, struct(*(column.alias(name) for name, column in on.items()))
    )
    lookup_df = right_df.select(
        struct(*on).alias(key_col), struct(*added_columns).alias(value_col)
    )
    joined_df = keyed_df.join(lookup_df, key_col, "left")
    return joined_df.withColumns(
        {name: col(value_col)[name] for name in added_columns}
    ).drop(key_col, value_col)


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"


@contextmanager
def staging_workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages a DataFrame in the shared directory until the context exits.

    Each step's shuffle files are deleted as soon as its output is staged, so an operator's peak
    shuffle disk usage is that of its largest step rather than the sum of all steps.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_defaults(spark, cleanup_conf), Staging(spark) as staging:
        yield staging.keep
