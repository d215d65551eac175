"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tablewarden.llm.frames import left_join_null_safe, staging_workspace
from tablewarden.llm.words import WHITE_SPACE
from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import checkpoint

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove shared lines from `text` and add the `n_lines` and `n_dropped` columns.

    Lines are normalized for comparison by trimming whitespace and lowercasing A-Z. A normalized
    line with at least `min_length` characters that occurs in at least `min_documents` documents is
    kept only in the document with the largest `doc_id`. Lines are shuffled as 128-bit hashes; full
    texts are shuffled at most once.

    Null or empty text counts as one empty line and is unchanged. Rows with the same `doc_id` count
    as one document, and all are returned. A row with a null `doc_id` does not count towards
    `min_documents`, but its shared lines are still removed. Other columns are preserved unless an
    output column has the same name.
    """
    row_key = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    with staging_workspace(documents.sparkSession) as materialize:
        lines_df = materialize(_hash_lines(documents, row_key, min_length))
        shared_df = (
            lines_df.groupBy(*_LINE_HASH_COLUMNS)
            .agg(
                count_distinct("doc_id").alias("holders"),
                F.max("doc_id").alias("keeper"),
            )
            .where(col("holders") >= min_documents)
        )
        duplicates_df = (
            skew_join(lines_df, shared_df, _LINE_HASH_COLUMNS)
            .where(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy(*row_key)
            .agg(collect_set("position").alias("positions"))
        )
        duplicates_df = checkpoint(materialize(duplicates_df))
    return _reassemble(documents, duplicates_df, row_key)


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(
    documents: DataFrame, row_key: dict[str, Column], min_length: int
) -> DataFrame:
    keyed_df = documents.select(
        *(key.alias(name) for name, key in row_key.items()), "text"
    )
    line = col("line")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        keyed_df.select(
            *row_key, posexplode(_split_lines("text")).alias("position", "line")
        )
        .withColumn("line", btrim(line, lit(WHITE_SPACE)))
        .where(length(line) >= min_length)
        .withColumn("line", lowercased)
        .select(
            *row_key,
            "position",
            *(xxhash64(lit(name), line).alias(name) for name in _LINE_HASH_COLUMNS)
        )
    )


def _reassemble(
    documents: DataFrame, duplicates_df: DataFrame, row_key: dict[str, Column]
) -> DataFrame:
    packed_df = documents.select("doc_id", "text", struct("*").alias("row"))
    lines = col("lines")
    drop_positions = col("positions")
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    deduped_text = array_join(
        transform(keep_positions, lambda position: lines[position]), "\n"
    )
    output_columns = {name: col("row")[name] for name in documents.columns} | {
        "text": when(drop_positions.isNull(), col("row.text")).otherwise(deduped_text),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
    }
    joined_df = left_join_null_safe(packed_df, duplicates_df, row_key).withColumn(
        "lines", _split_lines("row.text")
    )
    return joined_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )
