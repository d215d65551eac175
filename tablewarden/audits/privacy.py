"""Reports on data leakage and re-identification risk in masked tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
    VariantType,
)

from tablewarden.operators.column_masks import TableMasks, column
from tablewarden.sources.schemas import create_literal_df


def mask_leak_audit(df: DataFrame, masks: TableMasks) -> DataFrame:
    """Return the number of unchanged values and exact distinct counts for each masked column.

    All columns are audited in one scan. Each aggregation reduces the data before the next, so a
    constant mask, which maps every row to the same value, does not create a hot key.
    """
    column_names = list(masks.masks)
    raw_and_masked = df.select(
        *(
            column(name).alias(f"raw_{index}")
            for index, name in enumerate(column_names)
        ),
        *(
            masks.masks[name].alias(f"masked_{index}")
            for index, name in enumerate(column_names)
        ),
    )
    value_structs = (
        struct(
            lit(index).alias("place"),
            _as_text(f"raw_{index}", df.schema[name].dataType).alias("raw"),
            _as_text(f"masked_{index}", df.schema[name].dataType).alias("masked"),
        )
        for index, name in enumerate(column_names)
    )
    counts = (
        raw_and_masked.select(inline(array(*value_structs)))
        .groupBy("place", "raw", "masked")
        .agg(count("raw").alias("filled"))
        .groupBy("place", "masked")
        .agg(
            F.sum("filled").alias("filled_rows"),
            expr("sum(if(raw = masked, filled, 0)) AS unchanged_rows"),
            count("raw").alias("raw_distinct"),
        )
        .groupBy("place")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.sum("unchanged_rows").alias("unchanged_rows"),
            F.sum("raw_distinct").alias("raw_distinct"),
            count("masked").alias("masked_distinct"),
        )
    )
    audited_columns = create_literal_df(
        df.sparkSession, enumerate(column_names), "place int, column_name string"
    )
    return audited_columns.join(counts, "place", "left").drop("place").fillna(0)


def _as_text(column_name: str, data_type: DataType) -> Column:
    """Convert values to short strings that are equal if and only if the original values are equal."""
    value = col(column_name)
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    elif isinstance(data_type, TimestampType):
        value = unix_micros(value)
    elif isinstance(data_type, BinaryType):
        value = F.hex(value)
    elif isinstance(data_type, (StructType, ArrayType, MapType, VariantType)):
        value = to_json(value)
    text = value.cast("string")
    # A SHA-256 hex digest has 64 characters, so it cannot collide with a shorter, unhashed string.
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))


def k_anonymity_violations(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    person: str,
    record: str,
    min_persons: int = 5,
) -> DataFrame:
    """Find combinations of `quasi_identifiers` values shared by fewer than `min_persons` people.

    These groups allow re-identification even when the `person` column is pseudonymized. Each row
    includes `person_count` and `record_count`, the number of distinct `record` values.
    """
    record_with_person = when(col(person).isNotNull(), col(record))
    return (
        df.groupBy(*quasi_identifiers)
        .agg(
            count_distinct(person).alias("person_count"),
            count_distinct(record_with_person).alias("record_count"),
        )
        .where(col("person_count").between(1, min_persons - 1))
    )
