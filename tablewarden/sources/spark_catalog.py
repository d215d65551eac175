"""Build catalog tables from the Spark catalog or from separate exports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from tablewarden.functions.masks import CHAR_TYPE_METADATA
from tablewarden.sources.schemas import SCHEMAS, conform_to_schema

# Only the types whose names differ between Spark and the warehouse.
_SPARK_TO_WAREHOUSE_TYPES = {
    "string": "varchar",
    "tinyint": "smallint",
    "float": "real",
    "double": "double precision",
    "timestamp": "timestamptz",
    "timestamp_ntz": "timestamp",
    "variant": "super",
}


def _get_declared_type(field: StructField) -> str:
    type_name = field.metadata.get(CHAR_TYPE_METADATA) or field.dataType.simpleString()
    return _SPARK_TO_WAREHOUSE_TYPES.get(type_name, type_name)


def describe_tables(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return `catalog_columns` rows for the given tables and views in the session catalog."""
    rows = []
    for name in table_names:
        table = spark.catalog.getTable(name)
        table_type = "VIEW" if table.tableType == "VIEW" else "BASE TABLE"
        table_info = (table.catalog, table.database, table.name, table_type)
        rows += [
            (*table_info, field.name, _get_declared_type(field))
            for field in spark.table(name).schema
        ]
    return spark.createDataFrame(rows, SCHEMAS["catalog_columns"])


def combine_identities(
    users: DataFrame, roles: DataFrame, groups: DataFrame
) -> DataFrame:
    """Union the inputs into `identities` rows. Each has `identity_name` and optionally `member_of`."""
    identity_dfs = (
        conform_to_schema(
            df.withColumn("identity_type", lit(identity_type)), SCHEMAS["identities"]
        )
        for identity_type, df in (("user", users), ("role", roles), ("group", groups))
    )
    return reduce(DataFrame.unionByName, identity_dfs)
