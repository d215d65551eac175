"""Tests for building catalog tables from the Spark catalog and separate identity lists."""

from tablewarden.operators.catalog import get_column_mask_types
from tablewarden.sources.spark_catalog import combine_identities, describe_tables
from tests.support import create_df, collect_sorted_tuples


def test_describe_tables_uses_warehouse_type_names(spark):
    columns_ddl = (
        "name STRING, code CHAR(2), load FLOAT, seen TIMESTAMP_LTZ, photo BINARY"
    )
    spark.sql(f"CREATE TABLE desks ({columns_ddl}) USING parquet")
    spark.sql("CREATE VIEW desk_names AS SELECT name FROM desks")
    catalog_df = describe_tables(spark, ["desks", "desk_names"])

    table_types = set(
        collect_sorted_tuples(catalog_df, "schema_name", "table_name", "table_type")
    )
    assert table_types == {
        ("default", "desks", "BASE TABLE"),
        ("default", "desk_names", "VIEW"),
    }
    assert dict(
        collect_sorted_tuples(
            get_column_mask_types(catalog_df), "column_name", "mask_type"
        )
    ) == {
        "name": "varchar",
        "code": "char",
        "load": "real",
        "seen": "timestamptz",
        "photo": None,
    }


def test_combine_identities_unions_users_roles_and_groups(spark):
    users_df = create_df(spark, [("ann", None, [("role", "hr")])], "identities")
    names_df = create_df(spark, [("hr",)], "identity_name string")
    assert collect_sorted_tuples(combine_identities(users_df, names_df, names_df)) == [
        ("ann", "user", [{"identity_type": "role", "identity_name": "hr"}]),
        ("hr", "group", None),
        ("hr", "role", None),
    ]
