"""The declared schemas of the input tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

MASKED_COLUMNS_TYPE = (
    "array<struct<column_name: string, "
    "users_with_access: array<string>, roles_with_access: array<string>>>"
)

BUILT_TABLE_SCHEMA = (
    "project_name string, database_name string, schema_name string, model_name string, "
    "materialization string"
)

REQUEST_HEADER_SCHEMA = (
    "request_id bigint, project_name string, requested_at timestamp_ntz, "
    "with_access boolean, with_masking boolean, database_override string"
)

SCHEMAS = {
    "configure_requests": (
        f"{REQUEST_HEADER_SCHEMA}, manifest_json string, access_yaml string, masking_yaml string"
    ),
    "manifest_nodes": (
        "unique_id string, project_name string, adapter_type string, package_name string, "
        "database_name string, schema_name string, model_name string, materialization string, "
        "file_path string, depends_on array<string>"
    ),
    "access_rules": (
        "rule_id bigint, project_name string, database_name string, identity_type string, "
        "identity_name string, rule_path string, access_level string"
    ),
    "masking_rules": (
        f"entry_id bigint, project_name string, model_name string, masked_columns {MASKED_COLUMNS_TYPE}"
    ),
    "identities": (
        "identity_name string, identity_type string, "
        "member_of array<struct<identity_type: string, identity_name: string>>"
    ),
    "catalog_columns": (
        "database_name string, schema_name string, table_name string, table_type string, "
        "column_name string, data_type string"
    ),
    "attached_policies": (
        "database_name string, schema_name string, table_name string, input_columns string, "
        "grantee string, grantee_type string, policy_name string, priority int"
    ),
    "policy_registry": "policy_name string, database_name string",
    "access_state": (
        f"{BUILT_TABLE_SCHEMA}, identity_type string, identity_name string, grants string, "
        "revokes string, created_timestamp timestamp_ntz"
    ),
    "masking_state": f"{BUILT_TABLE_SCHEMA}, masking_config string, created_timestamp timestamp_ntz",
    "model_runs": (
        f"run_id bigint, {BUILT_TABLE_SCHEMA}, full_refresh boolean, finished_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "payslips": (
        "payslip_id bigint, revision int, employer_id bigint, person_id bigint, badge_no int, "
        "full_name string, email string, country_code string, pay_grade smallint, "
        "gross_pay decimal(12,2), tax_rate decimal(4,2), ytd_cents bigint, hours_worked float, "
        "bonus_factor double, birth_date date, shift_start string, issued_at timestamp_ntz, "
        "received_at timestamp_ltz, is_contractor boolean, details string, signature binary, "
        "home_address struct<street: string, town: string>, allowances array<string>, "
        "remark string, opened_by string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "granted_privileges": (
        "database_name string, schema_name string, table_name string, identity_type string, "
        "identity_name string, privilege string, grantor string"
    ),
}

# Warehouse types of the governed columns that Parquet stores as plain strings.
DECLARED_TYPES = {
    "payslips": {"country_code": "char(2)", "shift_start": "time", "details": "super"},
    "events": {"props": "super"},
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema`, dropping extra columns and filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in existing_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in StructType.fromDDL(schema)
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema)


def literal_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from a few rows of strings, numbers and booleans."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return from_json(lit(rows_json), ArrayType(row_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )
