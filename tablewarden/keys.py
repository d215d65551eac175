"""Key columns shared by all joins and aggregations."""

PROJECT_KEY = ("project_name",)
NODE_KEY = ("project_name", "unique_id")
IDENTITY_KEY = ("identity_type", "identity_name")
GRANTEE_KEY = ("grantee_type", "grantee")

SCHEMA_KEY = ("database_name", "schema_name")

# Projects identify a table by `model_name`; the warehouse catalogues use `table_name`.
TABLE_KEY = (*SCHEMA_KEY, "model_name")
COLUMN_KEY = (*TABLE_KEY, "column_name")
CATALOG_TABLE_KEY = (*SCHEMA_KEY, "table_name")
CATALOG_COLUMN_KEY = (*CATALOG_TABLE_KEY, "column_name")

PROJECT_DATABASE_KEY = ("project_name", "database_name")
PROJECT_TABLE_KEY = ("project_name", *TABLE_KEY)

# A fully qualified table name: (database, schema, table).
TableName = tuple[str, str, str]
