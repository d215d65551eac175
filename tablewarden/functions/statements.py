"""Column expressions that render warehouse SQL statements from each row's values."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    upper,
    when,
)

from tablewarden.functions.levels import LEVEL_PRIVILEGES
from tablewarden.functions.mask_types import PUBLIC_PRIORITY

# Warehouse input type and SQL masking expression for each mask type.
POLICY_DEFINITIONS = {
    "varchar": ("varchar(max)", "MD5(_input)"),
    "char": ("char", "'***'::char"),
    "smallint": ("smallint", "-999::smallint"),
    "int": ("int", "MURMUR3_32_HASH(_input)"),
    "bigint": ("bigint", "FNV_HASH(_input)"),
    "decimal": ("decimal", "-999.0::decimal"),
    "real": ("real", "-999::real"),
    "double_precision": ("double precision", "-999.0::double precision"),
    "date": ("date", "'0001-01-01'::date"),
    "timestamp": ("timestamp", "'0001-01-01 00:00:00'::timestamp"),
    "timestamptz": ("timestamptz", "'0001-01-01 00:00:00'::timestamptz"),
    "time": ("time", "'00:00:00'::time"),
    "timetz": ("timetz", "'00:00:00'::timetz"),
    "boolean": ("boolean", "false"),
    "super": ("super", """json_parse('{"*": "*"}')::super"""),
}

_GRANT_PATTERN = r'(?s)\AGRANT (.+?) TO ((?:ROLE |GROUP )?".*|\S+)\z'

# Prefix that identifies a schema USAGE grant.
USAGE_GRANT_PREFIX = "GRANT USAGE "


def render(template: str, **fields: Column) -> Column:
    """Fill each `{name}` placeholder from `fields`, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(fields.get(name, name))
    return concat(*parts)


def quote_identifier(col_name: str) -> Column:
    """Quote the column's value as a SQL identifier, escaping embedded quotes by doubling them."""
    return expr(f"""concat('"', replace({col_name}, '"', '""'), '"')""")


def identity_label() -> Column:
    """Format the row's identity as `type:name`."""
    return render("{identity_type}:{identity_name}")


def _format_identity() -> Column:
    keyword = "CASE identity_type WHEN 'role' THEN 'ROLE ' WHEN 'group' THEN 'GROUP ' ELSE '' END"
    return concat(expr(keyword), quote_identifier("identity_name"))


def _render_per_privilege(template: str) -> Column:
    # Build one branch per access level because Spark codegen does not support lambda functions.
    grantee = _format_identity()
    level = col("access_level")

    def render_statements(privileges: tuple[str, ...]) -> Column:
        return array(
            *(render(template, privilege=lit(name), who=grantee) for name in privileges)
        )

    return coalesce(
        *(
            when(level == name, render_statements(privileges))
            for name, privileges in LEVEL_PRIVILEGES.items()
        )
    )


def grant_statements() -> Column:
    """Render sorted GRANTs for the row's identity and `access_level` (empty if the level is invalid)."""
    table_grants = _render_per_privilege(
        "GRANT {privilege} ON {schema_name}.{model_name} TO {who};"
    )
    schema_grant = render(
        "GRANT USAGE ON SCHEMA {schema_name} TO {who};", who=_format_identity()
    )
    return coalesce(concat(table_grants, array(schema_grant)), array())


def revoke_statements() -> Column:
    """Render sorted REVOKEs for the table grants. Schema USAGE is kept, as other tables may need it."""
    table_revokes = _render_per_privilege(
        "REVOKE {privilege} ON {schema_name}.{model_name} FROM {who};"
    )
    return coalesce(table_revokes, array())


def revoke_usage_statement() -> Column:
    """Render a REVOKE USAGE statement for the row's schema and identity."""
    return render(
        "REVOKE USAGE ON SCHEMA {schema_name} FROM {who};", who=_format_identity()
    )


def revoke_all_statement() -> Column:
    """Render a REVOKE ALL statement for the row's table and identity."""
    return render(
        "REVOKE ALL ON {schema_name}.{model_name} FROM {who};", who=_format_identity()
    )


def grant_to_revoke(grant: Column) -> Column:
    """Convert a GRANT statement to the matching REVOKE, returning null for any other input."""
    return when(
        grant.rlike(_GRANT_PATTERN),
        regexp_replace(grant, _GRANT_PATTERN, "REVOKE $1 FROM $2"),
    )


def privilege_statement() -> Column:
    """Render a GRANT or REVOKE (per `phase`) on the row's table, or its schema if `model_name` is empty."""
    grantee = when(col("identity_type") == "public", "PUBLIC").otherwise(
        _format_identity()
    )
    schema_target = when(col("model_name") == "", render("SCHEMA {schema_name}"))
    return render(
        "{verb} {privilege} ON {target} {towards} {who};",
        verb=upper("phase"),
        target=schema_target.otherwise(render("{schema_name}.{model_name}")),
        towards=expr("if(phase = 'grant', 'TO', 'FROM')"),
        who=grantee,
    )


def attach_statement() -> Column:
    """Render an ATTACH MASKING POLICY statement for the row's policy, column and grantee."""
    grantee_type = col("grantee_type")
    quoted_grantee = quote_identifier("grantee")
    grantee_clause = (
        when(
            (grantee_type == "public") & (col("priority") == PUBLIC_PRIORITY), "PUBLIC"
        )
        .when(grantee_type == "public", render("PUBLIC PRIORITY {priority}"))
        .when(
            grantee_type == "role",
            render("ROLE {name} PRIORITY {priority}", name=quoted_grantee),
        )
        .otherwise(render("{name} PRIORITY {priority}", name=quoted_grantee))
    )
    return render(
        "ATTACH MASKING POLICY {policy_name} ON {schema_name}.{model_name}({column}) TO {who};",
        column=quote_identifier("column_name"),
        who=grantee_clause,
    )


def detach_statement() -> Column:
    """Render a DETACH MASKING POLICY statement for the row's policy, column and grantee."""
    quoted_grantee = quote_identifier("grantee")
    grantee_clause = (
        when(col("grantee") == "public", "public")
        .when(col("grantee_type") == "role", render("role {name}", name=quoted_grantee))
        .otherwise(quoted_grantee)
    )
    return render(
        "detach masking policy {policy_name} on {schema_name}.{model_name} ({column}) from {who};",
        column=quote_identifier("column_name"),
        who=grantee_clause,
    )


def create_policy_statement() -> Column:
    """Render a CREATE MASKING POLICY statement from the row's `input_type` and `mask_expression`."""
    return render(
        "CREATE MASKING POLICY {policy_name} WITH (_input {input_type}) USING ({result});",
        result=when(col("is_mask"), col("mask_expression")).otherwise("_input"),
    )
