"""Validate the identities referenced in rules against the warehouse's users, roles and groups."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
)

from tablewarden.errors import UnknownIdentityError
from tablewarden.functions.statements import identity_label
from tablewarden.keys import COLUMN_KEY, GRANTEE_KEY, IDENTITY_KEY, PROJECT_DATABASE_KEY
from tablewarden.operators.skew import skew_join

# Groups cannot be exempt from a mask.
EXEMPTABLE_TYPES = ("user", "role")


def filter_existing_identities(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep rows whose identity exists."""
    return skew_join(df, identities.select(*IDENTITY_KEY), IDENTITY_KEY, "left_semi")


def as_grantees(identities: DataFrame) -> DataFrame:
    """Select the identity key, renamed to the grantee columns that attachments use."""
    return identities.select(*IDENTITY_KEY).toDF(*GRANTEE_KEY)


def find_unknown_identities(
    nodes: DataFrame, access_rules: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find nonexistent identities referenced by each project's rules for its own database."""
    referenced = access_rules.select(*PROJECT_DATABASE_KEY, *IDENTITY_KEY)
    unknown = skew_join(
        referenced, identities.select(*IDENTITY_KEY), IDENTITY_KEY, "left_anti"
    )
    project_databases = nodes.select(*PROJECT_DATABASE_KEY).distinct()
    unknown_in_scope = skew_join(
        unknown, project_databases, PROJECT_DATABASE_KEY, "left_semi"
    )
    return unknown_in_scope.select("project_name", *IDENTITY_KEY).distinct()


def check_access_identities(
    nodes: DataFrame,
    access_rules: DataFrame,
    identities: DataFrame,
    on_unknown: Literal["report", "raise"] = "report",
) -> DataFrame:
    """Report the count and sorted `type:name` labels of unknown identities per affected project.

    With `on_unknown="raise"`, raise `UnknownIdentityError` instead if any are found.
    """
    if on_unknown not in ("report", "raise"):
        raise ValueError(f"on_unknown must be 'report' or 'raise', not {on_unknown!r}")
    labels = array_join(sort_array(collect_list(identity_label())), ", ")
    report = (
        find_unknown_identities(nodes, access_rules, identities)
        .groupBy("project_name")
        .agg(count("*").alias("unknown_count"), labels.alias("labels"))
    )
    if on_unknown == "raise" and (first_row := report.orderBy("project_name").first()):
        raise UnknownIdentityError(
            f"project {first_row.project_name} names identities that do not exist: {first_row.labels}"
        )
    return report


def find_unknown_exemptions(
    attachment_diff: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find the diff rows that would exempt a nonexistent user or role."""
    exemptions = attachment_diff.where(
        (col("action") == "attach") & col("grantee_type").isin(*EXEMPTABLE_TYPES)
    )
    return skew_join(exemptions, as_grantees(identities), GRANTEE_KEY, "left_anti")


def unknown_mask_grantees(
    attachment_diff: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find the nonexistent users and roles each project would exempt, with their column counts."""
    return (
        find_unknown_exemptions(attachment_diff, identities)
        .groupBy("project_name", *GRANTEE_KEY)
        .agg(count_distinct(*COLUMN_KEY).alias("column_count"))
    )
