"""Reports on applied masks: gaps, stale policies, coverage and access to unmasked data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tablewarden.functions.levels import READ, has_right
from tablewarden.keys import COLUMN_KEY, GRANTEE_KEY, SCHEMA_KEY, TABLE_KEY
from tablewarden.operators import viewers
from tablewarden.operators.attachments import (
    get_publicly_masked_columns,
    find_type_mismatched_attachments,
)
from tablewarden.operators.audience import Audience
from tablewarden.operators.catalog import (
    rename_table_to_model,
    rename_model_to_table,
    get_column_mask_types,
)
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.skew import skew_join


def exposed_columns(
    desired_attachments: DataFrame,
    attached_policies: DataFrame,
    catalog_columns: DataFrame,
    rights: DataFrame,
    identities: DataFrame,
    model_runs: DataFrame,
) -> DataFrame:
    """Find existing columns missing a required public mask and report their potential exposure.

    `reader_count` is the number of identities with read access to the table. `last_built` is the
    table's latest build time, since a rebuild is the usual cause of a dropped mask.
    """
    exposed = (
        desired_attachments.select(*COLUMN_KEY)
        .distinct()
        .join(
            get_publicly_masked_columns(attached_policies),
            list(COLUMN_KEY),
            "left_anti",
        )
        .join(rename_table_to_model(catalog_columns), list(COLUMN_KEY), "left_semi")
    )
    reader_counts = (
        filter_existing_identities(rights.where(has_right(READ)), identities)
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("reader_count"))
    )
    latest_builds = model_runs.groupBy(*TABLE_KEY).agg(
        F.max("finished_at").alias("last_built")
    )
    table_stats = reader_counts.join(latest_builds, list(TABLE_KEY), "full")
    return skew_join(exposed, table_stats, TABLE_KEY, "left").fillna(
        {"reader_count": 0}
    )


def retyped_column_policies(
    attached_policies: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Find generated policies attached to columns whose type has changed. Plans do not detect these."""
    stale = (
        find_type_mismatched_attachments(attached_policies, catalog_columns)
        .groupBy(*COLUMN_KEY, "policy_name", "policy_type", "data_type", "mask_type")
        .agg(count_distinct(*GRANTEE_KEY).alias("grantee_count"))
    )
    return rename_model_to_table(stale)


def masking_coverage(
    catalog_columns: DataFrame, attached_policies: DataFrame
) -> DataFrame:
    """Count maskable columns and columns with a public mask per schema."""
    masked = get_publicly_masked_columns(attached_policies).withColumn(
        "is_masked", lit(True)
    )
    return (
        rename_table_to_model(get_column_mask_types(catalog_columns))
        .join(masked, list(COLUMN_KEY), "left")
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("columns"),
            count("mask_type").alias("maskable"),
            count("is_masked").alias("masked"),
        )
        .groupBy(*SCHEMA_KEY)
        .agg(
            count("*").alias("table_count"),
            F.sum("columns").alias("column_count"),
            F.sum("maskable").alias("maskable_columns"),
            F.sum("masked").alias("masked_columns"),
            expr("count_if(masked > 0) AS masked_tables"),
            expr("sum(masked) / sum(columns) AS masked_share"),
        )
    )


def policy_usage(policy_registry: DataFrame, attached_policies: DataFrame) -> DataFrame:
    """Return each policy's `status` ('used', 'unused' or 'unregistered') and usage counts."""
    policy_key = ["database_name", "policy_name"]
    count_aggs = {
        "attachment_count": count("*"),
        "table_count": count_distinct("schema_name", "table_name"),
        "grantee_count": count_distinct(*GRANTEE_KEY),
    }
    usage = (
        attached_policies.distinct()
        .groupBy(*policy_key)
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    registered = (
        policy_registry.select(*policy_key)
        .distinct()
        .withColumn("registered", lit(True))
    )
    status_expr = """CASE WHEN attachment_count IS NULL THEN 'unused'
        WHEN registered THEN 'used' ELSE 'unregistered' END AS status"""
    reconciled = registered.join(usage, policy_key, "full")
    return reconciled.selectExpr(*policy_key, status_expr, *count_aggs).fillna(
        0, list(count_aggs)
    )


def raw_data_readers(
    precedence: DataFrame, sources: DataFrame, rights: DataFrame
) -> DataFrame:
    """Count readers, readers of unmasked data and exempt non-readers per column with attachments.

    Readers are counted once per table. Only users covered by a non-public attachment are evaluated
    per column; all other readers fall back to the public result.
    """
    tables = precedence.select(*TABLE_KEY).distinct()
    read_grants = skew_join(
        rights.where(has_right(READ)), tables, TABLE_KEY, "left_semi"
    )
    readers = Audience.of(read_grants, sources)
    reader_counts = readers.counts().withColumnRenamed("user_count", "reader_count")
    override_counts = (
        readers.flag(viewers.compute_user_precedence(precedence, sources))
        .withColumn("raw", viewers.is_raw())
        .groupBy(*COLUMN_KEY)
        .agg(
            expr("count_if(reaches AND raw) AS unmasked"),
            expr("count_if(reaches AND NOT raw) AS masked"),
            expr("count_if(NOT reaches AND raw) AS idle_exempt_count"),
        )
    )
    columns = viewers.get_public_precedence(precedence).join(
        override_counts, list(COLUMN_KEY), "left"
    )
    column_stats = skew_join(columns, reader_counts, TABLE_KEY, "left").fillna(
        0, ["reader_count", "unmasked", "masked", "idle_exempt_count"]
    )
    raw_reader_count = when(
        viewers.is_raw("public_strength"), expr("reader_count - masked")
    ).otherwise(col("unmasked"))
    return rename_model_to_table(
        column_stats.select(
            *COLUMN_KEY,
            "reader_count",
            raw_reader_count.alias("raw_reader_count"),
            "idle_exempt_count"
        )
    )
