"""Reports on the stored access state: current grants, pending changes and stale entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from tablewarden.functions.json_text import (
    is_string_list,
    has_element_with_prefix,
    to_searchable_list,
)
from tablewarden.functions.levels import (
    OWN,
    READ,
    WRITE,
    has_right,
    rights_to_level,
    level_to_rights,
)
from tablewarden.functions.statements import USAGE_GRANT_PREFIX, identity_label
from tablewarden.keys import (
    IDENTITY_KEY,
    PROJECT_KEY,
    PROJECT_TABLE_KEY,
    SCHEMA_KEY,
    TABLE_KEY,
)
from tablewarden.operators.access import compute_effective_access
from tablewarden.operators.catalog import with_object_status
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.skew import Lookup, skew_join, tiled_join
from tablewarden.operators.stored_state import get_stored_rights, with_current_flag


def access_changes(
    nodes: DataFrame,
    access_rules: DataFrame,
    access_state: DataFrame,
    projects: DataFrame,
) -> DataFrame:
    """Return the table-identity pairs in `projects` whose access level the pending rules change."""
    pair_key = [*PROJECT_TABLE_KEY, *IDENTITY_KEY]
    project_lookup = Lookup.of(projects, PROJECT_KEY)
    effective = compute_effective_access(
        project_lookup.matching(nodes, spread_by=TABLE_KEY), access_rules
    )
    stored = project_lookup.matching(
        get_stored_rights(access_state), spread_by=TABLE_KEY
    )
    old = stored.selectExpr(*pair_key, "rights AS old", "0 AS new")
    new = effective.select(
        *pair_key, lit(0).alias("old"), level_to_rights("access_level").alias("new")
    )
    changed = (
        old.unionByName(new)
        .groupBy(*pair_key)
        .agg(bit_or("old").alias("old"), bit_or("new").alias("new"))
        .where("old != new")
    )
    change_expr = """CASE WHEN old = 0 THEN 'added'
        WHEN new = 0 THEN 'removed'
        WHEN (old & new) = old THEN 'widened'
        WHEN (old & new) = new THEN 'narrowed'
        ELSE 'swapped' END AS change"""
    level_cols = (
        rights_to_level(side).alias(f"{side}_level") for side in ("old", "new")
    )
    return changed.select(*pair_key, *level_cols, expr(change_expr))


def leftover_schema_usage(
    effective_access: DataFrame,
    access_state: DataFrame,
    projects: DataFrame,
    identities: DataFrame,
) -> DataFrame:
    """Find schema usage granted by `projects` to identities with no table access left in the schema.

    Usage is never revoked automatically, so these grants remain until they are removed manually.
    """
    usage_key = [*SCHEMA_KEY, *IDENTITY_KEY]
    searchable = access_state.withColumn("grants", to_searchable_list("grants"))
    # Without the coalesce, Spark would add a null check that scans each string a second time.
    with_usage = searchable.where(
        coalesce(has_element_with_prefix("grants", USAGE_GRANT_PREFIX), lit(False))
    )
    usage_grants = (
        Lookup.of(projects, PROJECT_KEY)
        .matching(with_usage, spread_by=TABLE_KEY)
        .groupBy(*usage_key)
        .agg(
            F.max("created_timestamp").alias("last_granted"),
            count_distinct("model_name").alias("former_tables"),
        )
    )
    stale_grants = usage_grants.join(
        effective_access.select(*usage_key).distinct(), usage_key, "left_anti"
    )
    return filter_existing_identities(stale_grants, identities).select(
        *usage_grants.columns
    )


def redundant_direct_grants(sources: DataFrame, rights: DataFrame) -> DataFrame:
    """Find direct user grants that are safe to revoke because roles and groups already cover them.

    `covered_by` names the source with the highest access level. Each grant is checked only against
    its user's sources for the same table, which avoids expanding groups into member-table pairs.
    """
    direct_grants = rights.where("identity_type = 'user'").selectExpr(
        "identity_name AS user_name", *TABLE_KEY, "rights AS own"
    )
    grant_sources = tiled_join(
        direct_grants, sources.where("identity_type != 'user'"), ["user_name"]
    )
    sort_key = struct(-col("rights"), identity_label().alias("label"))
    return (
        skew_join(grant_sources, rights, [*TABLE_KEY, *IDENTITY_KEY])
        .where("(own & rights) != 0")
        .groupBy(*direct_grants.columns)
        .agg(bit_or("rights").alias("inherited"), F.min(sort_key).alias("widest"))
        .where("(own & inherited) = own")
        .select(
            "user_name",
            *TABLE_KEY,
            rights_to_level("own").alias("access_level"),
            col("widest.label").alias("covered_by"),
        )
    )


def orphaned_access_state(
    access_state: DataFrame, identities: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Count stored rows, tables and identities per project and `finding`."""
    parsed = access_state.select(
        *PROJECT_TABLE_KEY,
        "materialization",
        *IDENTITY_KEY,
        "created_timestamp",
        to_searchable_list("grants").contains('"').alias("has_grants"),
        is_string_list("revokes").alias("revokes_readable"),
    )
    existing_identities = identities.select(
        *IDENTITY_KEY, lit(True).alias("identity_exists")
    )
    with_status = with_object_status(with_current_flag(parsed), catalog_columns)
    finding_expr = """CASE WHEN NOT is_current THEN 'superseded'
        WHEN has_grants IS NULL OR revokes_readable IS NOT TRUE THEN 'unreadable'
        WHEN identity_exists IS NULL THEN 'dropped_identity'
        WHEN object_status != 'exists' THEN 'missing_table'
        WHEN NOT has_grants THEN 'no_access'
        ELSE 'live' END AS finding"""
    return (
        skew_join(with_status, existing_identities, IDENTITY_KEY, "left")
        .groupBy("project_name", expr(finding_expr))
        .agg(
            count("*").alias("row_count"),
            count_distinct(*TABLE_KEY).alias("table_count"),
            count_distinct(*IDENTITY_KEY).alias("identity_count"),
        )
    )


def access_rollup(rights: DataFrame) -> DataFrame:
    """Return exact counts of tables, identities and table-identity pairs at each rollup `grain`.

    Pairs are pre-aggregated to one row per table and one row per schema and identity, so the
    rollup replicates only those rows across the three grains rather than every pair.
    """
    metric_rights = {"read_pairs": READ, "write_pairs": WRITE, "all_pairs": OWN}
    subtotals = rights.groupingSets(
        [TABLE_KEY, [*SCHEMA_KEY, *IDENTITY_KEY]], *TABLE_KEY, *IDENTITY_KEY
    ).agg(
        *(
            count_if(has_right(right)).alias(name)
            for name, right in metric_rights.items()
        )
    )
    # An all-null row does not affect the counts but guarantees a grand total row for empty input.
    null_row = rights.sparkSession.range(1, numPartitions=1).select()
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'schema' WHEN 1 THEN 'database' ELSE 'total' END"
    return (
        subtotals.unionByName(null_row, allowMissingColumns=True)
        .rollup(*SCHEMA_KEY)
        .agg(
            expr(grain_expr).alias("grain"),
            count("model_name").alias("table_count"),
            count_distinct(*IDENTITY_KEY).alias("identity_count"),
            *(
                expr(f"sum(if(model_name IS NULL, 0, {name})) AS {name}")
                for name in metric_rights
            ),
        )
        .where("grain = 'total' OR database_name IS NOT NULL")
        .fillna("", list(SCHEMA_KEY))
        .select("grain", *SCHEMA_KEY, "table_count", "identity_count", *metric_rights)
    )


def broadest_writers(rights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each database's top identities by writable table count, with their `share` of its tables."""
    rank_window = Window.partitionBy("database_name").orderBy(
        desc("writable_tables"), *IDENTITY_KEY
    )
    top_writers = (
        rights.groupBy("database_name", *IDENTITY_KEY)
        .agg(count_if(has_right(WRITE)).alias("writable_tables"))
        .where("writable_tables > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    table_counts = rights.groupBy("database_name").agg(
        count_distinct(*TABLE_KEY).alias("tables")
    )
    return top_writers.join(table_counts, "database_name").selectExpr(
        "database_name",
        "place",
        *IDENTITY_KEY,
        "writable_tables",
        "writable_tables / tables AS share",
    )
