"""Read and update the access and masking state persisted by configure runs."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    isnull,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tablewarden.functions.json_text import (
    has_element_with_prefix,
    to_searchable_list,
    parse_json_strict,
)
from tablewarden.functions.levels import PRIVILEGE_RIGHTS, rights_to_level
from tablewarden.functions.timestamps import wall_clock
from tablewarden.keys import (
    IDENTITY_KEY,
    PROJECT_KEY,
    PROJECT_TABLE_KEY,
    TABLE_KEY,
    TableName,
)
from tablewarden.operators.access import with_statements
from tablewarden.operators.masking_rules import clean_masked_columns
from tablewarden.operators.skew import Lookup
from tablewarden.sources.schemas import MASKED_COLUMNS_TYPE
from tablewarden.storage.versioned import MERGE_NUMBER


def with_current_flag(state: DataFrame) -> DataFrame:
    """Add `is_current`, which is true for rows from their project's latest run."""
    latest_runs = state.groupBy(*PROJECT_KEY).agg(
        F.max("created_timestamp").alias("_newest")
    )
    joined_df = Lookup.of(latest_runs, PROJECT_KEY).join(state, spread_by=TABLE_KEY)
    return joined_df.selectExpr(
        *state.columns, "created_timestamp = _newest AS is_current"
    )


def get_current_rows(state: DataFrame) -> DataFrame:
    """Return the rows from each project's latest run. Tables absent from that run are excluded."""
    return with_current_flag(state).where("is_current").drop("is_current")


def get_current_table_rows(
    state: DataFrame, project_name: str, table: TableName
) -> DataFrame:
    """Like `get_current_rows`, for a single table.

    Filters are pushed down to Parquet, so the JSON lists of other tables are not decoded.
    """
    project_state = state.where(col("project_name") == project_name)
    latest_timestamp = project_state.agg(F.max("created_timestamp")).scalar()
    table_predicates = (
        col(key) == name for key, name in zip(TABLE_KEY, table, strict=True)
    )
    return project_state.where(
        reduce(and_, table_predicates, col("created_timestamp") == latest_timestamp)
    )


def _flag_column_name(privilege: str) -> str:
    return f"has_{privilege.lower()}"


def _get_current_privilege_flags(access_state: DataFrame) -> DataFrame:
    """Return the current rows with `grants` reduced to one boolean column per table privilege."""
    flags = (
        has_element_with_prefix("grants", f"GRANT {name} ").alias(
            _flag_column_name(name)
        )
        for name in PRIVILEGE_RIGHTS
    )
    searchable_state = access_state.withColumn("grants", to_searchable_list("grants"))
    return get_current_rows(
        searchable_state.select(
            *PROJECT_TABLE_KEY, *IDENTITY_KEY, "created_timestamp", *flags
        )
    )


def _rights_from_flags() -> Column:
    bitmasks = (
        expr(f"if({_flag_column_name(name)}, {bits}, 0)")
        for name, bits in PRIVILEGE_RIGHTS.items()
    )
    return reduce(lambda acc, bitmask: acc.bitwiseOR(bitmask), bitmasks).alias("rights")


def get_stored_rights(access_state: DataFrame) -> DataFrame:
    """Return the `rights` bitmask for each current row.

    The bitmask is 0 if the row's grants are malformed or contain no table privileges.
    """
    return _get_current_privilege_flags(access_state).select(
        *PROJECT_TABLE_KEY, *IDENTITY_KEY, _rights_from_flags()
    )


def get_current_rights(access_state: DataFrame) -> DataFrame:
    """Return nonzero `rights` per table and identity, aggregated across all projects."""
    grouped_rights = get_stored_rights(access_state).groupBy(*TABLE_KEY, *IDENTITY_KEY)
    return grouped_rights.agg(bit_or("rights").alias("rights")).where("rights > 0")


def _privileges_from_flags() -> list[Column]:
    return [when(col(_flag_column_name(name)), name) for name in PRIVILEGE_RIGHTS]


def get_current_privilege_lists(access_state: DataFrame) -> DataFrame:
    """Return each current row's array of table `privileges`, empty if its grants are malformed."""
    privileges_col = array_compact(array(*_privileges_from_flags())).alias("privileges")
    return _get_current_privilege_flags(access_state).select(
        *TABLE_KEY, *IDENTITY_KEY, privileges_col
    )


def current_privileges(access_state: DataFrame) -> DataFrame:
    """Return the current `privileges` and derived `access_level` per project, table and identity."""
    group_cols = [*PROJECT_TABLE_KEY, *IDENTITY_KEY]
    privilege_cols = _privileges_from_flags()
    return (
        _get_current_privilege_flags(access_state)
        .groupBy(*group_cols)
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in map(_flag_column_name, PRIVILEGE_RIGHTS)
            )
        )
        .select(
            *group_cols,
            concat_ws(",", *privilege_cols).alias("privileges"),
            _rights_from_flags(),
        )
        .where("rights > 0")
        .select(
            *group_cols, "privileges", rights_to_level("rights").alias("access_level")
        )
    )


def with_masked_columns(masking_state: DataFrame) -> DataFrame:
    """Replace the JSON `masking_config` with a `masked_columns` array, empty if malformed."""
    parsed_config = parse_json_strict(col("masking_config"), MASKED_COLUMNS_TYPE)
    parsed_state = masking_state.withColumn(
        "masked_columns", clean_masked_columns(parsed_config)
    )
    return parsed_state.drop("masking_config")


def serialize_access_state(access_levels: DataFrame) -> DataFrame:
    """Convert desired access levels to the state schema, with statements as JSON arrays."""
    return with_statements(access_levels).select(
        *PROJECT_TABLE_KEY,
        "materialization",
        *IDENTITY_KEY,
        to_json("grants").alias("grants"),
        to_json("revokes").alias("revokes"),
    )


def serialize_masking_state(masked_nodes: DataFrame) -> DataFrame:
    """Convert nodes to the state schema, with their masked columns as a JSON array."""
    config_json = to_json("masked_columns").alias("masking_config")
    return masked_nodes.select(*PROJECT_TABLE_KEY, "materialization", config_json)


def replace_project_state(
    state: DataFrame, desired_rows: DataFrame, projects: Lookup, run_time: datetime
) -> DataFrame:
    """Return `state` with the older rows of `projects` replaced by `desired_rows`.

    Rows created at or after `run_time` are retained, so a slow run cannot overwrite a later one.
    """
    run_timestamp = wall_clock(run_time)
    retained_rows = (
        projects.select(run_timestamp.alias("_cutoff"))
        .join(state, "left", spread_by=TABLE_KEY)
        .where("_cutoff IS NULL OR created_timestamp >= _cutoff")
        .select(*state.columns)
    )
    return retained_rows.unionByName(
        desired_rows.withColumn("created_timestamp", run_timestamp)
    )


def build_state_update(
    desired_rows: DataFrame, projects: Lookup, run_time: datetime
) -> DataFrame:
    """Build the rows to append so that `apply_state_updates` matches `replace_project_state`.

    The update contains `desired_rows` plus one tombstone per project: a row with a null table key.
    """
    update_rows = desired_rows.unionByName(
        projects.select().table, allowMissingColumns=True
    )
    return update_rows.withColumn("created_timestamp", wall_clock(run_time))


def apply_state_updates(stored_rows: DataFrame) -> DataFrame:
    """Return the stored rows not superseded by a later state update for their project."""
    # A project has at most one tombstone per merge since the table was last compacted.
    tombstones = (
        stored_rows.where("model_name IS NULL")
        .groupBy(*PROJECT_KEY)
        .agg(collect_list(struct(MERGE_NUMBER, "created_timestamp")).alias("_markers"))
    )

    def supersedes_row(tombstone: Column) -> Column:
        is_later_merge = tombstone[MERGE_NUMBER] > zeroifnull(MERGE_NUMBER)
        return is_later_merge & (
            tombstone["created_timestamp"] > col("created_timestamp")
        )

    data_rows = stored_rows.where("model_name IS NOT NULL")
    joined_df = Lookup.of(tombstones, PROJECT_KEY).join(
        data_rows, "left", spread_by=TABLE_KEY
    )
    retained_rows = joined_df.where(
        isnull("_markers") | ~exists("_markers", supersedes_row)
    )
    return retained_rows.select(*stored_rows.columns)
