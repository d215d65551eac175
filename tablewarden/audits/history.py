"""Reports on configuration changes between requests and the request active for each build.

Each project's requests are ordered with range-partitioned running aggregates, so a skewed project
with a large share of all requests is not processed by a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, inline, lead, min_by, struct

from tablewarden.functions.levels import rights_to_level, level_to_rights
from tablewarden.keys import (
    IDENTITY_KEY,
    PROJECT_KEY,
    PROJECT_DATABASE_KEY,
    PROJECT_TABLE_KEY,
    TABLE_KEY,
)
from tablewarden.operators.ordering import with_row_number, with_running_max
from tablewarden.operators.requests import (
    REQUEST_ORDER,
    filter_access_requests,
    compute_request_access,
)
from tablewarden.operators.skew import Lookup, skew_join
from tablewarden.storage.scratch import checkpoint

_VERSION_KEY = ["project_name", "version"]


def _assign_versions(
    parsed_requests: DataFrame, *payload_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return accepted requests with a per-project `version`, first without and then with `payload_cols`."""
    projected = parsed_requests.select(
        *PROJECT_KEY, *REQUEST_ORDER, "status", "with_access", *payload_cols
    )
    accepted = filter_access_requests(checkpoint(projected))
    headers = accepted.select(*PROJECT_KEY, *REQUEST_ORDER)
    timeline = checkpoint(
        with_row_number(headers, PROJECT_KEY, REQUEST_ORDER, "version")
    )
    return timeline, accepted.join(
        timeline.select("request_id", "version"), "request_id"
    )


def _compare_with_previous_version(
    df: DataFrame, key: list[str], value_col: str
) -> DataFrame:
    """Return the current (`now`) and previous (`before`) value per `key` and version, null if absent.

    Each row is emitted for both its own version and the next to avoid a self-join.
    """
    return (
        df.selectExpr(*_VERSION_KEY, *key, value_col, "explode(array(0, 1)) AS lag")
        .groupBy("project_name", expr("version + lag AS version"), *key)
        .agg(
            expr(f"max(if(lag = 0, {value_col}, NULL)) AS now"),
            expr(f"max(if(lag = 1, {value_col}, NULL)) AS before"),
        )
    )


def request_access_impact(parsed_requests: DataFrame) -> DataFrame:
    """Count the node-identity pairs added, removed or changed by each accepted request."""
    timeline, requests = _assign_versions(
        parsed_requests, "target_database", "nodes", "rules"
    )
    access_pairs = compute_request_access(requests, "version").withColumn(
        "rights", level_to_rights("access_level")
    )
    count_conditions = {
        "pair_count": "now IS NOT NULL",
        "added": "before IS NULL",
        "removed": "now IS NULL",
        "changed": "now != before",
    }
    impact = (
        _compare_with_previous_version(
            access_pairs, ["unique_id", *IDENTITY_KEY], "rights"
        )
        .groupBy(*_VERSION_KEY)
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        _compare_with_previous_version(timeline, [], "request_id")
        .where("now IS NOT NULL")
        .join(impact, _VERSION_KEY, "left")
        .selectExpr(
            "now AS request_id",
            "project_name",
            "before AS previous_request_id",
            *count_conditions,
        )
        .fillna(0, list(count_conditions))
    )


def access_rule_history(parsed_requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each rule's access level; `valid_to` is null for current rows."""
    timeline, requests = _assign_versions(parsed_requests, "rules")
    rule_key = ["database_name", *IDENTITY_KEY, "rule_path"]
    rule_rights = (
        requests.select(*_VERSION_KEY, inline("rules"))
        .where("rule_path IS NOT NULL")
        .groupBy(*_VERSION_KEY, *rule_key)
        .agg(min_by(level_to_rights("access_level"), "position").alias("rights"))
    )
    # Limit the window input to versions where a rule is added, changed or removed.
    changes = _compare_with_previous_version(rule_rights, rule_key, "rights").where(
        "NOT now <=> before"
    )
    version_window = Window.partitionBy("project_name", *rule_key).orderBy("version")
    return (
        skew_join(changes, timeline, _VERSION_KEY, "left")
        .withColumn("valid_to", lead("requested_at").over(version_window))
        .where("now IS NOT NULL")
        .select(
            *PROJECT_DATABASE_KEY,
            *IDENTITY_KEY,
            "rule_path",
            col("request_id").alias("from_request_id"),
            rights_to_level("now").alias("access_level"),
            col("requested_at").alias("valid_from"),
            "valid_to",
        )
    )


def active_config_per_build(
    parsed_requests: DataFrame, model_runs: DataFrame
) -> DataFrame:
    """Find the latest valid request as of each build's completion, and whether it covers the built table.

    Ephemeral builds and projects with no requests are excluded.
    """
    parsed_requests = checkpoint(
        parsed_requests.select(*PROJECT_KEY, *REQUEST_ORDER, "status", "nodes")
    )
    valid_requests = parsed_requests.where("status = 'ok'")
    runs = model_runs.where("materialization != 'ephemeral'")
    project_lookup = Lookup.of(
        parsed_requests.select(*PROJECT_KEY).distinct(), PROJECT_KEY
    )
    build_events = (
        project_lookup.matching(runs, spread_by=["run_id"])
        .selectExpr("run_id", *PROJECT_TABLE_KEY, "finished_at AS moment")
        .distinct()
    )
    # As-of join over a combined timeline. Requests have a null run_id, so they sort before builds
    # that finish at the same timestamp.
    request_events = valid_requests.select(
        *PROJECT_KEY,
        col("requested_at").alias("moment"),
        struct(*REQUEST_ORDER).alias("in_force"),
    )
    timeline = build_events.unionByName(request_events, allowMissingColumns=True)
    builds_with_request = (
        with_running_max(timeline, PROJECT_KEY, ["moment", "run_id"], "in_force")
        .where("run_id IS NOT NULL")
        .select("run_id", *PROJECT_TABLE_KEY, "in_force.request_id")
    )
    request_tables = (
        valid_requests.select("request_id", inline("nodes"))
        .selectExpr("request_id", *TABLE_KEY, "true AS known")
        .distinct()
    )
    return skew_join(
        builds_with_request, request_tables, ["request_id", *TABLE_KEY], "left"
    ).selectExpr(
        "run_id",
        "project_name",
        "request_id",
        """CASE WHEN request_id IS NULL THEN 'no_config'
            WHEN known THEN 'covered' ELSE 'unknown_table' END AS status""",
    )
