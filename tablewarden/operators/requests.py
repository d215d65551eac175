"""Validate configure requests and extract their nodes, access rules and masking entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode

from tablewarden.functions.nodes import is_supported_engine
from tablewarden.keys import IDENTITY_KEY, PROJECT_KEY
from tablewarden.operators.access import compute_effective_access
from tablewarden.operators.nodes import with_node_attributes
from tablewarden.operators.ordering import get_last_row_per_key
from tablewarden.operators.skew import repartition_evenly
from tablewarden.sources.manifests import parse_manifest
from tablewarden.sources.rule_files import parse_access_file, parse_masking_file

REQUEST_ORDER = ("requested_at", "request_id")

_STATUS_EXPR = """CASE
    WHEN nodes IS NULL THEN 'bad_manifest'
    WHEN NOT supported THEN 'unsupported_engine'
    WHEN size(array_distinct(nodes.database_name)) > 1 THEN 'multiple_databases'
    WHEN target_database IS NULL THEN 'no_nodes'
    WHEN with_access AND access IS NULL THEN 'missing_access_file'
    WHEN with_access AND access.error IS NOT NULL THEN 'bad_access_file'
    WHEN with_access AND NOT array_contains(access.databases, target_database)
        THEN 'no_database_config'
    WHEN with_masking AND masking IS NULL THEN 'missing_masking_file'
    WHEN with_masking AND masking.error IS NOT NULL THEN 'bad_masking_file'
    ELSE 'ok' END"""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`."""
    return requests.dropDuplicates(["request_id"])


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and evenly repartition a requests table to match the output of `load_requests`."""
    return repartition_evenly(deduplicate_requests(requests), "request_id")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request for each project, breaking ties by highest `request_id`."""
    return get_last_row_per_key(requests, PROJECT_KEY, REQUEST_ORDER)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate deduplicated requests, keeping one row per request.

    `status` is 'ok' or the first validation failure, and `detail` holds an invalid file's error.
    The `nodes` (governed only), `rules` and `entries` arrays hold the parsed file contents.
    `with_access` and `with_masking` default to true when null. If either is false, the
    corresponding file is not parsed.
    """
    requests_with_defaults = requests.fillna(
        {"with_access": True, "with_masking": True}
    )
    metadata_cols = ["project_name", *REQUEST_ORDER, "with_access", "with_masking"]
    return (
        requests_with_defaults.select(
            *metadata_cols,
            "database_override",
            parse_manifest(col("manifest_json"), col("project_name")).alias("manifest"),
            parse_access_file(expr("if(with_access, access_yaml, NULL)")).alias(
                "access"
            ),
            parse_masking_file(expr("if(with_masking, masking_yaml, NULL)")).alias(
                "masking"
            ),
        )
        .select(
            "*",
            expr("filter(manifest.nodes, node -> node.governed) AS nodes"),
            is_supported_engine(col("manifest.adapter_type")).alias("supported"),
        )
        .withColumn(
            "target_database",
            expr(
                "coalesce(nullif(database_override, ''), get(nodes, 0).database_name)"
            ),
        )
        .withColumn("status", expr(_STATUS_EXPR))
        .selectExpr(
            *metadata_cols,
            "status",
            """CASE status WHEN 'bad_access_file' THEN access.error
                WHEN 'bad_masking_file' THEN masking.error END AS detail""",
            """if(status IN ('bad_manifest', 'unsupported_engine', 'multiple_databases'),
                NULL, target_database) AS target_database""",
            "nodes",
            "access.rules",
            "masking.entries",
        )
    )


def get_rejected_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the rejection `reason`."""
    return parsed_requests.where("status != 'ok'").selectExpr(
        "request_id", "project_name", "requested_at", "status AS reason", "detail"
    )


def filter_access_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return the valid requests that configure access."""
    return parsed_requests.where("status = 'ok' AND with_access")


def extract_request_nodes(
    parsed_requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract each request's governed nodes, using the output schema of `eligible_nodes`."""
    return with_node_attributes(
        parsed_requests.select(*passthrough_cols, "project_name", inline("nodes")),
        *passthrough_cols,
    )


def extract_access_rules(
    parsed_requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract the rules for each request's target database, using the `access_rules` schema.

    The rules apply to the database the nodes are built in, even if `database_override` selected
    them.
    """
    return parsed_requests.selectExpr(
        *passthrough_cols,
        "project_name",
        "get(nodes, 0).database_name AS database_name",
        "explode(filter(rules, rule -> rule.database_name = target_database)) AS rule",
    ).selectExpr(
        *passthrough_cols,
        "rule.position AS rule_id",
        "project_name",
        "database_name",
        *(f"rule.{name}" for name in (*IDENTITY_KEY, "rule_path", "access_level")),
    )


def extract_masking_entries(parsed_requests: DataFrame) -> DataFrame:
    """Extract each request's masking entries, using the `masking_rules` schema."""
    indexed_entries = parsed_requests.select("project_name", posexplode("entries"))
    return indexed_entries.selectExpr("pos + 1 AS entry_id", "project_name", "col.*")


def compute_request_access(
    parsed_requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute effective access levels by applying each request's rules to its own nodes."""
    scope = ("request_id", *passthrough_cols)
    return compute_effective_access(
        extract_request_nodes(parsed_requests, *scope),
        extract_access_rules(parsed_requests, *scope),
        scope,
    )
