"""Jobs that parse request files into tables and quarantine missing or invalid files.

Each job takes deduplicated requests with their file contents, as returned by `load_requests`, and
writes its output table and a `quarantine` table under `output_dir`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, isnull, posexplode

from tablewarden.operators.masking_rules import flatten_masked_columns
from tablewarden.operators.requests import parse_requests, get_rejected_requests
from tablewarden.session import run_concurrently
from tablewarden.sources.manifests import parse_manifest
from tablewarden.sources.rule_files import parse_access_file, parse_masking_file
from tablewarden.storage.scratch import Staging
from tablewarden.storage.versioned import VersionedTable


def ingest_manifests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write the nodes of all valid manifests to `output_dir/nodes`, with a `governed` flag."""

    def flatten(files: DataFrame) -> DataFrame:
        header_cols = ("request_id", "project_name", "content.adapter_type")
        nodes = files.select(*header_cols, inline("content.nodes"))
        key_cols = ("request_id", "unique_id")
        return nodes.select(
            *key_cols, *(name for name in nodes.columns if name not in key_cols)
        )

    content = parse_manifest(col("manifest_json"), col("project_name"))
    error = expr("if(content IS NULL, 'not a whole manifest of this project', NULL)")
    return _ingest(
        requests, "manifest_json", content, error, flatten, output_dir, "nodes"
    )


def ingest_access_files(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write the path rules of all valid access files to `output_dir/rules`."""

    def flatten(files: DataFrame) -> DataFrame:
        return files.select("request_id", inline("content.rules"))

    content = parse_access_file(col("access_yaml"))
    error = col("content.error")
    return _ingest(
        requests, "access_yaml", content, error, flatten, output_dir, "rules"
    )


def ingest_masking_files(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write the columns listed in all valid masking files to `output_dir/entries`."""

    def flatten(files: DataFrame) -> DataFrame:
        exploded = files.select("request_id", posexplode("content.entries"))
        entries = exploded.selectExpr("request_id", "pos + 1 AS entry_no", "col.*")
        return flatten_masked_columns(entries, ["request_id", "entry_no", "model_name"])

    content = parse_masking_file(col("masking_yaml"))
    error = col("content.error")
    return _ingest(
        requests, "masking_yaml", content, error, flatten, output_dir, "entries"
    )


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write each request's `status` and `target_database` to `output_dir/statuses`."""
    spark = requests.sparkSession
    results = parse_requests(requests).drop("nodes", "rules", "entries")
    statuses = VersionedTable(spark, f"{output_dir}/statuses").replace(results)
    VersionedTable(spark, f"{output_dir}/quarantine").replace(
        get_rejected_requests(statuses)
    )
    return statuses


def _ingest(
    requests: DataFrame,
    text_col: str,
    content: Column,
    error: Column,
    flatten: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table_name: str,
) -> DataFrame:
    spark = requests.sparkSession
    parsed_df = requests.select(
        "request_id",
        "project_name",
        isnull(text_col).alias("missing"),
        content.alias("content"),
    )
    reason = "CASE WHEN missing THEN 'missing_file' WHEN detail IS NOT NULL THEN 'bad_file' END"
    with Staging(spark) as staging:
        files = staging.keep(parsed_df).withColumn("detail", error)
        files = files.withColumn("reason", expr(reason))
        invalid_df = files.where("reason IS NOT NULL")
        valid_df = flatten(files.where("reason IS NULL"))
        _, output_df = run_concurrently(
            spark,
            lambda: VersionedTable(spark, f"{output_dir}/quarantine").replace(
                invalid_df.select("request_id", "project_name", "reason", "detail")
            ),
            lambda: VersionedTable(spark, f"{output_dir}/{table_name}").replace(
                valid_df
            ),
        )
    return output_df
