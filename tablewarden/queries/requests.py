"""Queries on configure requests, which are stored with their file contents."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.audits import history
from tablewarden.jobs import ingest
from tablewarden.operators.requests import parse_requests, prepare_requests
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import new_scratch_path
from tablewarden.storage.versioned import VersionedTable


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_requests(Warehouse(spark, data_dir)["configure_requests"])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's files, engine and database, and return its status."""
    statuses = ingest.validate_requests(
        _load_requests(spark, data_dir), new_scratch_path(spark, "requests")
    )
    return statuses.select("request_id", "project_name", "status", "target_database")


def request_access_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each accepted request's table access changes relative to the previous one."""
    return history.request_access_impact(
        parse_requests(_load_requests(spark, data_dir))
    )


def access_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of each access rule's validity periods and access levels."""
    periods = history.access_rule_history(
        parse_requests(_load_requests(spark, data_dir))
    )
    return VersionedTable(spark, new_scratch_path(spark, "rule-history")).replace(
        periods
    )


def builds_config_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request active at each build and whether it included the build's table."""
    parsed_requests = parse_requests(_load_requests(spark, data_dir))
    return history.active_config_per_build(
        parsed_requests, Warehouse(spark, data_dir)["model_runs"]
    )
