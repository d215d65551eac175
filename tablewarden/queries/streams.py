"""Queries that run the streaming jobs until all available files in the warehouse directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.column_masks import TableMasks
from tablewarden.queries.payroll import (
    PAYSLIP_REVISION_KEY,
    build_masks_from_rules,
    get_payslip_viewers,
)
from tablewarden.session import compute_partition_count
from tablewarden.sources.schemas import DECLARED_TYPES
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.files import get_input_bytes
from tablewarden.storage.scratch import new_scratch_path
from tablewarden.streaming.builds import PostHooks, UnmaskedBuildAlerts
from tablewarden.streaming.job import StreamJob
from tablewarden.streaming.masked_feed import MaskedFeed
from tablewarden.streaming.raw_views import RawViewAudit
from tablewarden.streaming.requests import DesiredAccessFeed


def _run_stream_job(job: StreamJob, tables: Warehouse, name: str) -> DataFrame:
    """Run `job` over a table, sizing state partitions for the current input as its checkpoint is never reused."""
    num_partitions = compute_partition_count(
        tables.spark, get_input_bytes(tables[name])
    )
    return job.catch_up(tables.stream(name), num_partitions)


def stream_mask_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the event stream and write it to a directory intended for unrestricted reads."""
    events = Warehouse(spark, data_dir).stream("events")
    columns = ["user_id", "value", "props"]
    masks = TableMasks(events.schema, columns, declared_types=DECLARED_TYPES["events"])
    return MaskedFeed(spark, new_scratch_path(spark, "events"), masks).catch_up(events)


def stream_mask_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payslips into a masked copy, deduplicating revisions that are delivered more than once."""
    tables = Warehouse(spark, data_dir)
    feed = MaskedFeed(
        spark,
        new_scratch_path(spark, "payslips"),
        build_masks_from_rules(tables),
        unique_by=PAYSLIP_REVISION_KEY,
    )
    return _run_stream_job(feed, tables, "payslips").select(
        *PAYSLIP_REVISION_KEY,
        *("employer_id", "person_id", "badge_no", "full_name", "email", "country_code"),
        *("gross_pay", "ytd_cents", "details"),
    )


def stream_post_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grant and mask hooks as builds finish, and count grant and attach statements per build."""
    tables = Warehouse(spark, data_dir)
    return _run_stream_job(
        PostHooks(tables, new_scratch_path(spark, "hooks")), tables, "model_runs"
    )


def stream_configure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each project's desired access from the stream of configure requests."""
    feed = DesiredAccessFeed(spark, new_scratch_path(spark, "wanted-access"))
    return _run_stream_job(feed, Warehouse(spark, data_dir), "configure_requests")


def stream_unmasked_build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report builds that left a table unmasked because the mask hook skipped it, per project and day."""
    tables = Warehouse(spark, data_dir)
    alerts = UnmaskedBuildAlerts(tables, new_scratch_path(spark, "alerts"))
    return _run_stream_job(alerts, tables, "model_runs")


def stream_raw_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payslips and people whose pay was viewed unmasked, per user and day."""
    tables = Warehouse(spark, data_dir)
    audit = RawViewAudit(
        spark,
        new_scratch_path(spark, "raw-views"),
        get_payslip_viewers(tables, ["gross_pay"]),
        "gross_pay",
        reader="opened_by",
        record_key=PAYSLIP_REVISION_KEY,
        person="person_id",
        viewed_at="received_at",
    )
    return _run_stream_job(audit, tables, "payslips").withColumnRenamed(
        "reader", "opened_by"
    )
