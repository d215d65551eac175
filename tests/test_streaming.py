"""Tests that streaming jobs match batch results regardless of batching, ordering or restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tablewarden import TableMasks, Warehouse
from tablewarden.queries import payroll, sql
from tablewarden.sources.schemas import DECLARED_TYPES, SCHEMAS
from tablewarden.sources.warehouse import read_file_stream
from tablewarden.streaming.builds import PostHooks, UnmaskedBuildAlerts
from tablewarden.streaming.job import StreamJob
from tablewarden.streaming.masked_feed import MaskedFeed
from tablewarden.streaming.raw_views import RawViewAudit
from tablewarden.streaming.requests import DesiredAccessFeed
from tests.brute_force import load_sorted_requests, compute_desired_access
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_tuples


@pytest.fixture
def tables(spark, odd_dir) -> Warehouse:
    return Warehouse(spark, odd_dir)


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> Callable:
    """Stream randomly ordered rows in three files, with a crash and restart after the second."""

    def run_stream(
        table_name: str, job_factory: Callable[[str], StreamJob]
    ) -> StreamJob:
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        row_indices = random.Random(0).sample(range(len(arrow_table)), len(arrow_table))
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        stream_df = read_file_stream(
            spark, str(input_dir), SCHEMAS[table_name], max_files_per_trigger=1
        )

        for part in (0, 1):
            pq.write_table(
                arrow_table.take(row_indices[part::3]), input_dir / f"{part}.parquet"
            )
        job_factory(str(job_dir)).catch_up(stream_df)
        _remove_last_commit(job_dir)

        pq.write_table(arrow_table.take(row_indices[2::3]), input_dir / "2.parquet")
        job = job_factory(str(job_dir))
        job.catch_up(stream_df)
        return job

    return run_stream


def _remove_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for filename in ("1", ".1.crc"):
        (job_dir / "checkpoint/commits" / filename).unlink()


def _assert_matches_sql(
    result_df: DataFrame, tables: Warehouse, query_name: str
) -> None:
    expected = connect_duckdb(tables.folder).sql(sql.statement(query_name))
    assert_same_rows(result_df.select(*expected.columns), expected.fetchall())


def test_masked_events(spark, tables, feed):
    masks = TableMasks(
        tables["events"].schema,
        ["user_id", "value", "props"],
        declared_types=DECLARED_TYPES["events"],
    )
    job = feed("events", lambda job_dir: MaskedFeed(spark, job_dir, masks))
    _assert_matches_sql(job.result(), tables, "stream_mask_events")


def test_masked_payslips(spark, tables, feed):
    masks = payroll.build_masks_from_rules(tables)
    dedup_key = payroll.PAYSLIP_REVISION_KEY
    job = feed("payslips", lambda job_dir: MaskedFeed(spark, job_dir, masks, dedup_key))
    _assert_matches_sql(job.result(), tables, "stream_mask_payslips")
    assert job.result().dtypes == tables["payslips"].dtypes
    assert_same_rows(job.report.read(), masks.outcomes)


def test_deduplicates_on_raw_key_when_key_is_masked(spark, tables, feed):
    masks = TableMasks(tables["events"].schema, ["ts"])
    job = feed("events", lambda job_dir: MaskedFeed(spark, job_dir, masks, ["ts"]))
    assert job.result().count() == tables["events"].select("ts").distinct().count() > 1


def test_post_hooks(tables, feed):
    job = feed("model_runs", lambda job_dir: PostHooks(tables, job_dir))
    _assert_matches_sql(job.result(), tables, "stream_post_hooks")

    build = job.result().where("grant_count > 0 AND attach_count > 0").first()
    statement_types = [
        row.statement.split()[0] for row in job.log.script(build.run_id).collect()
    ]
    assert (
        statement_types
        == ["GRANT"] * build.grant_count + ["ATTACH"] * build.attach_count
    )


def test_unmasked_build_alerts(tables, feed):
    job = feed("model_runs", lambda job_dir: UnmaskedBuildAlerts(tables, job_dir))
    _assert_matches_sql(job.result(), tables, "stream_unmasked_build_alerts")


def test_raw_view_audit(spark, tables, feed):
    viewers = payroll.get_payslip_viewers(tables, ["gross_pay"])
    column_kwargs = {
        "reader": "opened_by",
        "record_key": payroll.PAYSLIP_REVISION_KEY,
        "person": "person_id",
        "viewed_at": "received_at",
    }
    job = feed(
        "payslips",
        lambda job_dir: RawViewAudit(
            spark, job_dir, viewers, "gross_pay", **column_kwargs
        ),
    )
    audit_df = job.result().withColumnRenamed("reader", "opened_by")
    _assert_matches_sql(audit_df, tables, "stream_raw_view_audit")


def test_desired_access(spark, odd_dir, feed):
    job = feed("configure_requests", lambda job_dir: DesiredAccessFeed(spark, job_dir))
    assert_same_rows(job.result(), compute_desired_access(odd_dir))
    validation_results = [
        (request.request_id, request.verdict[0])
        for request in load_sorted_requests(odd_dir)
    ]
    rejected = [result for result in validation_results if result[1] != "ok"]
    assert_same_rows(job.quarantine.read().select("request_id", "reason"), rejected)

    rows_before_compaction = collect_sorted_tuples(job.result())
    job.access.compact()
    assert collect_sorted_tuples(job.result()) == rows_before_compaction
