"""Streaming jobs over finished builds. Static tables are read once, at job startup."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.jobs.hooks import get_stored_attachments, get_stored_grants
from tablewarden.keys import GRANTEE_KEY, IDENTITY_KEY, PROJECT_TABLE_KEY, TABLE_KEY
from tablewarden.operators.attachments import get_tables_with_attachments
from tablewarden.operators.skew import Lookup
from tablewarden.operators.stored_state import get_current_rows, with_masked_columns
from tablewarden.plans import hooks
from tablewarden.session import run_concurrently
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.buckets import BucketedTable
from tablewarden.storage.scratch import Staging
from tablewarden.storage.scripts import BuildScripts, phase_order
from tablewarden.streaming.job import AggregationJob, StreamJob, batch_label


class PostHooks(StreamJob):
    """Appends each build's grant statements, then its attach statements, to the log `folder/log`.

    The log also has one row per build with no statement, giving the `reason` its masks were or
    were not applied. Redelivered builds are deduplicated. A micro-batch reads only the buckets
    of the stored grants and masks that contain its tables.
    """

    def __init__(self, tables: TableSource, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self.log = BuildScripts(self.spark, f"{folder}/log")
        self._tables = tables

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        tables = self._tables
        stage_bucketed = partial(BucketedTable, key=TABLE_KEY, staging=self._snapshots)
        tables_with_attachments, grants, attachments = run_concurrently(
            self.spark,
            lambda: stage_bucketed(
                get_tables_with_attachments(tables["attached_policies"])
            ),
            lambda: stage_bucketed(get_stored_grants(tables)),
            lambda: stage_bucketed(get_stored_attachments(tables)),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Staging(self.spark) as staging:
                # Consume replayed batches too, because reading a batch is what commits its state.
                builds = staging.keep(batch_df)
                if self.log.has(batch_label(batch_id)):
                    return
                built_tables = Lookup.of(
                    builds.select(*TABLE_KEY).distinct(), TABLE_KEY, staging.keep
                )

                def filter_to_built_tables(
                    snapshot: BucketedTable, spread_by: Sequence[str]
                ) -> DataFrame:
                    return built_tables.matching(
                        snapshot.around(built_tables.table), spread_by=spread_by
                    )

                batch_inputs = run_concurrently(
                    self.spark,
                    lambda: staging.keep(
                        hooks.with_hook_flags(
                            builds,
                            filter_to_built_tables(tables_with_attachments, TABLE_KEY),
                        )
                    ),
                    lambda: staging.keep(filter_to_built_tables(grants, IDENTITY_KEY)),
                    lambda: staging.keep(
                        filter_to_built_tables(attachments, GRANTEE_KEY)
                    ),
                )
                self.log.append(_build_log_lines(*batch_inputs), batch_label(batch_id))

        return hooks.deduplicate_builds(stream).writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        """Return each build's `reason` and its counts of logged grant and attach statements."""
        return (
            self.log.read()
            .groupBy("run_id", "project_name", "reason")
            .agg(
                expr("count_if(phase = 'grant') AS grant_count"),
                expr("count_if(phase = 'attach') AS attach_count"),
            )
        )


def _build_log_lines(
    builds: DataFrame, grants: DataFrame, attachments: DataFrame
) -> DataFrame:
    build_columns = ["run_id", "project_name", "reason"]
    grant_statements = hooks.plan_build_grants(builds, grants, "reason")
    attach_statements = hooks.plan_build_attachments(builds, attachments, "reason")
    lines = (
        attach_statements.selectExpr(
            *build_columns, "'attach' AS phase", "statement", "column_name", "priority"
        )
        .unionByName(
            grant_statements.selectExpr(
                *build_columns, "'grant' AS phase", "statement"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            builds.selectExpr(*build_columns, "'build' AS phase"),
            allowMissingColumns=True,
        )
        .withColumn("phase_order", phase_order())
    )
    sort_columns = ["phase_order", "column_name", "priority"]
    return BuildScripts.lines(lines, sort_columns).drop(*sort_columns)


class UnmaskedBuildAlerts(AggregationJob):
    """Counts, per project and day, the builds that left a table without its required masks.

    That happens when the mask hook skips a table without attachments, as on the first build of an
    incremental model. A late-arriving build updates the count for the day on which it finished.
    """

    KEY = ("project_name", "build_day")

    def __init__(self, tables: TableSource, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self._tables = tables

    def _counts(self, stream: DataFrame) -> DataFrame:
        tables_requiring_masks = (
            with_masked_columns(get_current_rows(self._tables["masking_state"]))
            .groupBy(*PROJECT_TABLE_KEY)
            .agg(expr("max(size(masked_columns)) AS listed"))
            .where("listed > 0")
        )
        tables_with_attachments = get_tables_with_attachments(
            self._tables["attached_policies"]
        )
        unmasked_tables = tables_requiring_masks.join(
            tables_with_attachments, list(TABLE_KEY), "left_anti"
        )
        unmasked_tables = unmasked_tables.selectExpr(
            *PROJECT_TABLE_KEY, "false AS has_attachments"
        )
        return (
            Lookup.of(unmasked_tables, PROJECT_TABLE_KEY, self._snapshots.keep)
            .join(stream, spread_by=["run_id"])
            .where(f"{hooks.HOOK_REASON_EXPR} = 'skipped'")
            .select("run_id", "project_name", "finished_at")
            .dropDuplicates(["run_id"])
            .groupBy("project_name", to_date("finished_at").alias("build_day"))
            .agg(
                count("*").alias("alert_count"),
                F.min("finished_at").alias("first_finished"),
                F.max("finished_at").alias("last_finished"),
            )
        )
