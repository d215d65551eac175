"""Streaming job that maintains each project's desired access from configure requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.keys import IDENTITY_KEY, PROJECT_KEY
from tablewarden.operators import requests
from tablewarden.operators.skew import salted_join
from tablewarden.session import run_concurrently
from tablewarden.storage.scratch import Staging
from tablewarden.storage.versioned import MERGE_NUMBER, MergedTable
from tablewarden.streaming.job import StreamJob, batch_label

_ACCESS_COLUMNS = (
    "unique_id",
    "schema_name",
    "model_name",
    *IDENTITY_KEY,
    "access_level",
)


class DesiredAccessFeed(StreamJob):
    """Replaces a project's rows in `folder/access` with those of its latest accepted request.

    Requests are ordered by their own fields rather than by arrival time, so stale and duplicate
    requests have no effect and the stream is stateless. Rejected requests are deduplicated and
    stored in `folder/quarantine`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.access = MergedTable(
            spark, f"{folder}/access", _filter_latest_request_rows
        )
        self.quarantine = MergedTable(
            spark, f"{folder}/quarantine", requests.deduplicate_requests
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Staging(self.spark) as staging:
            parsed_df = requests.parse_requests(requests.prepare_requests(batch_df))
            parsed_df = staging.keep(parsed_df.drop("entries"))
            run_concurrently(
                self.spark,
                lambda: self.quarantine.merge(
                    requests.get_rejected_requests(parsed_df), batch_label(batch_id)
                ),
                lambda: self.access.merge(
                    _compute_latest_access(parsed_df), batch_label(batch_id)
                ),
            )

    def result(self) -> DataFrame:
        """Return each project's access levels and the ID of the request that set them."""
        levels_df = self.access.read().where("unique_id IS NOT NULL")
        return levels_df.select("project_name", "request_id", *_ACCESS_COLUMNS)


def _compute_latest_access(parsed_df: DataFrame) -> DataFrame:
    """Return the access levels and a header row for each project's latest accepted request.

    The header row lets a request that grants no access supersede the rows of an older request.
    """
    headers_df = requests.filter_access_requests(parsed_df).select(
        *PROJECT_KEY, *requests.REQUEST_ORDER
    )
    latest_df = requests.get_latest_requests(headers_df)
    levels_df = requests.compute_request_access(
        parsed_df.join(latest_df, "request_id", "left_semi"), "requested_at"
    )
    return levels_df.select(*headers_df.columns, *_ACCESS_COLUMNS).unionByName(
        latest_df, allowMissingColumns=True
    )


def _filter_latest_request_rows(stored: DataFrame) -> DataFrame:
    order_columns = [*requests.REQUEST_ORDER, MERGE_NUMBER]
    headers_df = stored.where("unique_id IS NULL")
    latest_df = headers_df.groupBy(*PROJECT_KEY).agg(
        F.max(struct(*order_columns)).alias("newest")
    )
    latest_df = latest_df.select(*PROJECT_KEY, "newest.*")
    current_df = salted_join(
        stored, latest_df, latest_df.columns, "left_semi", spread_by=["unique_id"]
    )
    return current_df.select(*stored.columns)
