"""Streaming audit of who viewed the raw values of a masked column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, expr, lit, when

from tablewarden.functions.hashing import row_digest
from tablewarden.functions.timestamps import utc_day
from tablewarden.operators.viewers import TableViewers
from tablewarden.streaming.job import AggregationJob


class RawViewAudit(AggregationJob):
    """Counts records and people whose `column` was read unmasked, per `reader` and UTC `view_day`.

    Both are exact distinct counts. The state and the output table store only digests and counts,
    never values of the audited column.

    Args:
        reader: the column containing the name of the user who read the row.
        record_key: the columns that identify a record.
        person: the column that identifies the record's data subject.
        viewed_at: the timestamp column used to derive `view_day`.
    """

    KEY = ("reader", "view_day")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        viewers: TableViewers,
        column: str,
        *,
        reader: str,
        record_key: Sequence[str],
        person: str,
        viewed_at: str,
    ) -> None:
        super().__init__(spark, folder)
        self._viewers = viewers
        self._column = column
        self._reader = reader
        self._record_key = record_key
        self._person = person
        self._viewed_at = viewed_at

    def _counts(self, stream_df: DataFrame) -> DataFrame:
        views_df = stream_df.dropna(subset=self._reader)
        flagged_df = self._viewers.with_reader_flags(
            views_df, self._reader, self._record_key
        )
        # Structured Streaming does not support distinct aggregates. Instead, explode each view
        # into a record digest and a person digest, deduplicate, and count the remaining rows.
        digests_by_kind = create_map(
            lit("record"),
            row_digest(*self._record_key),
            lit("person"),
            when(col(self._person).isNotNull(), row_digest(self._person)),
        )
        return (
            flagged_df.where(self._viewers.sees_raw(self._column))
            .select(
                col(self._reader).alias("reader"),
                utc_day(self._viewed_at).alias("view_day"),
                explode(digests_by_kind).alias("kind", "digest"),
            )
            .dropna(subset="digest")
            .dropDuplicates()
            .groupBy(*self.KEY)
            .agg(
                expr("count_if(kind = 'record') AS raw_views"),
                expr("count_if(kind = 'person') AS person_count"),
            )
        )
