"""Streaming job that writes a masked copy of its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.functions.hashing import row_digest
from tablewarden.operators.column_masks import TableMasks
from tablewarden.storage.versioned import VersionedTable
from tablewarden.streaming.job import StreamJob


class MaskedFeed(StreamJob):
    """Appends the masked rows of a stream to `folder/rows`.

    If `unique_by` is set, rows are deduplicated on the raw values of those columns, no matter how
    late they arrive. Masking happens before the deduplication shuffle and the state stores only
    key digests, so the checkpoint contains no raw values either.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        masks: TableMasks,
        unique_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.report = VersionedTable(spark, f"{folder}/mask_report")
        self._masks = masks
        self._unique_by = unique_by

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.report.replace(self._masks.report(self.spark))
        if self._unique_by:
            keyed_df = stream_df.withColumn("_row_key", row_digest(*self._unique_by))
            masked_df = (
                self._masks.apply(keyed_df)
                .dropDuplicates(["_row_key"])
                .drop("_row_key")
            )
        else:
            masked_df = self._masks.apply(stream_df)
        return masked_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        """Return the masked rows written so far."""
        return self.spark.read.parquet(f"{self.folder}/rows")
