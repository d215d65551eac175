"""A hash-bucketed staging table for looking up a few keys without a full scan."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tablewarden.storage.files import get_input_bytes
from tablewarden.storage.scratch import Staging

BUCKET_BYTES = 8 * 2**20
MAX_BUCKETS = 4096


class BucketedTable:
    """Stages `df` partitioned by a hash bucket of `key`. The bucket count scales with input size."""

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        staging: Staging,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self._count = min(max(ceil(get_input_bytes(df) / bucket_bytes), 1), MAX_BUCKETS)
        self._bucket = pmod(xxhash64(*key), lit(self._count)).alias("_bucket")
        bucketed_df = df.select("*", self._bucket).hint("rebalance", "_bucket")
        self._rows = staging.keep(bucketed_df, partition_by=["_bucket"])

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that `keys` hash to, a superset of the matching rows."""
        buckets = [
            bucket
            for (bucket,) in keys.select(self._bucket).distinct().take(self._count)
        ]
        return self._rows.where(col("_bucket").isin(buckets)).drop("_bucket")
