"""Count and look up the users with access to each table without materializing every pair.

Expanding a large group with access to many tables would produce a row per user and table. To avoid
this fan-out, each table's *widest* privilege source (the one with the most users) stays unexpanded,
and only users who have access solely through other sources are materialized.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tablewarden.keys import IDENTITY_KEY, TABLE_KEY
from tablewarden.operators.ordering import get_last_row_per_key
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.storage.scratch import checkpoint

_WIDEST_IDENTITY_KEY = ("widest_type", "widest_name")
_USER_WIDEST_IDENTITY_KEY = ("user_name", *_WIDEST_IDENTITY_KEY)
_USER_TABLE_KEY = ("user_name", *TABLE_KEY)


@dataclass(frozen=True)
class Audience:
    """Each table's `widest` source, its remaining (`further`) users, and all sources' `members`."""

    widest: DataFrame
    members: DataFrame
    further: DataFrame

    @classmethod
    def of(cls, grants: DataFrame, sources: DataFrame) -> "Audience":
        """Build from distinct (table, identity) `grants` and `get_user_privilege_sources` output."""
        user_counts = sources.groupBy(*IDENTITY_KEY).agg(count("*").alias("user_count"))
        grants_with_counts = checkpoint(
            skew_join(
                grants.select(*TABLE_KEY, *IDENTITY_KEY), user_counts, IDENTITY_KEY
            )
        )
        widest = get_last_row_per_key(
            grants_with_counts, TABLE_KEY, ["user_count", *IDENTITY_KEY]
        )
        widest = checkpoint(
            widest.withColumnsRenamed(
                dict(zip(IDENTITY_KEY, _WIDEST_IDENTITY_KEY, strict=True))
            )
        )
        other_grants = skew_join(
            grants_with_counts, widest.drop("user_count"), TABLE_KEY
        ).where("identity_type != widest_type OR identity_name != widest_name")
        members = sources.select("user_name", *IDENTITY_KEY).toDF(
            *_USER_WIDEST_IDENTITY_KEY
        )
        user_grants = tiled_join(sources, other_grants, IDENTITY_KEY)
        remaining_users = skew_join(
            user_grants, members, _USER_WIDEST_IDENTITY_KEY, "left_anti"
        )
        return cls(
            widest,
            members,
            checkpoint(remaining_users.select(*_USER_TABLE_KEY).distinct()),
        )

    def counts(self) -> DataFrame:
        """Return the `user_count` of each table that at least one user can access."""
        remaining_counts = self.further.select(*TABLE_KEY, lit(1).alias("user_count"))
        partial_counts = self.widest.drop(*_WIDEST_IDENTITY_KEY).unionByName(
            remaining_counts
        )
        return partial_counts.groupBy(*TABLE_KEY).agg(
            F.sum("user_count").alias("user_count")
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add `reaches`: whether the row's `user_name` has access to its table."""
        joined = skew_join(df, self.widest, TABLE_KEY, "left")
        for users, join_key, flag_col in (
            (self.members, _USER_WIDEST_IDENTITY_KEY, "_by_widest"),
            (self.further, _USER_TABLE_KEY, "_otherwise"),
        ):
            joined = skew_join(
                joined, users.withColumn(flag_col, lit(True)), join_key, "left"
            )
        return joined.selectExpr(
            *df.columns, "(_by_widest OR _otherwise) IS TRUE AS reaches"
        )
