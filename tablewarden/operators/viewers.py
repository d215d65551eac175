"""Resolve whether each user sees a column raw or masked.

Among the policy attachments that apply to a user (public, direct or through a role), the highest
priority wins, and masking wins ties. Both rules are encoded in a single precedence score, the
`strength` column, so conflicts can be resolved with `max`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from tablewarden.functions.mask_types import is_unmask_policy
from tablewarden.keys import COLUMN_KEY, GRANTEE_KEY, IDENTITY_KEY, TableName
from tablewarden.operators.attachments import get_parseable_attachments
from tablewarden.operators.catalog import rename_model_to_table, filter_by_table
from tablewarden.operators.column_masks import TableMasks, column
from tablewarden.operators.identities import EXEMPTABLE_TYPES
from tablewarden.operators.memberships import get_user_privilege_sources
from tablewarden.operators.skew import Lookup, skew_join, tiled_join
from tablewarden.storage.scratch import checkpoint


def is_raw(precedence: Column | str = "strength") -> Column:
    """Return whether the winning precedence leaves the value raw. Null (no policy) counts as raw."""
    return zeroifnull(precedence) % 2 == 0


def compute_grantee_precedence(attached_policies: DataFrame) -> DataFrame:
    """Compute the maximum `strength` per column and grantee: 2 * priority, plus 1 for a mask."""
    precedence = col("priority").cast("bigint") * 2 + (~is_unmask_policy()).cast(
        "bigint"
    )
    return checkpoint(
        get_parseable_attachments(attached_policies)
        .groupBy(*COLUMN_KEY, *GRANTEE_KEY)
        .agg(F.max(precedence).alias("strength"))
    )


def get_public_precedence(precedence_df: DataFrame) -> DataFrame:
    """Return each column's `public_strength`, the default if no user or role attachment applies."""
    public_precedence = expr(
        "max(if(grantee_type = 'public', strength, NULL)) AS public_strength"
    )
    return precedence_df.groupBy(*COLUMN_KEY).agg(public_precedence)


def _filter_user_and_role_grantees(precedence_df: DataFrame) -> DataFrame:
    """Keep user and role grantees, renaming the grantee columns to identity columns."""
    exemptable_df = precedence_df.where(col("grantee_type").isin(*EXEMPTABLE_TYPES))
    return exemptable_df.withColumnsRenamed(
        dict(zip(GRANTEE_KEY, IDENTITY_KEY, strict=True))
    )


def _filter_applicable_sources(privilege_sources: DataFrame) -> DataFrame:
    """Keep each user's own identity and roles. Attachments are not inherited from other users."""
    return privilege_sources.where(
        "identity_type = 'role' OR identity_type = 'user' AND identity_name = user_name"
    )


def compute_user_precedence(
    precedence_df: DataFrame, privilege_sources: DataFrame
) -> DataFrame:
    """Compute the winning `strength` for each user and column with a direct or role attachment."""
    joined_df = skew_join(
        _filter_user_and_role_grantees(precedence_df),
        get_public_precedence(precedence_df),
        COLUMN_KEY,
    )
    effective_precedence = joined_df.selectExpr(
        *COLUMN_KEY, *IDENTITY_KEY, "greatest(strength, public_strength) AS strength"
    )
    return (
        tiled_join(
            _filter_applicable_sources(privilege_sources),
            effective_precedence,
            IDENTITY_KEY,
        )
        .groupBy("user_name", *COLUMN_KEY)
        .agg(F.max("strength").alias("strength"))
    )


def compute_viewer_column_effects(
    precedence_df: DataFrame, privilege_sources: DataFrame
) -> DataFrame:
    """Compute the winning `priority` and its `effect` ('raw' or 'masked') per user and column.

    Users covered only by public attachments are omitted.
    """
    effects = compute_user_precedence(precedence_df, privilege_sources).select(
        "user_name",
        *COLUMN_KEY,
        shiftright("strength", 1).cast("int").alias("priority"),
        when(is_raw(), "raw").otherwise("masked").alias("effect"),
    )
    return rename_model_to_table(effects)


@dataclass(frozen=True)
class TableViewers:
    """Per-user visibility (raw or masked) for selected columns of one table.

    `public_raw` maps each column to whether it is unmasked for the public. `exceptions` has one
    row per user with direct or role attachments, with a `sees_raw` array in `public_raw` order.
    """

    public_raw: dict[str, bool]
    exceptions: Lookup

    @classmethod
    def resolve(
        cls,
        table: TableName,
        columns: Sequence[str],
        attached_policies: DataFrame,
        identities: DataFrame,
    ) -> "TableViewers":
        """Resolve the attachments on `columns` of `table` for all users."""
        precedence_df = compute_grantee_precedence(
            filter_by_table(attached_policies, table)
        )
        precedence_df = precedence_df.where(col("column_name").isin(*columns))
        public_df = get_public_precedence(precedence_df).select(
            "column_name", "public_strength"
        )
        public_precedence = dict.fromkeys(columns) | dict(public_df.take(len(columns)))

        def build_raw_flag(column_name: str) -> Column:
            user_precedence = F.max(
                when(col("column_name") == column_name, col("strength"))
            )
            return is_raw(
                greatest(user_precedence, lit(public_precedence[column_name]))
            )

        identity_precedence = _filter_user_and_role_grantees(precedence_df).select(
            *IDENTITY_KEY, "column_name", "strength"
        )
        exceptions = (
            skew_join(
                _filter_applicable_sources(
                    get_user_privilege_sources(identities, among=identity_precedence)
                ),
                identity_precedence,
                IDENTITY_KEY,
            )
            .groupBy(col("user_name").alias("_reader"))
            .agg(array(*map(build_raw_flag, public_precedence)).alias("sees_raw"))
        )
        public_raw = {
            name: (precedence or 0) % 2 == 0
            for name, precedence in public_precedence.items()
        }
        return cls(public_raw, Lookup.of(exceptions, ["_reader"]))

    def with_reader_flags(
        self, df: DataFrame, reader_col: str, row_key: Sequence[str]
    ) -> DataFrame:
        """Join the flags that `sees_raw` needs to a batch or streaming `df` on `reader_col`.

        `row_key` is used to salt high-volume readers, such as service accounts.
        """
        keyed_df = df.withColumn("_reader", column(reader_col))
        return self.exceptions.join(keyed_df, "left", spread_by=row_key)

    def sees_raw(self, column_name: str) -> Column:
        """Return whether the row's reader sees the column raw. Requires `with_reader_flags`."""
        column_index = list(self.public_raw).index(column_name)
        return coalesce(
            col("sees_raw")[column_index], lit(self.public_raw[column_name])
        )

    def read(
        self, df: DataFrame, masks: TableMasks, reader_col: str, row_key: Sequence[str]
    ) -> DataFrame:
        """Mask each row for the user in `reader_col`. Unknown users get the public view."""
        flagged_df = self.with_reader_flags(df, reader_col, row_key)
        return flagged_df.select(*masks.projection(df.columns, unless=self.sees_raw))

    def read_as(self, df: DataFrame, masks: TableMasks, user_name: str) -> DataFrame:
        """Mask a batch or streaming `df` for a single user, without a join."""
        user_row = self.exceptions.table.where(col("_reader") == user_name).first()
        raw_flags = (
            dict(zip(self.public_raw, user_row.sees_raw, strict=True))
            if user_row
            else self.public_raw
        )
        masked_cols = dict(zip(df.columns, masks.projection(df.columns), strict=True))
        return df.select(
            *(
                column(name) if raw_flags.get(name) else masked_cols[name]
                for name in masked_cols
            )
        )
