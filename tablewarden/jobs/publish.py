"""Jobs that write masked copies of tables.

Masks are applied in the task that reads the source, before any shuffle or write, so raw values of
masked columns never reach disk. If an earlier run left a column unmasked, a job first updates the
copy and then raises `ExposedVersionsError`, until the superseded versions have been deleted.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tablewarden.errors import NothingToMaskError, UnsupportedColumnTypeError
from tablewarden.functions.hashing import set_fingerprint
from tablewarden.functions.timestamps import utc_day
from tablewarden.keys import TableName
from tablewarden.operators.catalog import get_declared_types
from tablewarden.operators.column_masks import OnUnsupported, TableMasks, column
from tablewarden.operators.masking_rules import get_columns_to_mask
from tablewarden.operators.ordering import get_last_row_per_key
from tablewarden.session import run_concurrently
from tablewarden.sources.schemas import create_literal_df
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.masked import (
    check_no_exposed_versions,
    mark_masked,
    mask_for_storage,
    find_unmasked_columns,
)
from tablewarden.storage.scratch import Staging
from tablewarden.storage.versioned import MERGE_NUMBER, MergedTable, VersionedTable

_UNDATED = "undated"


def resolve_table_masks(
    tables: TableSource,
    project_name: str,
    table: TableName,
    schema: StructType,
    **options,
) -> TableMasks:
    """Resolve a table's masks from the project's rules and the types declared in the catalogue.

    `options` are passed to `TableMasks`. Raises `NothingToMaskError` if the rules list no columns,
    since a misspelt project or table name would otherwise cause raw data to be published.
    """
    columns_to_mask = get_columns_to_mask(
        tables["masking_rules"], project_name, table[-1]
    )
    if not columns_to_mask:
        raise NothingToMaskError(
            f"project {project_name} lists no column of {table[-1]}"
        )
    declared_types = get_declared_types(
        tables["catalog_columns"], table, columns_to_mask
    )
    return TableMasks(schema, columns_to_mask, declared_types=declared_types, **options)


def publish_masked_table(
    df: DataFrame, masks: TableMasks, output_dir: str
) -> DataFrame:
    """Atomically overwrite `output_dir/copy` with the masked `df`, and return the copy.

    The outcome for each configured column is written to `output_dir/mask_report`.
    """
    spark = df.sparkSession
    table = VersionedTable(spark, f"{output_dir}/copy")
    masked_df, _ = run_concurrently(
        spark,
        lambda: table.replace(mask_for_storage(df, masks), masks.digest()),
        lambda: VersionedTable(spark, f"{output_dir}/mask_report").replace(
            masks.report(spark)
        ),
    )
    check_no_exposed_versions(masks, table)
    return masked_df


def export_masked_tables(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
    output_dir: str,
    run_label: str,
) -> dict[str, DataFrame]:
    """Write a masked copy of each named table, given as a DataFrame and the columns to mask.

    Keys are masked consistently across tables, so the copies can still be joined. All masks are
    resolved before anything is written. Each export needs a unique `run_label`, such as its date.
    A restart with the same label writes only copies that are missing or whose masks have changed.
    """
    masks = {
        name: TableMasks(df.schema, columns) for name, (df, columns) in tables.items()
    }
    if not tables:
        return {}
    spark = next(iter(tables.values()))[0].sparkSession

    def export_table(name: str) -> DataFrame:
        target = VersionedTable(spark, f"{output_dir}/{name}")
        label = f"{run_label}-{masks[name].digest()}"
        latest_version = target.newest()
        if latest_version is None or latest_version.label != label:
            target.replace(mask_for_storage(tables[name][0], masks[name]), label)
        check_no_exposed_versions(masks[name], target)
        return target.read()

    masked_dfs = run_concurrently(
        spark, *(partial(export_table, name) for name in tables)
    )
    return dict(zip(tables, masked_dfs, strict=True))


def compare_unsupported_modes(
    df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish `df` in each `on_unsupported` mode, to help choose between them.

    Returns one row per `mode` and column, with its `outcome` and its non-null count in the copy
    (`filled_rows`).
    """
    spark = df.sparkSession

    def evaluate_mode(mode: OnUnsupported) -> DataFrame:
        try:
            masks = TableMasks(df.schema, columns, on_unsupported=mode)
        except UnsupportedColumnTypeError:
            refused_rows = [(name, "refused", None) for name in columns]
            schema = "column_name string, outcome string, filled_rows bigint"
            report = create_literal_df(spark, refused_rows, schema)
        else:
            report = _count_non_null_values(
                publish_masked_table(df, masks, f"{output_dir}/{mode}"), masks
            )
        return report.select(lit(mode).alias("mode"), "*")

    reports = run_concurrently(
        spark, *(partial(evaluate_mode, mode) for mode in ("skip", "null", "raise"))
    )
    return reduce(DataFrame.unionByName, reports)


def _count_non_null_values(masked_df: DataFrame, masks: TableMasks) -> DataFrame:
    counts = (
        struct(
            lit(name).alias("column_name"),
            lit(outcome).alias("outcome"),
            count(lit(None) if outcome == "missing" else column(name)).alias(
                "filled_rows"
            ),
        )
        for name, outcome, _ in masks.outcomes
    )
    return masked_df.agg(array(*counts).alias("counts")).select(inline("counts"))


class MaskedCopy:
    """A masked copy maintained by upserting batches of new and updated rows.

    It keeps the row with the highest `revision` for each masked `key`, breaking ties by earliest
    merge. The revision column must stay unmasked, since masking does not preserve ordering.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        masks: TableMasks,
        key: Sequence[str],
        revision: str,
    ) -> None:
        if revision in masks.masks:
            raise ValueError(f"the revision column {revision} must not be masked")
        order_by = [revision, -col(MERGE_NUMBER)]
        self.table = MergedTable(
            spark,
            path,
            lambda df: get_last_row_per_key(df, key, order_by).to(df.schema),
        )
        self._masks = masks
        self._versions_by = [*key, revision]

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Mask the raw `batch_df` and merge it atomically, unless `label` was already merged."""
        self._mask_stored_rows()
        self._merge(mask_for_storage(batch_df, self._masks), label)
        check_no_exposed_versions(self._masks, self.table)

    def merge_by_month(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Merge `df` in one batch per UTC month of `timestamp_col`, and return the compacted copy.

        A batch is identified by its month and a fingerprint of its keys and revisions. A restart
        therefore resumes where the job stopped, while months with new or updated rows are merged
        again.
        """
        self._mask_stored_rows()
        month = coalesce(date_format(utc_day(timestamp_col), "yyyy_MM"), lit(_UNDATED))
        masked_df = mask_for_storage(df.withColumn("_month", month), self._masks)
        with Staging(df.sparkSession) as staging:
            staged_df = staging.keep(masked_df, partition_by=["_month"])
            versions = staged_df.select("_month", *self._versions_by).distinct()
            fingerprints = dict(
                versions.groupBy("_month")
                .agg(set_fingerprint(*self._versions_by))
                .collect()
            )
            for partition in sorted(
                fingerprints, key=lambda name: (name != _UNDATED, name)
            ) or [_UNDATED]:
                batch_df = staged_df.where(col("_month") == partition).drop("_month")
                self._merge(
                    batch_df, f"{partition}-{fingerprints.get(partition, 'empty')}"
                )
        self.table.compact()
        check_no_exposed_versions(self._masks, self.table)
        return self.table.read()

    def _merge(self, masked_df: DataFrame, label: str) -> None:
        self.table.merge(masked_df, f"{label}-{self._masks.digest()}")

    def _mask_stored_rows(self) -> None:
        """Backfill the stored rows with any masks added since they were merged."""
        if self.table.exists() and (
            unmasked_cols := find_unmasked_columns(
                self.table.read().schema, self._masks
            )
        ):
            stored_df = self.table.read().withColumns(
                {name: self._masks.masks[name] for name in unmasked_cols}
            )
            masked_df = mark_masked(
                stored_df.withColumn(MERGE_NUMBER, lit(0)), self._masks
            )
            self.table.replace(masked_df, self._masks.digest())
