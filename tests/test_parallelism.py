"""Check that parallelism scales with data size under Spark's default thresholds."""

from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tablewarden import TableMasks, session
from tablewarden.audits import lineage
from tablewarden.operators import memberships, skew
from tablewarden.session import session_settings
from tablewarden.sources.warehouse import read_file_stream
from tablewarden.storage.buckets import BucketedTable
from tablewarden.storage.scratch import Staging, checkpoint
from tablewarden.streaming import job
from tablewarden.streaming.masked_feed import MaskedFeed
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

NUM_TASKS = 8


def _count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]


def test_skewed_membership_join_is_balanced_across_partitions(spark):
    def build_identity_expr(identity_type: str, name_expr: str) -> str:
        return f"named_struct('identity_type', '{identity_type}', 'identity_name', {name_expr})"

    users = spark.range(20_000).selectExpr(
        "string(id)",
        "'user'",
        f"if(id % 10 > 0, array({build_identity_expr('group', repr('staff'))}), NULL)",
    )
    roles = spark.range(100).selectExpr("string(id)", "'role'", "NULL")
    staff_group = spark.range(1).selectExpr(
        "'staff'",
        "'group'",
        f"transform(sequence(0, 99), n -> {build_identity_expr('role', 'string(n)')})",
    )
    identities = (
        users.union(roles)
        .union(staff_group)
        .toDF("identity_name", "identity_type", "member_of")
    )
    edges = checkpoint(
        memberships.get_direct_memberships(identities).withColumn("distance", lit(1))
    )
    row_counts = _count_rows_per_partition(memberships._extend_paths(edges, edges))
    assert (
        sum(row_counts) == 1_800_000
        and max(row_counts) <= 2 * sum(row_counts) / NUM_TASKS
    )


def test_high_fanout_lineage_join_is_balanced_across_partitions(spark):
    parent_key = ("'p' AS project_name", "'hub' AS unique_id")
    edges = checkpoint(
        spark.range(10_000).selectExpr(*parent_key, "string(id) AS child_id")
    )
    columns = checkpoint(
        spark.range(100).selectExpr(*parent_key, "string(id) AS column_name")
    )
    with Staging(spark) as staging:
        row_counts = _count_rows_per_partition(
            lineage._Children.of(edges, staging).join(columns)
        )
    assert (
        sum(row_counts) == 1_000_000
        and max(row_counts) <= 2 * sum(row_counts) / NUM_TASKS
    )


def test_tile_size_grows_when_hot_keys_exceed_limit(spark):
    left_df = spark.range(600).selectExpr("if(id < 300, 0, id % 15) AS key", "id")
    right_df = left_df.withColumnRenamed("id", "other")
    with patch.object(skew, "MAX_TILED_KEYS", 3):
        joined_df = skew.tiled_join(left_df, right_df, ["key"], tile_side=4)
    row_counts = _count_rows_per_partition(joined_df)
    assert (
        len(row_counts) > NUM_TASKS and max(row_counts) <= sum(row_counts) / NUM_TASKS
    )
    assert_same_rows(joined_df, collect_sorted_tuples(left_df.join(right_df, "key")))


def test_task_and_salt_counts_scale_with_data_size(spark, tmp_path):
    spark.range(200_000).selectExpr("md5(string(id)) AS key").write.parquet(
        str(tmp_path / "large")
    )
    large_df = spark.read.parquet(str(tmp_path / "large"))
    small_df = checkpoint(spark.range(10))
    with (
        patch.object(session, "STORED_BYTES_PER_TASK", 2**16),
        patch.object(skew, "STORED_BYTES_PER_TASK", 2**16),
        patch.object(SparkContext, "defaultParallelism", PropertyMock(return_value=2)),
    ):
        assert skew.estimate_task_count(small_df) == NUM_TASKS
        assert (
            min(
                skew.estimate_task_count(large_df),
                skew.estimate_task_count(checkpoint(large_df)),
            )
            > 90
        )
        assert skew.estimate_salt_count(large_df, small_df) > 30
        assert (
            skew.estimate_salt_count(small_df, small_df)
            == skew.estimate_salt_count(large_df, large_df)
            == skew.MIN_SALTS
        )


@pytest.mark.parametrize(
    ("cores", "asked", "partitions"), [(1, None, 3), (64, None, 3), (64, 2, 2)]
)
def test_state_partition_count_is_independent_of_core_count(
    spark, tmp_path, cores, asked, partitions
):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    stream = read_file_stream(spark, str(tmp_path / "in"), "id bigint")
    feed = MaskedFeed(
        spark, str(tmp_path / "out"), TableMasks(stream.schema, ["id"]), ["id"]
    )
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        patch.object(job, "STATE_PARTITIONS", 3),
        patch.object(
            SparkContext, "defaultParallelism", PropertyMock(return_value=cores)
        ),
    ):
        spark.conf.unset("spark.sql.shuffle.partitions")
        feed.catch_up(stream, asked)
    assert (
        len(list(Path(tmp_path, "out/checkpoint/state/0").glob("[0-9]*"))) == partitions
    )


def test_bucketed_table_key_lookup_prunes_partitions(spark):
    with Staging(spark) as staging:
        df = staging.keep(
            spark.range(50_000).selectExpr("id % 1000 AS key", "md5(string(id)) AS v")
        )
        pruned_df = BucketedTable(df, ["key"], staging, 2**16).around(
            df.where("key = 7")
        )
        assert pruned_df.where("key = 7").count() == 50 and pruned_df.count() < 5000
        assert (
            "_bucket"
            in get_physical_plan(pruned_df)
            .partition("PartitionFilters")[2]
            .partition("]")[0]
        )
