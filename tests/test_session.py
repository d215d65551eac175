"""Tests for concurrent step execution and temporary session configuration."""

import time

import pytest

from tablewarden.session import (
    get_broadcast_threshold,
    run_concurrently,
    session_defaults,
    session_settings,
)


def test_steps_inherit_local_properties_and_return_in_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    )
    assert results == [3, "nightly"]


def test_step_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


@pytest.mark.parametrize(
    ("text", "size"), [("10485760b", 10 << 20), ("2G", 2 << 30), ("7", 7)]
)
def test_get_broadcast_threshold_parses_size_units(spark, text, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


def test_session_defaults_preserve_existing_settings_and_reset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {partitions_key: "999", max_records_key: "5"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(max_records_key)) == (
            "8",
            "5",
        )
    assert spark.conf.get(max_records_key, None) is None
