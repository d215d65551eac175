"""Tests for versioned tables, scratch space and masked copies. All personal data is synthetic."""

import shutil
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tablewarden import TableMasks, mask_columns
from tablewarden.errors import (
    ExposedVersionsError,
    MissingCheckpointFolderError,
    UnsupportedColumnTypeError,
)
from tablewarden.jobs.publish import (
    MaskedCopy,
    export_masked_tables,
    publish_masked_table,
)
from tablewarden.storage.scratch import get_checkpoint_dir
from tablewarden.storage.scripts import Scripts
from tablewarden.storage.versioned import VersionedTable
from tests.support import create_df, collect_sorted_tuples, crash_before_write, stored

PEOPLE_SCHEMA = "id bigint, revision int, name string, received_at timestamp"


def _month_start(month: int) -> datetime:
    return datetime(2025, month, 1, tzinfo=timezone.utc)


def _read_parquet_as_text(folder: Path) -> str:
    return str(
        [pq.ParquetFile(path).read().to_pylist() for path in folder.rglob("*.parquet")]
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3), "first")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "x")
    assert (
        stored(spark, tmp_path).count() == 3
        and table.has("first")
        and not table.has("x")
    )

    assert table.replace(original_df.union(original_df)).count() == 6
    assert original_df.count() == 3


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), initial=lambda: spark.range(2))
    table.append(spark.range(3))
    table.append(spark.range(4))
    assert table.read().count() == 9
    Path(table.versions()[-1].path, "_SUCCESS").unlink()
    assert table.read().count() == 5


def test_long_scripts_are_split_into_ordered_part_files(spark, tmp_path):
    plan_df = spark.range(6000).selectExpr(
        "'p' || least(id % 5, 2) AS project_name",
        "if(id % 2 = 0, 'grant', 'revoke') AS phase",
        "md5(string(if(id % 3 = 0, 0, id))) AS statement",
    )
    output_dir = Path(Scripts(spark, str(tmp_path)).write(plan_df))
    part_files = sorted(output_dir.glob("*/part-*"))
    expected = sorted(
        (project, phase == "grant", statement)
        for project, phase, statement in collect_sorted_tuples(plan_df)
    )
    assert len(list(output_dir.glob("project_name=p2/part-*"))) > 1
    assert "".join(path.read_text() for path in part_files).split() == [
        row[-1] for row in expected
    ]


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(MissingCheckpointFolderError):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///checkpoints"
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"


def test_publish_replaces_copy_without_writing_raw_values(spark, tmp_path):
    for names in (["Secret One", "Secret Two"], ["Secret Three"]):
        df = create_df(
            spark, [(1, 1, name, _month_start(1)) for name in names], PEOPLE_SCHEMA
        )
        masks = TableMasks(df.schema, ["name", "received_at", "phone"])
        masked_df = publish_masked_table(df, masks, str(tmp_path))
        assert (masked_df.count(), masked_df.dtypes) == (len(names), df.dtypes)
    assert "Secret" not in _read_parquet_as_text(tmp_path)
    assert ("phone", "missing", None) in collect_sorted_tuples(
        stored(spark, tmp_path / "mask_report")
    )


def test_restarted_export_writes_only_missing_tables(spark, tmp_path):
    tables = {name: (spark.range(5), ["id"]) for name in ("parents", "children")}
    with crash_before_write("/children"):
        export_masked_tables(tables, str(tmp_path), "monday")
    masked_tables = export_masked_tables(tables, str(tmp_path), "monday")
    assert masked_tables["parents"].join(masked_tables["children"], "id").count() == 5
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 2


def test_export_rejects_unsupported_type_before_writing(spark, tmp_path):
    binary_df = spark.range(1).selectExpr("binary('x') AS blob")
    tables = {"a": (spark.range(1), ["id"]), "b": (binary_df, ["blob"])}
    with pytest.raises(UnsupportedColumnTypeError):
        export_masked_tables(tables, str(tmp_path), "monday")
    assert not list(tmp_path.iterdir())


def test_merge_resumes_and_keeps_highest_revision(spark, tmp_path):
    latest_rows = [
        (1, 2, None, _month_start(1)),
        (2, 3, "Secret", _month_start(12)),
        (3, 1, "Secret", None),
    ]
    stale_rows = [
        (1, 1, "Secret", _month_start(2)),
        (2, 1, "Secret", _month_start(1)),
        (1, 2, "Secret", _month_start(12)),
    ]
    df = create_df(spark, latest_rows * 2 + stale_rows, PEOPLE_SCHEMA)
    masks = TableMasks(df.schema, ["id", "name"])

    def open_masked_copy() -> MaskedCopy:
        return MaskedCopy(spark, str(tmp_path), masks, ["id"], "revision")

    with crash_before_write(str(tmp_path), after=2):
        open_masked_copy().merge_by_month(df, "received_at")
    assert open_masked_copy().table.read().count() == 3

    expected = collect_sorted_tuples(
        mask_columns(create_df(spark, latest_rows, PEOPLE_SCHEMA), ["id", "name"])
    )
    assert (
        collect_sorted_tuples(open_masked_copy().merge_by_month(df, "received_at"))
        == expected
    )
    labels = [
        version.label.split("-")[0] for version in open_masked_copy().table.versions()
    ]
    assert labels == ["undated", "2025_01", "2025_02", "2025_12", "compacted"]

    open_masked_copy().merge(df, "everything again")
    assert collect_sorted_tuples(open_masked_copy().table.read()) == expected
    assert "Secret" not in _read_parquet_as_text(tmp_path)


def test_merge_upserts_late_rows_into_already_merged_month(spark, tmp_path):
    initial_rows = [(1, 1, "Old", _month_start(1)), (2, 1, "Same", _month_start(2))]
    late_rows = [(1, 2, "Corrected", _month_start(1)), (3, 1, "New", _month_start(1))]
    for batch in (initial_rows, initial_rows + late_rows):
        df = create_df(spark, batch, PEOPLE_SCHEMA)
        masked_copy = MaskedCopy(
            spark, str(tmp_path), TableMasks(df.schema, ["id"]), ["id"], "revision"
        )
        merged_df = masked_copy.merge_by_month(df, "received_at")
    assert collect_sorted_tuples(merged_df, "name") == [
        ("Corrected",),
        ("New",),
        ("Same",),
    ]
    assert len(list(tmp_path.glob("*-2025_02-*"))) == 1


def test_each_export_writes_its_own_rows(spark, tmp_path):
    for day, num_rows in (("monday", 2), ("tuesday", 3)):
        masked_tables = export_masked_tables(
            {"people": (spark.range(num_rows), ["id"])}, str(tmp_path), day
        )
        assert masked_tables["people"].count() == num_rows


def _publish(rows, columns, folder):
    return publish_masked_table(rows, TableMasks(rows.schema, columns), str(folder))


def _export(rows, columns, folder):
    return export_masked_tables({"copy": (rows, columns)}, str(folder), "monday")[
        "copy"
    ]


def _merge(rows, columns, folder):
    masks = TableMasks(rows.schema, columns)
    masked_copy = MaskedCopy(
        rows.sparkSession, str(folder / "copy"), masks, ["id"], "revision"
    )
    return masked_copy.merge_by_month(rows, "received_at")


@pytest.mark.parametrize("write", [_publish, _export, _merge])
def test_job_fails_while_old_versions_expose_newly_masked_column(
    spark, tmp_path, write
):
    df = create_df(spark, [(1, 1, "Secret", _month_start(1))], PEOPLE_SCHEMA)
    expected = collect_sorted_tuples(mask_columns(df, ["id", "name"]))
    write(df, ["id"], tmp_path)
    with crash_before_write("/copy"):
        write(df, ["id", "name"], tmp_path)
    for _ in range(2):
        with pytest.raises(ExposedVersionsError) as exc_info:
            write(df, ["id", "name"], tmp_path)
    assert (
        collect_sorted_tuples(stored(spark, tmp_path / "copy"), *df.columns) == expected
    )

    for path in exc_info.value.paths:
        shutil.rmtree(path)
    assert collect_sorted_tuples(write(df, ["id", "name"], tmp_path)) == expected
    assert "Secret" not in _read_parquet_as_text(tmp_path)
