"""Tests for writing text files partitioned by key."""

from pathlib import Path

from tablewarden.storage.scripts import Scripts
from tests.support import create_df, collect_sorted_tuples, read_script_lines

PLAN_SCHEMA = "project_name string, phase string, statement string"


def test_scripts_match_spark_partition_layout_without_sidecar_files(spark, tmp_path):
    project_names = [
        "shop",
        "a/b",
        "../up",
        "x=1%2F",
        "{[^*?]}#:\\",
        'it\'s "so"\t',
        "",
        None,
    ]
    plan_df = create_df(
        spark,
        [(name, "grant", f"é {i};") for i, name in enumerate(project_names)],
        PLAN_SCHEMA,
    )
    plan_df.drop("phase").write.partitionBy("project_name").text(
        str(tmp_path / "plain")
    )
    output_dir = Path(Scripts(spark, str(tmp_path / "scripts")).write(plan_df))

    def list_partition_dirs(root: Path) -> set[str]:
        return {path.name for path in root.iterdir() if path.is_dir()}

    assert list_partition_dirs(output_dir) == list_partition_dirs(tmp_path / "plain")
    assert collect_sorted_tuples(
        spark.read.text(str(output_dir))
    ) == collect_sorted_tuples(spark.read.text(f"{tmp_path}/plain"))
    filenames = {path.name for path in output_dir.rglob("*") if path.is_file()}
    assert {name for name in filenames if not name.startswith("part-")} == {"_SUCCESS"}


def test_empty_plan_writes_complete_version(spark, tmp_path):
    scripts = Scripts(spark, tmp_path.as_uri())
    scripts.write(create_df(spark, [], PLAN_SCHEMA))
    assert scripts.exists() and read_script_lines(tmp_path) == []


def test_scripts_are_written_to_non_local_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.scripts.link./out", tmp_path.as_uri())
    plan_df = create_df(
        spark, [("shop", "grant", "a;"), ("shop", "revoke", "b;")], PLAN_SCHEMA
    )
    Scripts(spark, "viewfs://scripts/out/run").write(plan_df)
    assert read_script_lines(tmp_path / "run", "project_name=shop") == ["b;", "a;"]
