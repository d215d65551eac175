"""Shared fixtures. Set TEST_DATA_DIR to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tablewarden import build_session
from tests.odd_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample warehouses")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
