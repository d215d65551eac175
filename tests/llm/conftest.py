"""Corpus directory fixtures shared across test modules."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def large_corpus(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "conversations"):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
