"""Tests for the corpus pipeline, using the sample corpus plus a synthetic case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tablewarden.llm.sentence_pieces import decode_pieces, load_piece_model
from tests.llm.corpus import generate_words

FIRST_ID = 10**6


def test_each_stage_filters_its_cases_and_preserves_clean_texts(
    spark, sample_dir, tmp_path
):
    rng = random.Random(9)

    def generate_text():
        return " ".join(generate_words(rng, 150))

    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    original = generate_text()
    footer = "a footer that three documents share"
    bodies = [generate_text() for _ in "abc"]
    cases = [
        (f"idiot {generate_text()} stupid moron scum loser", "gone"),
        (f"{bodies[0]}\n{footer}", bodies[0]),
        (f"{bodies[1]}\n{footer}", bodies[1]),
        (f"{bodies[2]}\n{footer}", f"{bodies[2]}\n{footer}"),
        (original, original),
        (f"{original} with more", "gone"),
        (f"{generate_text()} {benchmark_text} {generate_text()}", "gone"),
        (None, None),
        ("", ""),
    ]
    added_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, (text, _) in enumerate(cases, FIRST_ID)
    ]
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    table = pa.concat_tables([table, pa.Table.from_pylist(added_rows, table.schema)])
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")

    rows = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), load_piece_model()
    ).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert [texts.get(row["doc_id"], "gone") for row in added_rows] == [
        expected for _, expected in cases
    ]
    assert len(texts) == len(rows) and all(row.round_trips for row in rows)


def test_cleaning_stages_preserve_schema_and_edge_case_rows(spark, sample_dir):
    shared_line = "a line that three documents share"
    rows = [
        (doc_id, f"text {doc_id}\n{shared_line}", 40, "x", "y")
        for doc_id in (1, 1, 2, 3)
    ] + [(None,) * 5]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, row string, kept string"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.collect(), docs_df.schema)
    assert list(map(tuple, docs_df.orderBy("doc_id").collect())) == [
        rows[-1],
        *((doc_id, f"text {doc_id}", 6, "x", "y") for doc_id in (1, 1, 2)),
        rows[-2],
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
