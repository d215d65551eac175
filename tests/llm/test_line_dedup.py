"""Tests for line-level deduplication across documents."""

from tablewarden.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import create_documents_df, collect_sorted

FOOTER = "all rights réserved!"


def test_keeps_shared_line_only_in_last_document(spark):
    texts = [
        f"first\n \t{FOOTER}\r\n\n{FOOTER}",
        "ALL RIGHTS RéSERVED!",
        f"{FOOTER}\nkept twice\n{FOOTER}",
        "ALL RIGHTS RÉSERVED!",
        None,
        "",
    ]
    result = collect_sorted(drop_shared_lines(create_documents_df(spark, texts)))
    assert [row.text for row in result] == ["first\n", "", *texts[2:]]
    assert [row.n_lines for row in result] == [4, 1, 3, 1, 1, 1]
    assert [row.n_dropped for row in result] == [2, 1, 0, 0, 0, 0]


def test_keeps_short_lines_and_lines_in_only_two_documents(spark):
    texts = [f"{FOOTER[1:]}\n{FOOTER}\n{FOOTER}"] * 2 + [FOOTER[1:]]
    assert [
        row.text
        for row in collect_sorted(drop_shared_lines(create_documents_df(spark, texts)))
    ] == texts


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rare_line = "only two documents hold this line"
    rows = [(1, f"{FOOTER}\n{rare_line}")] * 2 + [
        (1, f"a\n{FOOTER}"),
        (2, f"{rare_line}\n{FOOTER}"),
    ]
    input_df = spark.createDataFrame(
        [*rows, (3, FOOTER), (None, FOOTER)], "doc_id long, text string"
    )
    result = collect_sorted(
        drop_shared_lines(
            input_df.selectExpr("*", "'x' lines", "'y' row", "'z' n_lines")
        )
    )
    assert sorted(row.text for row in result[:3]) == ["a", rare_line, rare_line]
    assert [row.text for row in result[3:]] == [rare_line, FOOTER, ""]
    assert (result[0].lines, result[0].row, result[0].n_lines) == ("x", "y", 2)


def test_preserves_line_order_in_long_document(spark):
    numbers = [str(number) for number in range(100_000)]
    texts = [f"\n{FOOTER}\n".join(numbers), FOOTER, FOOTER]
    assert collect_sorted(drop_shared_lines(create_documents_df(spark, texts)))[
        0
    ].text == "\n".join(numbers)
