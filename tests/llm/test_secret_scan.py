"""Tests for secret detection and classification. All credentials are synthetic."""

import random
import re
from hashlib import sha256

from tablewarden.llm.queries import secret_spans
from tablewarden.llm.secret_scan import classify_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, collect_sorted

FILES_SCHEMA = "doc_id long, text string, author string, project string"
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_base_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "= ",
        ":",
        '"',
        " ",
        "🧿",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    texts.append("é " * 2_500_000 + "Secret : 'k3y-made-up'")
    input_df = create_documents_df(spark, texts).selectExpr("*", "'web' AS source")
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        collect_sorted(secret_spans(spark, str(tmp_path))), texts, strict=True
    ):
        expected = find_base_spans(text)
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_PATTERNS
        ] == expected
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        for kind in BASE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_assignment_span_includes_keyword_but_hash_covers_only_value(spark):
    value = "0a1b2c3d4e5f" * 2
    texts = [f"é Token = '{value}'", f"passwd:{value} secret=short"]
    result = collect_sorted(
        scan_secrets(
            create_documents_df(spark, texts).selectExpr("*", "'web' AS source")
        )
    )
    assert [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in result
    ] == [
        [("assign", 2, 35), ("hex", 11, 35)],
        [("assign", 0, 31), ("hex", 7, 31)],
    ]
    hashes = {secret.secret_hash for row in result for secret in row.secrets}
    assert hashes == {sha256(value.encode()).hexdigest()}


def test_classifies_secrets_by_owner_and_repository_counts(spark):
    locations_by_secret = {
        "manual7Qx2": [(f"author{n}", f"project{n}") for n in range(3)],
        "forked8Zp1": [(f"author{n % 2}", f"project{n}") for n in range(10)],
        "team5Hw9Lr": [("ann", "shop"), ("bo", "shop")],
        "mine3Kd8Vt": [("ann", f"project{n}") for n in range(20)]
        + [("ann", "project0")],
        "nobody4Fj6": [(None, None)],
        "changeme42": [("ann", "shop")],
    }
    rows = [
        (f"token={value}", *location)
        for value, locations in locations_by_secret.items()
        for location in locations
    ]
    files_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], FILES_SCHEMA
    )
    result = classify_secrets(
        files_df.union(files_df), owner="author", repository="project"
    ).collect()
    assert len(result) == len(rows)
    values_by_hash = {
        sha256(value.encode()).hexdigest(): value for value in locations_by_secret
    }
    assert {
        values_by_hash[r.secret_hash]: (r.n_owners, r.n_repositories, r.verdict)
        for r in result
    } == {
        "manual7Qx2": (3, 3, "example"),
        "forked8Zp1": (2, 10, "example"),
        "team5Hw9Lr": (2, 1, "shared"),
        "mine3Kd8Vt": (1, 20, "live"),
        "nobody4Fj6": (0, 0, "live"),
        "changeme42": (1, 1, "placeholder"),
    }


def test_drops_examples_of_extended_kinds_but_always_keeps_base_kinds(spark):
    live_token = "ghp_" + "m4deUp" * 5
    example_token = "xoxb-" + "n0tRea1" * 4
    texts = [
        f"é {live_token} db://app:made7up9@host",
        *[f"{example_token} passwd=made8up"] * 3,
        f"token={live_token}",
    ]
    rows = [
        (doc_id, text, f"author{doc_id % 4}", "p")
        for doc_id, text in enumerate([*texts, None])
    ]
    files_df = spark.createDataFrame(
        [*rows, (None, "Zm9v" * 4 + "bWFkZTd1cA8x" * 2, None, None)], FILES_SCHEMA
    )
    name_collision_df = files_df.selectExpr("*", "1 AS secrets", "2 AS owner")
    result = collect_sorted(
        scan_secrets(name_collision_df, owner="author", repository="project")
    )
    assert [
        [(secret.kind, secret.verdict) for secret in row.secrets] for row in result
    ] == [
        [("prefixed", "live"), ("url_password", "live")],
        *[[("assign", "example")]] * 3,
        [("assign", "live")],
        [],
        [("opaque", "live")],
    ]
    assert [texts[0][secret.start : secret.end] for secret in result[0].secrets] == [
        live_token,
        "made7up9",
    ]
    assert result[0].owner == 2
