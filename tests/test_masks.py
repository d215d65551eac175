"""Tests for mask functions, mask selection and the leak audit. All data is synthetic."""

import hashlib
import math
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tablewarden import MaskRegistry, TableMasks, Warehouse, mask_columns
from tablewarden.audits.privacy import mask_leak_audit
from tablewarden.errors import MaskPolicyError, UnsupportedColumnTypeError
from tablewarden.functions import masks
from tablewarden.functions.mask_types import base_type, mask_type_of, resolve_mask_type
from tablewarden.queries import payroll, sql
from tablewarden.session import session_settings
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)


def _fnv1a(value: int) -> int:
    state = 14695981039346656037
    for byte in value.to_bytes(8, "little", signed=True):
        state = (state ^ byte) * 1099511628211 % 2**64
    return state - 2**64 * (state >= 2**63)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bigint_mask_matches_fnv1a_hash(spark, ansi):
    rng = random.Random(1)
    values = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    df = create_df(
        spark,
        [(value, value) for value in [*values, None]],
        "raw bigint, masked bigint",
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = dict(collect_sorted_tuples(mask_columns(df, ["masked"])))
    assert actual == {value: _fnv1a(value) for value in values} | {None: None}


@pytest.mark.parametrize(
    ("value", "declared", "masked", "masked_null"),
    [
        ("' Zoé'", None, hashlib.md5(" Zoé".encode()).hexdigest(), None),
        ("1", None, "-559580957", None),
        ("1L", None, str(_fnv1a(1)), None),
        ("1L", "int4", "-559580957", None),
        ("'1'", "bigint", str(_fnv1a(1)), None),
        ("'XA'", "CHAR(2)", "**", "**"),
        ("'XA'", "nchar (8)", "***", "***"),
        ("'X'", "char", "*", "*"),
        ("1Y", None, None, None),
        ("1S", None, "-999", "-999"),
        ("123.45", None, "-999.00", "-999.00"),
        ("12.34", None, None, None),
        ("1F", None, "-999.0", "-999.0"),
        ("1D", None, "-999.0", "-999.0"),
        ("true", None, "false", "false"),
        ("DATE '2025-01-02'", None, "0001-01-01", "0001-01-01"),
        ("TIMESTAMP_NTZ '2025-01-02'", None, *["0001-01-01 00:00:00"] * 2),
        ("TIMESTAMP_LTZ '2025-01-02'", None, *["0001-01-01 00:00:00"] * 2),
        ("TIME '08:30:00'", None, "00:00:00", "00:00:00"),
        ("'08:30:00+02'", "time with time zone", "00:00:00", "00:00:00"),
        ("'[1]'", "super", '{"*": "*"}', '{"*": "*"}'),
        ("parse_json('[1]')", None, '{"*":"*"}', '{"*":"*"}'),
        ("map('a', 'b')", None, "{* -> *}", "{* -> *}"),
    ],
)
def test_default_masks_return_expected_values_and_preserve_types(
    spark, value, declared, masked, masked_null
):
    conf = {"spark.sql.timeType.enabled": "true", "spark.sql.session.timeZone": "UTC"}
    with session_settings(spark, conf):
        df = spark.range(2).selectExpr("id", f"if(id = 0, {value}, NULL) AS value")
        masked_df = mask_columns(df, ["value"], declared_types={"value": declared})
        assert masked_df.dtypes == df.dtypes
        assert collect_sorted_tuples(masked_df.selectExpr("id", "string(value)")) == [
            (0, masked),
            (1, masked_null),
        ]


def test_detects_char_column_in_spark_table(spark):
    spark.sql("CREATE TABLE countries (code CHAR(2), name VARCHAR(40)) USING parquet")
    spark.sql("INSERT INTO countries VALUES ('XA', '')")
    masked_df = mask_columns(spark.table("countries"), ["code", "name"])
    assert collect_sorted_tuples(masked_df) == [("**", hashlib.md5(b"").hexdigest())]


def test_column_matching_is_case_sensitive_and_handles_special_characters(spark):
    df = create_df(spark, [(1.0, 2.0, 3.0)], "`a.b` double, `c``d` double, Pay double")
    table_masks = TableMasks(df.schema, ["a.b", "c`d", "pay", "a.b"])
    assert collect_sorted_tuples(table_masks.apply(df)) == [(-999.0, -999.0, 3.0)]
    assert collect_sorted_tuples(
        table_masks.report(spark), "column_name", "outcome"
    ) == [
        ("a.b", "masked"),
        ("c`d", "masked"),
        ("pay", "missing"),
    ]


def test_unsupported_types_raise_unless_skipped_or_nulled(spark):
    df = create_df(spark, [(b"x", ["y"])], "blob binary, tags array<string>")
    with pytest.raises(UnsupportedColumnTypeError, match="blob"):
        mask_columns(df, df.columns)
    assert collect_sorted_tuples(
        mask_columns(df, df.columns, on_unsupported="skip")
    ) == [(b"x", ["y"])]
    nulled_df = mask_columns(df, df.columns, on_unsupported="null")
    assert (collect_sorted_tuples(nulled_df), nulled_df.dtypes) == (
        [(None, None)],
        df.dtypes,
    )


def test_custom_masks_are_idempotent_and_do_not_override_defaults(spark):
    registry = (
        MaskRegistry()
        .register("mail", "text", masks.email_domain_only)
        .register("born", "date", masks.year_only)
        .register("pay", "NUMERIC(6,2)", masks.amount_band(500))
    )
    df = create_df(
        spark,
        [
            ("a@b@C.example", date(1980, 5, 6), Decimal("-0.01")),
            ("", None, Decimal("-9999.99")),
        ],
        "mail string, born date, pay decimal(6,2)",
    )
    policies = {name: name for name in df.columns}
    custom_masks = TableMasks(df.schema, [], policies=policies, registry=registry)
    expected = [("***", None, None), ("***@C.example", date(1980, 1, 1), Decimal(-500))]
    assert (
        collect_sorted_tuples(custom_masks.apply(df))
        == collect_sorted_tuples(custom_masks.apply(custom_masks.apply(df)))
        == expected
    )
    assert set(
        collect_sorted_tuples(mask_columns(df, ["pay"], registry=registry), "pay")
    ) == {(-999,)}


def test_invalid_policies_are_rejected(spark):
    registry = MaskRegistry().register("year", "date", masks.year_only)
    for policy, message in (
        ("year", "masks date columns, not bigint"),
        ("day", "no policy"),
    ):
        with pytest.raises(MaskPolicyError, match=message):
            mask_columns(spark.range(1), [], policies={"id": policy}, registry=registry)
    for name, input_type in (("year", "date"), ("shape", "geometry")):
        with pytest.raises(MaskPolicyError):
            registry.register(name, input_type, masks.year_only)


def test_mask_type_resolution_matches_in_python_and_spark(spark):
    expected = {
        " NVARCHAR (40) ": "varchar",
        "\tfloat \n": "double_precision",
        "timestamp(6) with time zone": "timestamp",
        "double  precision": None,
        "integer[]": None,
        "": None,
    }
    df = create_df(spark, zip(expected), "data_type string").withColumn(
        "base_type", base_type()
    )
    assert (
        dict(collect_sorted_tuples(df.select("data_type", mask_type_of()))) == expected
    )
    assert {name: resolve_mask_type(name) for name in expected} == expected


def test_masking_uses_one_codegen_projection_and_prunes_constant_masked_columns(
    spark, sample_dir
):
    df = Warehouse(spark, sample_dir)["payslips"].select(
        "person_id", "email", "gross_pay"
    )
    plan = get_physical_plan(mask_columns(df, df.columns))
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert "ReadSchema: struct<person_id:bigint,email:string>" in plan


def test_masking_all_columns_stays_under_jit_method_size_limit(
    spark, sample_dir, capsys
):
    payroll.mask_all_types(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_read_as_user_matches_per_viewer_query(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    columns = payroll.PII_COLUMNS
    viewers = payroll.get_payslip_viewers(warehouse, columns)
    df = warehouse["payslips"].select(
        *payroll.PAYSLIP_REVISION_KEY, "opened_by", *columns
    )
    expected = (
        connect_duckdb(odd_dir).sql(sql.statement("masked_read_per_viewer")).fetchall()
    )
    for user in {row[2] for row in expected} - {None}:
        user_df = df.where(col("opened_by") == user)
        actual = viewers.read_as(user_df, TableMasks(df.schema, columns), user)
        assert_same_rows(actual, [row for row in expected if row[2] == user])


def test_leak_audit_matches_python_reference(spark, data_dir):
    query = (
        f"SELECT payslip_id, revision, masked FROM ({sql.statement('payslip_masks')})"
    )
    masked_by_key = {
        row[:2]: row[2] for row in connect_duckdb(data_dir).sql(query).fetchall()
    }
    min_datetime = datetime(1, 1, 1)
    temporal_masks = {
        "birth_date": min_datetime.date(),
        "issued_at": min_datetime,
        "received_at": min_datetime.replace(tzinfo=timezone.utc),
    }
    rows = read_rows(data_dir, "payslips")
    pairs = [
        (row, masked_by_key[row["payslip_id"], row["revision"]] | temporal_masks)
        for row in rows
    ]

    def count_distinct(values) -> int:
        normalized = {
            "NaN" if isinstance(v, float) and math.isnan(v) else v for v in values
        }
        return len(normalized - {None})

    expected = [
        (
            name,
            sum(raw[name] is not None for raw, _ in pairs),
            sum(
                raw[name] is not None and raw[name] == masked[name]
                for raw, masked in pairs
            ),
            count_distinct(raw[name] for raw, _ in pairs),
            count_distinct(masked[name] for _, masked in pairs),
        )
        for name in pairs[0][1]
    ]
    assert_same_rows(payroll.mask_leak_audit(spark, data_dir), expected)


def test_leak_audit_reports_collisions_and_handles_empty_tables(spark):
    registry = MaskRegistry().register("tens", "bigint", masks.amount_band(10))
    df = spark.range(25)
    table_masks = TableMasks(df.schema, [], policies={"id": "tens"}, registry=registry)
    assert collect_sorted_tuples(mask_leak_audit(df, table_masks)) == [
        ("id", 25, 3, 25, 3)
    ]
    assert collect_sorted_tuples(
        mask_leak_audit(df.where(lit(False)), table_masks)
    ) == [("id", 0, 0, 0, 0)]
