"""Queries that mask, publish and audit the governed payslips table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewarden.audits import privacy
from tablewarden.functions.masks import (
    MaskRegistry,
    amount_band,
    email_domain_only,
    year_only,
)
from tablewarden.functions.timestamps import utc_wall_clock
from tablewarden.jobs import publish
from tablewarden.mining.sketches import estimate_headcount
from tablewarden.operators.column_masks import TableMasks, get_maskable_columns
from tablewarden.operators.masking_rules import get_columns_to_mask
from tablewarden.operators.viewers import TableViewers
from tablewarden.sources.schemas import DECLARED_TYPES
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import new_scratch_path

PAYROLL_PROJECT = "core_mesh"
PAYSLIPS_TABLE = ("core_dw", "payroll", "payslips")
PAYSLIP_REVISION_KEY = ("payslip_id", "revision")
PII_COLUMNS = ("person_id", "full_name", "email", "gross_pay")


def payslip_masks(payslips: DataFrame, columns: Iterable[str], **options) -> TableMasks:
    """Build masks for the given payslip `columns` based on their declared types."""
    declared_types = DECLARED_TYPES["payslips"]
    return TableMasks(
        payslips.schema, columns, declared_types=declared_types, **options
    )


def build_masks_from_rules(tables: Warehouse) -> TableMasks:
    """Build the payslip masks from the payroll project's masking rules."""
    columns_to_mask = get_columns_to_mask(
        tables["masking_rules"], PAYROLL_PROJECT, PAYSLIPS_TABLE[-1]
    )
    return payslip_masks(tables["payslips"], columns_to_mask, on_unsupported="skip")


def get_payslip_viewers(tables: Warehouse, columns: Sequence[str]) -> TableViewers:
    """Resolve who can see the given payslip `columns` unmasked, based on the attached policies."""
    attached_policies = tables["attached_policies"]
    identities = tables["identities"]
    return TableViewers.resolve(PAYSLIPS_TABLE, columns, attached_policies, identities)


def _build_all_masks(payslips: DataFrame) -> TableMasks:
    return payslip_masks(payslips, get_maskable_columns(payslips.schema))


def mask_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every maskable payslip column according to its type.

    Dates and timestamps are returned as strings because many clients cannot represent year 1.
    """
    payslips = Warehouse(spark, data_dir)["payslips"]
    masks = _build_all_masks(payslips)
    string_casts = {
        "birth_date": col("birth_date").cast("string"),
        "issued_at": col("issued_at").cast("string"),
        "received_at": utc_wall_clock("received_at").cast("string"),
    }
    return payslips.select(*masks.projection(masks.masks)).withColumns(string_casts)


def publish_masked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the masked payslips with no exemptions applied and return the main columns."""
    tables = Warehouse(spark, data_dir)
    output_path = new_scratch_path(spark, "published")
    masked_df = publish.publish_masked_table(
        tables["payslips"], build_masks_from_rules(tables), output_path
    )
    return masked_df.select(
        *PAYSLIP_REVISION_KEY,
        *("person_id", "badge_no", "full_name", "email", "country_code"),
        *("pay_grade", "gross_pay", "tax_rate", "ytd_cents"),
        col("birth_date").cast("string"),
        *("shift_start", "is_contractor", "details"),
    )


def mask_unsupported_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skipping, blanking and rejecting payslip columns whose type cannot be masked."""
    return publish.compare_unsupported_modes(
        Warehouse(spark, data_dir)["payslips"],
        ["full_name", "signature", "home_address", "allowances"],
        new_scratch_path(spark, "mask-modes"),
    )


def custom_mask_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three user-defined generalization masks and one built-in mask to the payslips."""
    registry = (
        MaskRegistry()
        .register("email_domain_only", "varchar", email_domain_only)
        .register("year_only", "date", year_only)
        .register("pay_band", "decimal", amount_band(500))
    )
    policies = {
        "email": "email_domain_only",
        "birth_date": "year_only",
        "gross_pay": "pay_band",
    }
    payslips = Warehouse(spark, data_dir)["payslips"].select(
        *PAYSLIP_REVISION_KEY, "full_name", *policies
    )
    return payslip_masks(
        payslips, ["full_name"], policies=policies, registry=registry
    ).apply(payslips)


def masked_read_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each payslip according to the policies for the user who opened it."""
    tables = Warehouse(spark, data_dir)
    payslips = tables["payslips"].select(
        *PAYSLIP_REVISION_KEY, "opened_by", *PII_COLUMNS
    )
    viewers = get_payslip_viewers(tables, PII_COLUMNS)
    return viewers.read(
        payslips,
        payslip_masks(payslips, PII_COLUMNS),
        "opened_by",
        PAYSLIP_REVISION_KEY,
    )


def upsert_masked_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payslips into a masked copy in monthly batches, keeping each payslip's highest revision."""
    payslips = Warehouse(spark, data_dir)["payslips"].select(
        *PAYSLIP_REVISION_KEY,
        "employer_id",
        *PII_COLUMNS,
        "ytd_cents",
        "issued_at",
        "received_at",
    )
    masks = payslip_masks(payslips, ["payslip_id", *PII_COLUMNS])
    masked_copy = publish.MaskedCopy(
        spark, new_scratch_path(spark, "copy"), masks, ["payslip_id"], "revision"
    )
    return masked_copy.merge_by_month(payslips, "received_at").drop("received_at")


def mask_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values left unchanged by masking and check for hash collisions, per payslip column."""
    payslips = Warehouse(spark, data_dir)["payslips"]
    return privacy.mask_leak_audit(payslips, _build_all_masks(payslips))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslip groups that violate k-anonymity on the unmasked quasi-identifiers."""
    payslips = Warehouse(spark, data_dir)["payslips"]
    masked_df = payslip_masks(payslips, ["person_id"]).apply(payslips)
    quasi_identifiers = ["employer_id", "pay_grade", "is_contractor"]
    violations = privacy.k_anonymity_violations(
        masked_df, quasi_identifiers, person="person_id", record="payslip_id"
    )
    return violations.withColumnRenamed("record_count", "payslip_count")


def approx_masked_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct headcount per employer and month using only pseudonymized IDs."""
    payslips = Warehouse(spark, data_dir)["payslips"]
    masked_df = payslip_masks(payslips, ["employer_id", "person_id"]).apply(payslips)
    counts = estimate_headcount(masked_df, "employer_id", "person_id", "issued_at")
    return counts.withColumnRenamed("employer_id", "employer_key")
