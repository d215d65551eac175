"""Queries that pseudonymize customers, orders and line items while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tablewarden.jobs.publish import export_masked_tables
from tablewarden.operators.column_masks import mask_columns
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import new_scratch_path

MASKED_COLUMNS = {
    "customer": ("c_custkey", "c_name", "c_acctbal"),
    "orders": ("o_orderkey", "o_custkey", "o_totalprice"),
    "lineitem": ("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice"),
}


def masked_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export masked copies of the three tables and join each line item to its order and customer."""
    tables = Warehouse(spark, data_dir)
    masked_tables = export_masked_tables(
        {name: (tables[name], columns) for name, columns in MASKED_COLUMNS.items()},
        new_scratch_path(spark, "export"),
        run_label="first",
    )
    # Both joins read directly from a shuffle, so AQE can split skewed partitions in either.
    orders = masked_tables["orders"].join(
        masked_tables["customer"], expr("o_custkey = c_custkey"), "left"
    )
    line_items = masked_tables["lineitem"].join(
        orders, expr("l_orderkey = o_orderkey"), "left"
    )
    return line_items.select(
        *("l_orderkey", "l_partkey", "l_linenumber", "l_extendedprice"),
        *("o_custkey", "o_orderstatus", "o_totalprice"),
        *("c_name", "c_mktsegment"),
    )


def masked_join_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders per customer on pseudonymized keys, which yield the same groups as raw keys."""
    tables = Warehouse(spark, data_dir)
    customers = mask_columns(tables["customer"], ["c_custkey", "c_name"])
    totals = (
        mask_columns(tables["orders"].dropna(subset="o_custkey"), ["o_custkey"])
        .groupBy("o_custkey")
        .agg(
            count("*").alias("orders"),
            F.sum("o_totalprice").alias("total_price"),
            F.max("o_orderdate").alias("last_order"),
        )
    )
    # Use null-safe equality; with `=`, Spark would hash every key again just to filter out nulls.
    return customers.join(totals, expr("c_custkey <=> o_custkey"), "left").selectExpr(
        "c_custkey AS customer_key",
        "c_name AS customer_name",
        "coalesce(orders, 0) AS order_count",
        "total_price",
        "last_order",
    )
