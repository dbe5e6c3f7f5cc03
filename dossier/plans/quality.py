"""Data-quality queries over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.functions.addresses import parsed_address
from dossier.functions.balances import balance_is_valid
from dossier.operators import quality
from dossier.operators.nesting import distinct_records
from dossier.sources import tables

KEY = "customerId"
RAW_TABLES = ("customer_data", "account_data", "address_data", "account_feed", "address_feed")


def orphan_accounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose customer id is NULL or names no customer."""
    return quality.orphans(tables.accounts_text(spark, folder), tables.customers(spark, folder), KEY)


def orphan_addresses_at(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows whose customer id is NULL or names no customer."""
    return quality.orphans(tables.addresses_text(spark, folder), tables.customers(spark, folder), KEY)


def customers_without_children_at(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer records lacking accounts, addresses or both."""
    customers = tables.customers(spark, folder)
    recs = distinct_records(customers.where(F.col(KEY).isNotNull()), KEY).drop("__copies")
    recs = quality.key_presence(recs, tables.accounts_text(spark, folder), KEY, "noAccounts")
    recs = quality.key_presence(recs, tables.addresses_text(spark, folder), KEY, "noAddresses")
    without_id = customers.where(F.col(KEY).isNull()).distinct()
    without_id = without_id.withColumns({"noAccounts": F.lit(True), "noAddresses": F.lit(True)})
    return recs.where(F.col("noAccounts") | F.col("noAddresses")).unionByName(without_id)


def duplicate_customer_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on two or more rows, with row and name-variant counts."""
    return quality.duplicate_keys(tables.customers(spark, folder), KEY, ["forename", "surname"])


def repeated_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and exact repeats in each raw table."""
    parts = [quality.repeat_summary(tables.read_table(spark, folder, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def input_quality_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and problem: the rows that the jobs would reject or silently drop."""
    known = tables.customers(spark, folder)
    bad_address = ~parsed_address(F.col("address"))["valid"]
    deletes = F.coalesce(F.lower("op") == "delete", F.lit(False))
    problems = {
        "customer_data": {},
        "account_data": {"invalid balance": ~balance_is_valid("balance")},
        "address_data": {"invalid address": bad_address},
        "account_feed": {"invalid balance": ~balance_is_valid("balance") & ~deletes},
        "address_feed": {"invalid address": bad_address},
    }
    parts = []
    for table, found in problems.items():
        parents = None if table == "customer_data" else known
        counts = quality.problem_counts(tables.read_table(spark, folder, table), KEY, parents, found)
        parts.append(counts.select(F.lit(table).alias("tableName"), "problem", "rows"))
    return reduce(DataFrame.unionByName, parts)
