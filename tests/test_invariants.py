"""Invariants of the document queries over whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from dossier.plans import catalog, documents
from dossier.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_nested_counts_equal_join_multiplicities(spark, folder):
    cust = tables.customers(spark, folder)
    acc = tables.accounts_text(spark, folder)
    adr = tables.addresses_text(spark, folder)
    ca = catalog.QUERIES["customer_accounts"](spark, folder)
    assert ca.count() == cust.distinct().count()
    nested = ca.agg(F.sum(F.col("numberAccounts").cast("long"))).first()[0]
    per_id_rows = cust.where("customerId IS NOT NULL").groupBy("customerId").count()
    expected = acc.join(per_id_rows, "customerId").agg(F.sum("count")).first()[0] or 0
    assert nested == expected
    docs = documents.documents_of(spark, folder)
    addr_nested = docs.agg(F.sum(F.size("address"))).first()[0]
    per_id_recs = cust.distinct().where("customerId IS NOT NULL").groupBy("customerId").count()
    assert addr_nested == (adr.join(per_id_recs, "customerId").agg(F.sum("count")).first()[0] or 0)


def test_orphans_complement_nested_children(spark, folder):
    acc = tables.accounts_text(spark, folder)
    orphans = catalog.QUERIES["orphan_accounts"](spark, folder).count()
    ids = tables.customers(spark, folder).select("customerId").distinct()
    matched = acc.join(ids, "customerId").count()
    assert orphans + matched == acc.count()


def test_statistics_agree_with_arrays(spark, folder):
    ca = catalog.QUERIES["customer_accounts"](spark, folder)
    bad = ca.where(
        (F.size("accounts") != F.col("numberAccounts").cast("int"))
        | (F.aggregate("accounts", F.lit(0).cast("long"), lambda s, a: s + a["balance"]) != F.col("totalBalance"))
        | (F.col("accounts").isNull())
    )
    assert bad.count() == 0
    flat = catalog.QUERIES["record_statistics"](spark, folder)
    assert ca.select("customerId", "forename", "surname", "numberAccounts", "totalBalance", "averageBalance") \
        .exceptAll(flat).count() == 0
