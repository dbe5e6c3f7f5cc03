"""Plan shape: work stays in the JVM, no Cartesian products, pruned scans."""

import os

import pytest

from dossier import schemas
from dossier.operators.screening import flag_any
from dossier.operators.addresses import parse_address_records
from dossier.plans import catalog, documents
from dossier.sources import stages, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagged_count_over_stored_documents_reads_only_country(spark, data_dir, tmp_out):
    path = os.path.join(tmp_out, "docs")
    stages.write_stage(documents.documents_of(spark, os.path.join(data_dir, "sf0.001")), path)
    docs = stages.read_stage(spark, path, schemas.CUSTOMER_DOCUMENT)
    counted = flag_any(docs).where("linkToBVI").groupBy().count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "country" in schema and "accounts" not in schema and "road" not in schema


def test_statistics_queries_build_no_arrays(spark, data_dir):
    df = catalog.QUERIES["account_stats"](spark, os.path.join(data_dir, "sf0.001"))
    assert "collect_list" not in plan_of(df)


def test_customer_rows_cross_the_network_once(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(catalog.QUERIES["customer_documents"](spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    customer_side = [line for line in exchanges if "forename" in line]
    assert customer_side == [], customer_side


@pytest.mark.parametrize("name", ["flagged_count", "account_stats", "flagged_exposure"])
def test_fact_queries_build_no_documents(spark, data_dir, name):
    plan = plan_of(catalog.QUERIES[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "collect_list" not in plan, name


def splits(df) -> int:
    """How often the optimized plan splits an address text."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_an_address_is_split_once_for_all_its_fields(spark, data_dir):
    addresses = tables.addresses_text(spark, os.path.join(data_dir, "sf0.001"))
    assert splits(parse_address_records(addresses, "raise")) == 1
