"""One customer owning a third of all accounts and addresses."""

from pyspark.sql import functions as F

from dossier.operators.nesting import pair
from dossier.operators.addresses import parse_addresses
from dossier.plans.documents import account_stats, customer_accounts, customer_documents


def test_hot_customer(spark):
    n = 30000
    accounts = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 997).cast("string"))).alias("customerId"),
        F.format_string("A%06d", F.col("id")).alias("accountId"),
        (F.col("id") % 101 - 50).alias("balance"),
    ).repartition(12)
    customers = spark.range(997).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customerId"),
                                        F.lit("F").alias("forename"), F.lit("S").alias("surname"))
    customers = customers.unionByName(spark.createDataFrame([("HOT", "Hot", "Key")], customers.schema))
    addresses = accounts.select(F.format_string("D%06d", F.monotonically_increasing_id()).alias("addressId"),
                                "customerId", F.lit("1, Road, City, Country").alias("address"))
    ca = customer_accounts(customers, accounts)
    hot = ca.where("customerId = 'HOT'").first()
    assert int(hot.numberAccounts) == n // 3 == len(hot.accounts)
    assert [a.accountId for a in hot.accounts] == sorted(a.accountId for a in hot.accounts)
    assert sum(a.balance for a in hot.accounts) == hot.totalBalance
    stats = {r.customerId: r.numberAccounts for r in account_stats(customers, accounts).collect()}
    assert stats["HOT"] == n // 3 and sum(stats.values()) == n
    docs = customer_documents(ca, parse_addresses(addresses))
    assert len(docs.where("customerId = 'HOT'").first().address) == n // 3
    assert pair(customers, accounts, "customerId", "account").count() == n + 0


def test_records_without_an_id_lie_in_all_partitions(spark):
    n = 6000
    customers = spark.range(n).select(
        F.when(F.col("id") % 3 > 0, F.format_string("C%d", "id")).alias("customerId"),
        F.format_string("F%d", "id").alias("forename"), F.lit("S").alias("surname"))
    accounts = spark.createDataFrame([("C1", "A1", 5), (None, "A2", 7)], "customerId string, accountId string, balance long")
    addresses = spark.createDataFrame([("D1", None, "1, A, B, C")], "addressId string, customerId string, address string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = customer_documents(customer_accounts(customers, accounts, keep_spread=True), parse_addresses(addresses))
        sizes = [r["count"] for r in docs.groupBy(F.spark_partition_id()).count().collect()]
        rows = docs.where("customerId IS NULL OR customerId = 'C1'").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == n and max(sizes) < 1.3 * n / len(sizes)
    assert len(rows) == n // 3 + 1
    assert all((len(r.accounts), len(r.address)) == (int(r.customerId == "C1"), 0) for r in rows)
