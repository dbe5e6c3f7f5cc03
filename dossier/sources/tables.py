"""The raw input tables, one Parquet dataset per table under a folder.

Raw customer, account and address tables keep their source layout: every
value is text and columns are bound by name to the declared records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dossier import schemas
from dossier.session import scratch_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A large table is read in many splits already and is returned unchanged.
    A table stored as a few unsplittable files (one row group each) would be
    parsed and pre-aggregated by a few tasks; it is spread round-robin first.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as stored, with its own schema."""
    return spread(spark.read.parquet(table_path(folder, name)))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "customer_data"), schemas.CUSTOMER)


def accounts_text(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "account_data"), schemas.ACCOUNT_TEXT)


def addresses_text(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "address_data"), schemas.ADDRESS_TEXT)


def account_feed(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "account_feed"), schemas.ACCOUNT_FEED)


def address_feed(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "address_feed"), schemas.ADDRESS_FEED)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, "watchlist"), schemas.WATCHLIST)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    What several later steps read is computed once, its lineage ends here,
    and a lost executor costs none of it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
