"""Address queries: parsing, token views, quarantine and address statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.functions.countries import SCREENED_COUNTRY, country_key, country_matches
from dossier.functions.freetext import free_text_address
from dossier.operators import addresses as ops
from dossier.operators.graph import connected_components, nearest_sources
from dossier.session import scratch_path
from dossier.sources import stages, tables


def parse_addresses_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every address row parsed; the run fails on a malformed or NULL address."""
    return ops.parse_address_records(tables.addresses_text(spark, folder), on_invalid="fail")


def address_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each address split into its comma-space tokens."""
    return ops.tokens(tables.addresses_text(spark, folder))


def widen_address_at(spark: SparkSession, folder: str) -> DataFrame:
    """Raw address rows bound by name to the parsed record, parsed fields NULL."""
    return ops.widen_addresses(tables.read_table(spark, folder, "address_data"))


def address_feed_parse_null_at(spark: SparkSession, folder: str) -> DataFrame:
    """Address-change messages parsed, malformed ones kept with NULL fields and valid=false."""
    feed = tables.address_feed(spark, folder).select("feed_id", "addressId", "customerId", "address")
    return ops.with_parsed_fields(feed)


def invalid_feed_addresses(feed: DataFrame) -> DataFrame:
    """Address-change messages whose address is NULL or malformed, as they came."""
    return ops.invalid_addresses(feed.select("feed_id", "addressId", "customerId", "address"))


def quarantine_invalid_addresses(feed: DataFrame, path: str) -> str:
    """Write the malformed address-change messages to the quarantine at ``path``."""
    stages.write_stage(invalid_feed_addresses(feed), path)
    return path


def invalid_addresses_at(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed address-change messages, written to a quarantine and read back from it."""
    path = quarantine_invalid_addresses(tables.address_feed(spark, folder), scratch_path(spark, "address-quarantine"))
    return stages.read_stage(spark, path)


def address_shifted_fields_at(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with extra tokens, with what is parsed as country and the last token."""
    return ops.shifted_fields(tables.addresses_text(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_address_records(tables.addresses_text(spark, folder), on_invalid="raise")


def country_variants_at(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each country that differ only by case, with address counts."""
    a = _parsed(spark, folder).where(F.col("country").isNotNull())
    return a.groupBy(country_key(F.col("country")).alias("countryKey")).agg(
        F.sort_array(F.collect_set("country")).alias("spellings"),
        F.count(F.lit(1)).alias("addresses"),
    )


def city_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and distinct customers per parsed (country, city)."""
    a = _parsed(spark, folder)
    per = a.groupBy("country", "city", "customerId").agg(F.count(F.lit(1)).alias("__n"))
    return per.groupBy("country", "city").agg(
        F.sum("__n").cast("long").alias("addresses"),
        F.count("customerId").alias("customers"),
    )


def customers_sharing_address_at(spark: SparkSession, folder: str) -> DataFrame:
    """Address texts carried by two or more customer ids, with those ids."""
    a = tables.addresses_text(spark, folder)
    pairs = a.where(F.col("address").isNotNull() & F.col("customerId").isNotNull()).select(
        "address", "customerId"
    ).distinct()
    per = pairs.groupBy("address").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sort_array(F.collect_list("customerId")).alias("customerIds"),
    )
    return per.where(F.col("customers") >= 2)


def linked_customer_groups(addresses: DataFrame) -> DataFrame:
    """Customer ids grouped into components linked by identical address text.

    Each address text links its customers as a star around the text's
    smallest id (one edge per customer, never all pairs); the components of
    that graph are the groups. Ids linked to no other id are left out.
    """
    pairs = addresses.where(F.col("address").isNotNull() & F.col("customerId").isNotNull()).select(
        "address", "customerId"
    ).distinct()
    hubs = pairs.groupBy("address").agg(F.min("customerId").alias("hub"))
    edges = pairs.join(hubs, "address").where(F.col("customerId") != F.col("hub")).select(
        F.col("customerId").alias("src"), F.col("hub").alias("dst")
    )
    comps = connected_components(edges, "src", "dst")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("groupSize"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("customerId"), F.col("component").alias("groupId"), "groupSize"
    )


def linked_customer_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids sharing address text, directly or through others, as groups."""
    return linked_customer_groups(tables.addresses_text(spark, folder))


def risk_distance(addresses: DataFrame, country: str = SCREENED_COUNTRY) -> DataFrame:
    """How many shared addresses lie between each customer id and the nearest one with an address in ``country``.

    ``addresses`` holds parsed address rows. Two ids are linked when an address of each
    has exactly the same text. ``nearestId`` is the smallest id with the fewest
    links. Ids from which no such id can be reached are left out.
    """
    flagged = addresses.where(country_matches(F.col("country"), country))
    found = nearest_sources(addresses, flagged, "customerId", "address")
    return found.withColumnRenamed("nearest", "nearestId")


def risk_distance_at(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer id, the links to the nearest one with an address in the British Virgin Islands."""
    return risk_distance(_parsed(spark, folder))


def free_text_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """Append ``number, road, city, country`` parsed leniently from free text."""
    p = free_text_address(F.col(column))
    return df.select(*df.columns, p["number"].alias("number"), p["road"].alias("road"),
                     p["city"].alias("city"), p["country"].alias("country"))


def free_text_address_parse_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stored addresses and address-change messages parsed without the strict grammar."""
    stored = tables.addresses_text(spark, folder).select(
        F.lit("address_data").alias("source"), F.lit(None).cast("long").alias("feed_id"),
        "addressId", "customerId", "address",
    )
    feed = tables.address_feed(spark, folder).select(
        F.lit("address_feed").alias("source"), "feed_id", "addressId", "customerId", "address"
    )
    return free_text_addresses(stored.unionByName(feed))
