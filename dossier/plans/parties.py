"""Customers and persons from outside sources, brought together by names and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier import schemas
from dossier.operators.graph import connected_components
from dossier.operators.matching import alike, comparable, full_name
from dossier.plans.documents import KEY, NAME_COLS, account_stats, per_customer_totals, typed_accounts
from dossier.plans.screening import watchlist_screening_at
from dossier.session import scratch_path
from dossier.sources import stages, tables


def party_names(parties: DataFrame) -> DataFrame:
    """``(partyId, partyName)``: the comparable name of each party; repeated rows are copies."""
    names = parties.groupBy("partyId").agg(F.max("fullName").alias("fullName"))
    return names.select("partyId", comparable(F.col("fullName")).alias("partyName")).where("partyName IS NOT NULL")


def party_screening(customers: DataFrame, parties: DataFrame) -> DataFrame:
    """Each distinct customer record whose name is like that of a party, one slip allowed.

    ``parties`` is the number of such parties, ``distance`` 0 if one of their names is
    equal and else 1, and ``partyId`` the smallest id at that distance. Case and extra
    spaces don't matter. Names are compared once each, however many records or
    parties have them, and parties are counted by name before they meet the customers.
    """
    records = customers.select(*NAME_COLS).distinct().withColumn("__name", comparable(full_name()))
    named = party_names(parties).groupBy("partyName").agg(F.count("*").alias("__n"), F.min("partyId").alias("__first"))
    pairs = alike(records.select("__name"), named.select("partyName"))
    found = pairs.join(named, pairs["right"] == named["partyName"]).groupBy("left").agg(
        F.sum("__n").alias("parties"), F.min(F.struct("distance", "__first")).alias("__best")
    )
    return records.join(found, F.col("__name") == F.col("left")).select(
        *NAME_COLS, "parties", F.col("__best.__first").alias("partyId"), F.col("__best.distance").alias("distance")
    )


def entity_members(customers: DataFrame, addresses: DataFrame, parties: DataFrame) -> DataFrame:
    """``(entityId, customerId, partyId)``: every customer id and linked party with its person.

    Two of them are one person when they share a name and an address, compared without
    regard to case, commas and extra spaces; matches chain. One of the two ids is NULL in each row.
    ``entityId`` is the person's smallest customer id. Parties linked to no customer are left out.
    """
    same = lambda text: comparable(text, ignore=",")
    names = customers.select(KEY, same(full_name()).alias("name")).distinct()
    places = addresses.select(KEY, same(F.col("address")).alias("place")).distinct()
    # A leading letter keeps both kinds of ids apart and puts customers first.
    own = names.join(places, KEY).select(F.concat(F.lit("c"), KEY).alias("node"), "name", "place")
    theirs = parties.select(
        F.concat(F.lit("p"), F.col("partyId").cast("string")).alias("node"),
        same(F.col("fullName")).alias("name"), same(F.col("address")).alias("place"),
    )
    found = tables.stored(own.unionByName(theirs).dropna().distinct(), "names-and-addresses")
    hubs = tables.stored(found.groupBy("name", "place").agg(F.min("node").alias("hub")), "hubs")
    persons = connected_components(found.join(hubs, ["name", "place"]).where("node <> hub"), "node", "hub")
    id_of = lambda node: F.expr(f"substring({node}, 2)")
    known = customers.select(F.concat(F.lit("c"), KEY).alias("node")).dropna().distinct()
    alone = known.join(persons, "node", "left_anti").withColumn("component", F.col("node"))
    everyone = persons.where("component LIKE 'c%'").unionByName(alone)
    return everyone.select(
        id_of("component").alias("entityId"),
        F.when(F.col("node").startswith("c"), id_of("node")).alias(KEY),
        F.when(F.col("node").startswith("p"), id_of("node").try_cast("long")).alias("partyId"),
    )


def entity_documents(customers: DataFrame, accounts: DataFrame, addresses: DataFrame, parties: DataFrame) -> DataFrame:
    """One document per person: its customer ids and party ids, and all accounts of its customer ids together.

    See :func:`entity_members` for who is one person. Both lists ascend; ``partyIds`` is ``[]`` when there are none.
    """
    members = entity_members(customers.where(F.col(KEY).isNotNull()), addresses, parties)
    stats = account_stats(customers, accounts).select(KEY, "numberAccounts", "totalBalance")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return members.join(stats, KEY, "left").groupBy("entityId").agg(
        F.sort_array(F.collect_list(KEY)).alias("customerIds"),
        F.sort_array(F.collect_list("partyId")).alias("partyIds"),
        total("numberAccounts"), total("totalBalance"),
    )


def neighbours(customer_ids: DataFrame, addresses: DataFrame, totals: DataFrame) -> DataFrame:
    """For each of ``customer_ids``, the other customer ids that have an address with exactly the same text.

    ``neighbours`` lists them in order, with the number of texts they share and
    their ``totalBalance`` from ``totals``. Only texts that occur with several ids are joined.
    """
    pairs = tables.stored(addresses.select(KEY, "address").dropna().distinct(), "homes")
    shared = tables.stored(pairs.groupBy("address").count().where("count > 1").select("address"), "shared-homes")
    links = tables.stored(pairs.join(shared, "address"), "shared-homes-by-customer")
    own = links.join(customer_ids.select(KEY), KEY, "left_semi")
    met = own.join(links.withColumnRenamed(KEY, "other"), "address").where(F.col(KEY) != F.col("other"))
    counted = met.groupBy(KEY, "other").agg(F.count("*").alias("sharedAddresses"))
    found = counted.join(totals.withColumnRenamed(KEY, "other"), "other", "left")
    one = F.struct(F.col("other").alias(KEY), "sharedAddresses", F.coalesce("totalBalance", F.lit(0)).cast("long").alias("totalBalance"))
    return found.groupBy(KEY).agg(F.sort_array(F.collect_list(one)).alias("neighbours"))


def case_files(flagged: DataFrame, accounts: DataFrame, addresses: DataFrame, parties: DataFrame) -> DataFrame:
    """``flagged`` customer records with what a reviewer needs to know about each.

    Adds ``totalBalance``, the customers at the same addresses as ``neighbours``, and as
    ``partyIds`` the outside parties with a name like the record's (see :func:`party_screening`).
    """
    totals = tables.stored(per_customer_totals(accounts).select(KEY, F.col("__t").alias("totalBalance")), "totals")
    flagged = tables.stored(flagged.withColumn("__name", comparable(full_name())), "flagged")
    names = party_names(parties)
    pairs = alike(flagged.select("__name"), names.select("partyName"))
    like = pairs.join(names, pairs["right"] == names["partyName"]).groupBy(F.col("left").alias("__name")).agg(
        F.sort_array(F.collect_set("partyId")).alias("partyIds")
    )
    near = neighbours(flagged.select(KEY).distinct(), addresses, totals)
    joined = flagged.join(totals, KEY, "left").join(near, KEY, "left").join(like, "__name", "left")
    given = [c for c in flagged.columns if c != "__name"]
    total = F.coalesce("totalBalance", F.lit(0)).cast("long").alias("totalBalance")
    lists = [F.coalesce(c, F.array().cast(joined.schema[c].dataType)).alias(c) for c in ("neighbours", "partyIds")]
    return joined.select(*given, total, *lists)


# ---------------------------------------------------------------- queries


def parties_of(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(tables.read_table(spark, folder, "party_data"), schemas.PARTY)


def party_screening_at(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with a name like that of an outside party, and the closest party."""
    return party_screening(tables.customers(spark, folder), parties_of(spark, folder))


def entity_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store one document per person over customers and outside parties, and read it back."""
    documents = entity_documents(
        tables.customers(spark, folder), typed_accounts(tables.accounts_text(spark, folder)),
        tables.addresses_text(spark, folder), parties_of(spark, folder),
    )
    path = scratch_path(spark, "entity-documents")
    stages.write_stage(documents, path)
    return stages.read_stage(spark, path)


def case_files_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store a case file for every customer that the watchlist flags, and read them back."""
    files = case_files(
        watchlist_screening_at(spark, folder), typed_accounts(tables.accounts_text(spark, folder)),
        tables.addresses_text(spark, folder), parties_of(spark, folder),
    )
    path = scratch_path(spark, "case-files")
    stages.write_stage(files, path)
    return stages.read_stage(spark, path)
