"""Customer documents: accounts and addresses nested under customer records.

``customer_accounts`` nests each distinct customer record's accounts and adds
their count, exact total and average. ``customer_documents`` adds the parsed
addresses as a second array and drops the statistics. Queries that need only
per-customer facts (statistics, flags) are computed from the flat child
tables with partial aggregation and joined to the distinct customer records,
so they never build arrays.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dossier import schemas
from dossier.functions.balances import required_balance
from dossier.functions.countries import country_matches
from dossier.functions.masking import pseudonym
from dossier.operators.addresses import parse_address_records
from dossier.operators.nesting import (
    SPREAD,
    child_statistics,
    distinct_records,
    join_by_spread_key,
    nest,
    pair,
    with_spread_key,
)
from dossier.operators.screening import flag_any
from dossier.operators.views import preview
from dossier.session import scratch_path
from dossier.sources import stages, tables

KEY = "customerId"
NAME_COLS = ["customerId", "forename", "surname"]
ACCOUNT_FIELDS = [f.name for f in schemas.ACCOUNT.fields]
ADDRESS_FIELDS = [f.name for f in schemas.ADDRESS.fields]


def typed_accounts(accounts_text: DataFrame) -> DataFrame:
    """Account rows with the balance text parsed to ``bigint``; an invalid one fails the query."""
    a = schemas.conform(accounts_text, schemas.ACCOUNT_TEXT)
    return a.select("customerId", "accountId", required_balance("balance").alias("balance"))


def account_measures():
    return {"__n": F.count(F.lit(1)), "__t": F.sum("balance")}


def customer_accounts(customers: DataFrame, accounts: DataFrame, keep_spread: bool = False) -> DataFrame:
    """One row per distinct customer record with its sorted accounts and statistics.

    ``accounts`` holds typed rows ``(customerId, accountId, balance)``. A record
    present k times gathers each account k times (and k times the count and
    total). Orphan accounts and NULL ids match nothing. ``keep_spread`` is that
    of :func:`nest`, for results that are joined again.
    """
    c = schemas.conform(customers, schemas.CUSTOMER)
    nested = nest(
        c, accounts, KEY, "accounts", ACCOUNT_FIELDS, measures=account_measures(), keep_spread=keep_spread
    )
    return child_statistics(nested, "__n", "__t")


def per_customer_totals(accounts: DataFrame) -> DataFrame:
    """Per non-NULL customerId: ``__n`` account rows and ``__t`` exact balance total."""
    return accounts.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        *[m.alias(n) for n, m in account_measures().items()]
    )


def customer_account_stats(customers: DataFrame, accounts: DataFrame, keep_spread: bool = False) -> DataFrame:
    """The statistics of :func:`customer_accounts` without building arrays."""
    recs = distinct_records(with_spread_key(schemas.conform(customers, schemas.CUSTOMER), KEY), SPREAD)
    j = join_by_spread_key(recs, per_customer_totals(accounts), KEY)
    k = F.col("__copies")
    out = j.select(
        *NAME_COLS,
        *[SPREAD] * keep_spread,
        (F.coalesce(F.col("__n"), F.lit(0)) * k).alias("__n"),
        (F.coalesce(F.col("__t"), F.lit(0)) * k).alias("__t"),
    )
    return child_statistics(out, "__n", "__t")


def account_stats(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per distinct non-NULL customer id: account count, exact total and average."""
    ids = customers.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    j = ids.join(per_customer_totals(accounts), KEY, "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("__t"), F.lit(0)).cast("long")
    return j.select(
        KEY,
        n.alias("numberAccounts"),
        t.alias("totalBalance"),
        F.when(n > 0, t.cast("double") / n.cast("double")).otherwise(F.lit(0.0)).alias("averageBalance"),
    )


def customer_documents(customer_accounts_df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add each record's parsed addresses as array ``address``; drop the statistics.

    ``addresses`` holds parsed address rows. Each address appears once per
    document, sorted by its fields (addressId first); ``[]`` when none.
    """
    spread = [c for c in customer_accounts_df.columns if c == SPREAD]
    docs = customer_accounts_df.select(*NAME_COLS, "accounts", *spread)
    return nest(docs, addresses.select(*ADDRESS_FIELDS), KEY, "address", ADDRESS_FIELDS, distinct_parents=True)


def flag_by_customer(addresses: DataFrame, name: str = "linkToBVI") -> DataFrame:
    """Distinct customer ids having an address whose country is screened, with ``name`` true."""
    return (
        addresses.where(country_matches(F.col("country"), "British Virgin Islands") & F.col(KEY).isNotNull())
        .select(KEY).distinct().withColumn(name, F.lit(True))
    )


def with_customer_flag(df: DataFrame, addresses: DataFrame, name: str = "linkToBVI") -> DataFrame:
    """Append ``name``: does the row's customer id have a screened address? Never NULL."""
    j = join_by_spread_key(with_spread_key(df, KEY), flag_by_customer(addresses, name), KEY).drop(SPREAD)
    return j.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def masked_documents(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` for analysts: without names, real ids and address texts, but with the same links, balances and countries.

    ``maskedId`` and the ids in both lists are pseudonyms under the secret ``key``.
    Lists keep repeated elements and ascend by pseudonym, then by the other field.
    """
    account = lambda a: F.struct(pseudonym(a["accountId"], key, "account").alias("accountId"), a["balance"].alias("balance"))
    address = lambda a: F.struct(pseudonym(a["addressId"], key, "address").alias("addressId"), a["country"].alias("country"))
    return documents.select(
        pseudonym(F.col(KEY), key, "customer").alias("maskedId"),
        F.sort_array(F.transform("accounts", account)).alias("accounts"),
        F.sort_array(F.transform("address", address)).alias("addresses"),
    )


# ---------------------------------------------------------------- inputs


def _inputs(spark: SparkSession, folder: str):
    return tables.customers(spark, folder), typed_accounts(tables.accounts_text(spark, folder))


def _addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed address table; a malformed address fails the query that reads it."""
    return parse_address_records(tables.addresses_text(spark, folder), "raise")


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents over the tables of ``folder``; a malformed address fails the query."""
    customers, accounts = _inputs(spark, folder)
    return customer_documents(customer_accounts(customers, accounts, keep_spread=True), _addresses(spark, folder))


# ---------------------------------------------------------------- queries


def customer_accounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts nested under each distinct customer record, with statistics."""
    return customer_accounts(*_inputs(spark, folder))


def customer_account_pairs_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer row with each of its accounts as one optional struct."""
    customers, accounts = _inputs(spark, folder)
    return pair(customers, accounts, KEY, "account", ACCOUNT_FIELDS)


def account_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id: account count, total and average, without arrays."""
    return account_stats(*_inputs(spark, folder))


def customer_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """One document per customer record: accounts and parsed addresses nested."""
    return documents_of(spark, folder)


def screen_country_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with ``linkToBVI``: any address in the British Virgin Islands."""
    return flag_any(documents_of(spark, folder))


def _screened_addresses(spark: SparkSession, folder: str) -> DataFrame:
    a = _addresses(spark, folder)
    return a.where(country_matches(F.col("country"), "British Virgin Islands") & F.col(KEY).isNotNull())


def flagged_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged documents with the ids of the addresses that caused the flag.

    Only matching addresses are gathered (per customer id, in the order of the
    document's address array, which sorts by address id first) and joined to
    the distinct customer records; no full document is built.
    """
    ids = _screened_addresses(spark, folder).groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct(*ADDRESS_FIELDS))).alias("__m")
    )
    recs = distinct_records(tables.customers(spark, folder), KEY)
    return recs.join(ids, KEY).select(*NAME_COLS, F.col("__m.addressId").alias("matchingAddressIds"))


def flagged_count_at(spark: SparkSession, folder: str) -> DataFrame:
    """Number of flagged documents (documents, not addresses or ids).

    Counted as distinct customer records whose id has a screened address,
    which is what the document flag tests, without building the documents.
    """
    ids = _screened_addresses(spark, folder).select(KEY).distinct()
    recs = distinct_records(tables.customers(spark, folder), KEY)
    return recs.join(ids, KEY).agg(F.count(F.lit(1)).alias("flagged"))


def document_flat_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer record: joined account ids, statistics and the flag, as flat columns."""
    customers, accounts = _inputs(spark, folder)
    ca = customer_accounts(customers, accounts, keep_spread=True)
    flat = ca.select(
        *NAME_COLS,
        SPREAD,
        F.array_join(F.col("accounts.accountId"), ",").alias("accountIds"),
        F.col("numberAccounts").cast("long").alias("numberAccounts"),
        "totalBalance",
        "averageBalance",
    )
    return with_customer_flag(flat, _addresses(spark, folder)).select(
        *NAME_COLS, "accountIds", "numberAccounts", "totalBalance", "averageBalance", "linkToBVI"
    )


def preview_documents_at(spark: SparkSession, folder: str, rows: int = 1000) -> DataFrame:
    """The first ``rows`` scored documents by customerId, forename, surname (NULLs first).

    The records come first: a top-``rows`` over the distinct customer records
    picks them, and only their documents are built. The chosen records are
    broadcast, which is safe because there are at most ``rows`` of them; the
    account and address tables are filtered map-side to the chosen ids.
    """
    customers = tables.customers(spark, folder)
    chosen = preview(customers.distinct(), rows, NAME_COLS)
    on = [customers[c].eqNullSafe(chosen[c]) for c in NAME_COLS]
    picked = customers.join(F.broadcast(chosen), on, "left_semi")
    ids = F.broadcast(chosen.select(KEY).where(F.col(KEY).isNotNull()))
    accounts = typed_accounts(tables.accounts_text(spark, folder)).join(ids, KEY, "left_semi")
    addresses = _addresses(spark, folder).join(ids, KEY, "left_semi")
    docs = customer_documents(customer_accounts(picked, accounts), addresses)
    return preview(flag_any(docs), rows, NAME_COLS)


def flagged_exposure_at(spark: SparkSession, folder: str) -> DataFrame:
    """Documents flagged for the screened country, their accounts and total balance."""
    customers, accounts = _inputs(spark, folder)
    stats = with_customer_flag(customer_account_stats(customers, accounts, keep_spread=True), _addresses(spark, folder))
    f = stats.where("linkToBVI")
    return f.agg(
        F.count(F.lit(1)).alias("flaggedDocuments"),
        F.coalesce(F.sum(F.col("numberAccounts").cast("long")), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.sum("totalBalance"), F.lit(0)).cast("long").alias("totalBalance"),
    )


def account_count_histogram_at(spark: SparkSession, folder: str) -> DataFrame:
    """How many customer documents hold each number of accounts."""
    stats = customer_account_stats(*_inputs(spark, folder))
    return stats.groupBy(F.col("numberAccounts").cast("long").alias("numberAccounts")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def top_customers_by_balance_at(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` customer ids with the highest total balance (ties by id)."""
    stats = account_stats(*_inputs(spark, folder))
    top = stats.orderBy(F.col("totalBalance").desc(), F.col(KEY).asc()).limit(n)
    w = Window.orderBy(F.col("totalBalance").desc(), F.col(KEY).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), KEY, "totalBalance", "numberAccounts"
    )


def masked_documents_at(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Store a masked copy of all documents and read it back; without a ``key``, under a new one that nobody keeps."""
    path = scratch_path(spark, "masked-documents")
    stages.write_stage(masked_documents(documents_of(spark, folder), key or secrets.token_bytes(32)), path)
    return stages.read_stage(spark, path)
