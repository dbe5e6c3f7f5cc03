"""The nesting and screening rules on a small hand-made set of rows.

Covers NULL keys, childless customers, orphan children, identical customer
rows, one id with two names, negative and zero balances, two screened
addresses on one customer and a near-miss country.
"""

import pytest

from dossier.operators.addresses import parse_addresses
from dossier.operators.nesting import pair
from dossier.operators.quality import duplicate_keys, orphans
from dossier.operators.screening import count_flagged, flag_any, matching_ids
from dossier.plans.documents import (
    account_stats, customer_account_stats, customer_accounts, customer_documents, typed_accounts,
)

# Made-up customers, accounts and addresses for the test.
CUSTOMERS = [("C1", "Ada", "Ng"), ("C2", "Bo", "Li"), ("C3", "Cy", "Oz"), ("C3", "Cy", "Oz"),
             ("C4", "Di", "Wu"), ("C4", "Dee", "Wu"), ("C5", None, "Yi"), (None, "Ed", "Xu")]
ACCOUNTS = [("C2", "A2", "7"), ("C2", "A1", "-2"), ("C3", "A3", "10"), ("C4", "A4", "4"),
            ("C5", "A5", "0"), ("C9", "A6", "99"), (None, "A7", "1")]
ADDRESSES = [("D1", "C1", "1, Quay Rd, Road Town, British Virgin Islands"),
             ("D2", "C1", "2, Quay Rd, Road Town, BRITISH VIRGIN ISLANDS"),
             ("D3", "C2", "3, Elm St, Leeds, United Kingdom"),
             ("D4", "C3", "4, Bay Rd, Cruz Bay, Virgin Islands"),
             ("D5", "C4", "5, Quay Rd, Road Town, british virgin islands"),
             ("D6", "C9", "6, Quay Rd, Road Town, British Virgin Islands")]

EXPECTED = {
    # (customerId, forename): (accountIds, count, total, average, addressIds, flag)
    (None, "Ed"): ([], 0, 0, 0.0, [], False),
    ("C1", "Ada"): ([], 0, 0, 0.0, ["D1", "D2"], True),
    ("C2", "Bo"): (["A1", "A2"], 2, 5, 2.5, ["D3"], False),
    ("C3", "Cy"): (["A3", "A3"], 2, 20, 10.0, ["D4"], False),
    ("C4", "Dee"): (["A4"], 1, 4, 4.0, ["D5"], True),
    ("C4", "Di"): (["A4"], 1, 4, 4.0, ["D5"], True),
    ("C5", None): (["A5"], 1, 0, 0.0, [], False),
}


@pytest.fixture(scope="module")
def tables(spark):
    c = spark.createDataFrame(CUSTOMERS, "customerId string, forename string, surname string")
    a = typed_accounts(spark.createDataFrame(ACCOUNTS, "customerId string, accountId string, balance string"))
    d = spark.createDataFrame(ADDRESSES, "addressId string, customerId string, address string")
    return c, a, d


def test_documents_and_flags(tables):
    c, a, d = tables
    ca = customer_accounts(c, a)
    docs = flag_any(customer_documents(ca, parse_addresses(d)))
    rows = {(r.customerId, r.forename): r for r in docs.collect()}
    assert len(rows) == docs.count() == 7
    stats = {(r.customerId, r.forename): r for r in ca.collect()}
    for k, (acc, n, total, avg, adr, flag) in EXPECTED.items():
        r, s = rows[k], stats[k]
        assert [x.accountId for x in r.accounts] == acc, k
        assert (int(s.numberAccounts), s.totalBalance, s.averageBalance) == (n, total, avg), k
        assert [x.addressId for x in r.address] == adr, k
        assert r.linkToBVI is flag, k
    assert count_flagged(docs).first().flagged == 3
    ids = {r.customerId for r in docs.collect() for x in r.accounts} | {x.accountId for r in docs.collect() for x in r.accounts}
    assert not {"A6", "A7", "D6"} & ids


def test_schema_of_nested_outputs(tables):
    c, a, d = tables
    ca = customer_accounts(c, a)
    assert ca.schema.simpleString() == (
        "struct<customerId:string,forename:string,surname:string,"
        "accounts:array<struct<customerId:string,accountId:string,balance:bigint>>,"
        "numberAccounts:decimal(38,0),totalBalance:bigint,averageBalance:double>"
    )
    docs = customer_documents(ca, parse_addresses(d))
    assert docs.columns == ["customerId", "forename", "surname", "accounts", "address"]


def test_statistics_without_arrays_agree(tables):
    c, a, _ = tables
    nested = {(r.customerId, r.forename): (r.numberAccounts, r.totalBalance, r.averageBalance)
              for r in customer_accounts(c, a).collect()}
    flat = {(r.customerId, r.forename): (r.numberAccounts, r.totalBalance, r.averageBalance)
            for r in customer_account_stats(c, a).collect()}
    assert nested == flat
    per_id = {r.customerId: (r.numberAccounts, r.totalBalance) for r in account_stats(c, a).collect()}
    assert per_id == {"C1": (0, 0), "C2": (2, 5), "C3": (1, 10), "C4": (1, 4), "C5": (1, 0)}


def test_pairs_keep_childless_parents_with_null_struct(tables):
    c, a, _ = tables
    rows = pair(c, a, "customerId", "account").collect()
    assert len(rows) == 9  # C2 x2, C3 x2 copies, C4 x2 names, C5, and C1, NULL id unmatched
    unmatched = [r for r in rows if r.account is None]
    assert sorted((r.customerId or "") for r in unmatched) == ["", "C1"]


def test_matching_address_ids(tables):
    c, a, d = tables
    docs = flag_any(customer_documents(customer_accounts(c, a), parse_addresses(d))).where("linkToBVI")
    got = {(r.customerId, r.forename): r.matchingAddressIds for r in matching_ids(docs).collect()}
    assert got == {("C1", "Ada"): ["D1", "D2"], ("C4", "Dee"): ["D5"], ("C4", "Di"): ["D5"]}


def test_orphans_and_duplicates(tables, spark):
    c, a, d = tables
    assert sorted(r.accountId for r in orphans(a, c, "customerId").collect()) == ["A6", "A7"]
    assert [r.addressId for r in orphans(d, c, "customerId").collect()] == ["D6"]
    dup = {r.customerId: (r.rows, r.variants) for r in duplicate_keys(c, "customerId", ["forename", "surname"]).collect()}
    assert dup == {"C3": (2, 1), "C4": (2, 2)}


def test_result_does_not_depend_on_partitioning(tables):
    c, a, d = tables
    one = customer_documents(customer_accounts(c.coalesce(1), a.coalesce(1)), parse_addresses(d.coalesce(1)))
    many = customer_documents(customer_accounts(c.repartition(5), a.repartition(7)), parse_addresses(d.repartition(3)))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
