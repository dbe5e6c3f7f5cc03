"""Customers and outside parties matched by names and addresses, against comparing every pair."""

import os
import re

import pytest

from dossier.operators.matching import alike
from dossier.plans import parties
from dossier.sources import tables

FOLD = str.maketrans("İıſ", "iis")


def plain(text: str | None, ignore: str = "") -> str:
    text = (text or "").translate(FOLD).lower()
    for c in ignore:
        text = text.replace(c, " ")
    return re.sub(" +", " ", text).strip(" ")


def distance(a: str, b: str) -> int:
    """0 for equal texts, 1 for one edit between them, else 2."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and a[k + (len(a) == len(b)) :] == b[k + 1 :] else 2


def full_name(r) -> str:
    return plain(" ".join(x for x in (r.forename, r.surname) if x is not None))


def test_alike_equals_comparing_all_pairs(spark):
    texts = ["", "a", "b", "ab", "ba", "aab", "abb", "aba", "abab", "baba", "é", "né", "ne", "zürich", "zurich", "zuerich", None, "ab"]
    left, right = (spark.createDataFrame([(t,) for t in part], "t string") for part in (texts, texts[::-1]))
    got = {(r.left, r.right, r.distance) for r in alike(left, right).collect()}
    known = set(texts) - {None}
    assert got == {(a, b, distance(a, b)) for a in known for b in known if distance(a, b) < 2}
    assert alike(left.limit(0), right).count() == 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_party_screening_equals_comparing_all_names(spark, folder):
    names = {r.partyId: plain(r.fullName) for r in parties.parties_of(spark, folder).collect()}
    by_length = {}
    for party, name in names.items():
        by_length.setdefault(len(name), []).append((name, party))
    wanted = {}
    for r in set(tables.customers(spark, folder).collect()):
        name = full_name(r)
        near = [p for n in range(len(name) - 1, len(name) + 2) for p in by_length.get(n, [])] if name else []
        found = sorted((distance(name, other), party) for other, party in near if other and distance(name, other) < 2)
        if found:
            wanted[tuple(r)] = (len(found), found[0][1], found[0][0])
    rows = parties.party_screening_at(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == wanted and len(rows) == len(wanted)


def test_entity_documents_equal_a_plain_union(spark, folder):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    names, places, keys = {}, {}, {}
    for r in tables.customers(spark, folder).collect():
        if r.customerId is not None:
            top(r.customerId)
            names.setdefault(r.customerId, set()).add(plain(full_name(r), ","))
    for r in tables.addresses_text(spark, folder).collect():
        places.setdefault(r.customerId, set()).add(plain(r.address, ","))
    for node, own in names.items():
        for key in {(n, p) for n in own for p in places.get(node, ())}:
            keys.setdefault(key, set()).add(node)
    for r in parties.parties_of(spark, folder).collect():
        keys.setdefault((plain(r.fullName, ","), plain(r.address, ",")), set()).add(r.partyId)
    for (name, place), nodes in keys.items():
        first, *rest = nodes
        for node in rest if name and place else ():
            parent[top(node)] = top(first)
    groups = {}
    for node in list(parent):
        groups.setdefault(top(node), []).append(node)
    wanted = {}
    for members in groups.values():
        if ids := sorted(m for m in members if isinstance(m, str)):
            wanted[ids[0]] = (ids, sorted(m for m in members if not isinstance(m, str)))
    rows = parties.entity_documents_at(spark, folder).collect()
    assert {r.entityId: (r.customerIds, r.partyIds) for r in rows} == wanted and len(rows) == len(wanted)
    owned = {}
    for r in tables.accounts_text(spark, folder).collect():
        n, total = owned.get(r.customerId, (0, 0))
        owned[r.customerId] = n + 1, total + int(r.balance)
    for r in rows:
        assert (r.numberAccounts, r.totalBalance) == tuple(sum(owned.get(c, (0, 0))[i] for c in r.customerIds) for i in (0, 1))
