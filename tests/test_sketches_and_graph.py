import os
import random


from dossier.operators.graph import connected_components
from dossier.plans import addresses
from dossier.plans.addresses import linked_customer_groups


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(300):03d}", f"n{rnd.randrange(300):03d}") for _ in range(260)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # one long path
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {k: v for k, v in _components_brute(edges).items() if any(k in e and e[0] != e[1] for e in edges)}
    assert got == want


def test_linked_groups_star_edges(spark):
    # Made-up addresses: X shared by C1, C2, C3; Y links C3 and C4; Z only C5.
    rows = [("D1", "C2", "X"), ("D2", "C1", "X"), ("D3", "C3", "X"), ("D4", "C3", "Y"), ("D5", "C4", "Y"),
            ("D6", "C5", "Z"), ("D7", None, "Z"), ("D8", "C6", None), ("D9", "C6", "W"), ("D10", "C6", "W")]
    df = spark.createDataFrame(rows, "addressId string, customerId string, address string")
    got = sorted(tuple(r) for r in linked_customer_groups(df).collect())
    assert got == [("C1", "C1", 4), ("C2", "C1", 4), ("C3", "C1", 4), ("C4", "C1", 4)]


def test_long_chain_with_its_least_node_at_the_far_end(spark):
    edges = spark.range(600).selectExpr("id + 1 src", "CASE WHEN id = 599 THEN 0 ELSE id + 2 END dst")
    got = connected_components(edges).collect()
    assert len(got) == 601 and {r.component for r in got} == {0}
