"""Connected components and distances in graphs of any size.

Components are found by alternating large-star and small-star steps.

Every step replaces edges by stars: a large star links a node's larger
neighbours, a small star its smaller neighbours and itself, to the smallest
node of its neighbourhood (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The number of edges doesn't grow, and the edges end as one
star around each component's smallest node after a number of steps that grows
with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dossier.sources.tables import stored


def _linked_to_least(edges: DataFrame, small: bool) -> DataFrame:
    """``edges`` (a < b) after one star step."""
    turned = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    around = turned if small else turned.unionByName(edges.toDF("node", "other"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    if small:  # every node's smaller neighbours, and the node itself
        moved = around.join(least, "node").select(F.col("other").alias("b"), F.col("least").alias("a"))
        moved = moved.unionByName(least.select(F.col("node").alias("b"), F.col("least").alias("a")))
    else:  # every node's larger neighbours
        least = least.withColumn("least", F.least("least", "node"))
        moved = around.where("other > node").join(least, "node").select(F.col("other").alias("b"), F.col("least").alias("a"))
    return moved.where("a < b").select("a", "b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that occurs in ``edges``.

    ``component`` is the smallest node reachable, by the column's order.
    Repeated edges, either direction and self loops are allowed; a node that
    has only a self loop is left out, and so are edges with a NULL end.
    """
    edges = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    edges, seen = stored(edges.where("a < b").distinct(), "edges"), None
    while True:
        edges = stored(_linked_to_least(_linked_to_least(edges, small=False), small=True), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def nearest_sources(members: DataFrame, sources: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, steps, nearest)`` for every node from which a source can be reached.

    ``members`` says which nodes belong to which groups; members of one group
    are one step apart. ``steps`` is the smallest number of steps to a row of
    ``sources`` (0 for a source itself) and ``nearest`` the smallest source at that
    distance. Repeated rows change nothing; NULL nodes and groups link nobody.

    The search spreads from all sources at once, one step a round, and carries the
    nearest source along, so a round's work follows from the nodes it reaches first.
    A round's neighbours lie at most one step nearer or farther, so only the last two
    rounds are compared with it. What a large group's rows are joined with is stored
    before, which lets Spark split them.
    """
    pairs = stored(members.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct(), "members")
    shared = stored(pairs.groupBy(group).count().where("count > 1").select(group), "groups")
    links = stored(pairs.join(shared, group), "links")
    first = sources.where(F.col(node).isNotNull()).select(node).distinct()
    newest = stored(first.select(node, F.lit(0).alias("steps"), F.col(node).alias("nearest")), "reached")
    reached, before, steps = newest, newest.limit(0), 0
    while not newest.isEmpty():
        steps += 1
        met = stored(links.join(newest, node).groupBy(group).agg(F.min("nearest").alias("nearest")), "met")
        around = links.join(met, group).groupBy(node).agg(F.min("nearest").alias("nearest"))
        known = newest.select(node).unionByName(before.select(node))
        before, newest = newest, stored(
            around.join(known, node, "left_anti").select(node, F.lit(steps).alias("steps"), "nearest"), "reached"
        )
        reached = reached.unionByName(newest)
    return reached
