"""Histories from the change feeds: storage by day, distances, and the laws that tie them to other results."""

import os

import pytest
from pyspark.sql import functions as F

from dossier.operators.graph import nearest_sources
from dossier.plans import history
from dossier.sources import tables

from tests import compare


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def files(path):
    return {(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part")}


def test_a_later_delivery_replaces_only_its_days(spark, folder, tmp_path):
    feed, path = tables.account_feed(spark, folder), f"{tmp_path}/by-day"
    late = F.col("arrival_time") >= "2026-03-25"
    history.store_daily_changes(spark, feed.where(~late), path)
    before = files(path)
    history.store_daily_changes(spark, feed.where(late), path)
    after, rows = files(path), history.daily_changes(spark, path)
    touched = {str(r.day) for r in rows.where("rewritten").select("day").distinct().collect()}
    day = lambda name: os.path.basename(name[0]).removeprefix("day=")
    assert touched and {k: v for k, v in before.items() if day(k) not in touched} == {k: v for k, v in after.items() if day(k) not in touched}
    assert not {k for k in before if day(k) in touched} & set(after)
    kept = rows.drop("rewritten").collect()
    history.store_daily_changes(spark, feed.where(late), path)
    assert compare.same(history.daily_changes(spark, path).drop("rewritten").collect(), kept)
    history.store_daily_changes(spark, feed.limit(0), path)
    once = f"{tmp_path}/once"
    history.store_daily_changes(spark, feed, once)
    assert compare.same(history.daily_changes(spark, once).drop("rewritten").collect(), kept)


def test_nearest_sources_along_a_chain(spark):
    # Made up for the test: a chain of groups, a large group, and nodes out of reach.
    members = [(f"n{i:02}", g) for i in range(12) for g in (i, i + 1)] + [(f"m{i}", 12) for i in range(50)]
    members += [("far", 99), ("away", 99), (None, 5), ("n00", None), ("n01", 1)]
    links = spark.createDataFrame(members, "node string, g int")
    sources = spark.createDataFrame([("n03",), ("n09",), ("n09",), (None,), ("alone",)], "node string")
    got = {r.node: (r.steps, r.nearest) for r in nearest_sources(links, sources, "node", "g").collect()}
    wanted = {f"n{i:02}": min((abs(i - s), f"n{s:02}") for s in (3, 9)) for i in range(12)}
    assert got == wanted | {f"m{i}": (3, "n09") for i in range(50)} | {"alone": (0, "alone")}
    assert nearest_sources(links, sources.limit(0), "node", "g").count() == 0
