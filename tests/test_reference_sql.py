"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from dossier.plans import catalog, sql

from tests import compare

FOLDERS = ["sf0.001", "odd"]


def _folders(data_dir):
    return [os.path.join(data_dir, f) for f in FOLDERS if os.path.isdir(os.path.join(data_dir, f))]


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {f: compare.duck(f) for f in _folders(data_dir)}


@pytest.mark.parametrize("name", sql.names())
def test_flat_query_matches_sql(spark, ducks, name):
    for folder, con in ducks.items():
        got = catalog.QUERIES[name](spark, folder).collect()
        want = con.sql(sql.read(name)).fetchall()
        assert compare.same(got, want), f"{folder}: {compare.diff(got, want)}"


@pytest.mark.parametrize("name", sql.nested_names())
def test_nested_query_matches_sql(spark, ducks, name):
    for folder, con in ducks.items():
        got = catalog.QUERIES[name](spark, folder).collect()
        want = con.sql(sql.read_nested(name)).fetchall()
        assert compare.same(got, want), f"{folder}: {compare.diff(got, want)}"
