"""Corpus tables, and this package on the executors.

Every operator of this package takes and returns DataFrames; the functions
ending in ``_at`` read their tables from a folder and apply an operator to all
of it.
"""

from __future__ import annotations

import functools
import shutil
import tempfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession, functions as F

import dossier
from dossier.sources.tables import stored, table_path

__all__ = ["corpus_table", "python_on_executors", "set_apart", "stored"]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` as one record, ``row``, beside the columns an operator needs.

    Nothing that the operator adds can then clash with a column of ``docs``;
    ``select("row.*")`` gives them back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *needed)


@functools.cache
def _shipped(context: SparkContext) -> None:
    package = Path(dossier.__file__).parent
    if package.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='dossier-')}/dossier", "zip", package.parent, package.name)
        context.addPyFile(archive)


def python_on_executors(spark: SparkSession) -> SparkContext:
    """The session's context, after its executors were given this package to import."""
    _shipped(spark.sparkContext)
    return spark.sparkContext
