"""Stored Parquet stages handed from one job to the next.

A stage is complete only once Spark's commit has written its ``_SUCCESS``
marker; :func:`read_stage` refuses anything else, so a stage left behind by a
stopped run is never taken for a finished one. Writing replaces earlier
output. For tables that are updated in place (merged streams, refreshed
documents) :func:`publish_version` writes a new numbered snapshot beside the
old ones and :func:`latest_version` reads the newest complete snapshot, which
makes the switch atomic for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from dossier import schemas
from dossier.sources import tables

SUCCESS = "_SUCCESS"
VERSION_PREFIX = "version="


class IncompleteStage(RuntimeError):
    """A stage path holds no committed output."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed output (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the Parquet data files directly under ``path``."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")) and n.endswith(".parquet"))


def write_stage(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Store ``df`` as Parquet at ``path``, replacing earlier output.

    ``single_file`` writes exactly one data file. The finished rows are stored in
    parts first, so that the work before the write keeps its parallelism and the one
    task that writes the file reads compressed columns, not shuffled rows.
    """
    out = tables.stored(df, "parts").coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a complete stage; bind it to ``schema`` by name when given.

    Stored columns come back with their nested schema. Nested fields are
    matched by name, so a stage written with reordered fields still binds.
    """
    if not is_complete(spark, path):
        raise IncompleteStage(f"no committed output at {path}")
    df = spark.read.parquet(path)
    return df if schema is None else schemas.conform(df, schema)


def read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read all stages directly under ``root`` as one, whatever version of a job stored each.

    A stored part keeps the column and field order, and the extra fields, of the job that
    wrote it. Each is read with its own schema and then bound to ``schema`` by name at
    every level; parts with equal schemas are read together. A part without a declared column or nested
    field raises :class:`dossier.schemas.SchemaMismatch`.
    """
    fs, p = _fs(spark, root)
    paths = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    alike: dict[str, list[str]] = {}
    for path in paths:
        if is_complete(spark, path):
            alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    if not alike:
        raise IncompleteStage(f"no committed output under {root}")
    whole, *others = [schemas.conform(spark.read.parquet(*group), schema) for group in alike.values()]
    for part in others:
        whole = whole.unionByName(part)
    return whole


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                found.append((int(name[len(VERSION_PREFIX):]), st.getPath().toString()))
            except ValueError:
                continue
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest complete snapshot under ``root`` as ``(version, path)``."""
    for v, path in reversed(versions(spark, root)):
        if is_complete(spark, path):
            return v, path
    return None


def publish_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write snapshot ``version`` under ``root``; rewriting the same version is idempotent."""
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest complete snapshot under ``root``."""
    found = latest_version(spark, root)
    if found is None:
        raise IncompleteStage(f"no committed snapshot under {root}")
    return read_stage(spark, found[1], schema)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's output; a replay of the batch overwrites it."""
    path = batch_path(root, batch_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Complete micro-batch outputs under ``root`` as ``(batch id, path)``, in order."""
    fs, p = _fs(spark, root)
    found = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch="):
                path = st.getPath().toString()
                if is_complete(spark, path):
                    found.append((int(name[len("batch="):]), path))
    return sorted(found)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, ids: range | None = None) -> DataFrame:
    """Union of the complete micro-batch outputs under ``root`` (empty when none), of all or those with ``ids``."""
    paths = [path for batch_id, path in batches(spark, root) if ids is None or batch_id in ids]
    if not paths:
        return spark.createDataFrame([], schema)
    return schemas.conform(spark.read.parquet(*paths), schema)
