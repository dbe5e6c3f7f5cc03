"""Change feeds read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from dossier.sources import stages


def feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files under ``path`` as a stream with a declared schema.

    ``path`` may be a folder of files (new files are picked up as they land),
    a glob, or a single file.
    """
    src = path if stages.is_dir(spark, path) or any(ch in path for ch in "*?[") else f"{path}*"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(src)


def once_per_message(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (same ``feed_id``), however late anything arrives.

    The ids seen are the stream's state, kept with its checkpoint and spread over
    the shuffle partitions. A watermark would bound them, but it drops new
    messages that arrive behind it.
    """
    return stream.dropDuplicates(["feed_id"])
