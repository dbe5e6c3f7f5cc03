"""Session settings and the shared work folder.

Jobs that store stages or keep stream progress need a folder every executor
can reach. The cluster names it in ``spark.checkpoint.dir``; this module reads
that setting and only falls back to a fresh local folder when Spark runs in
local mode with the setting unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC timestamps, ANSI mode
# (integer overflow in exact totals raises instead of wrapping), adaptive
# execution (runtime re-planning, partition coalescing and skew-join splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "dossier",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored stages.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh temporary folder, which is
    then also set as its checkpoint folder; a cluster session raises, since a
    machine-local folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "(for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="dossier-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dossier/{name}-{uuid.uuid4().hex[:12]}"
