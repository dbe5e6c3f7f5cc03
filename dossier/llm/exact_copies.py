"""Exact copies among documents, found by a tree merge of sorted digest runs.

The partitions of the documents are dealt into ``RUNS`` runs. A run holds the digests
of its texts in order, each with the smallest identifier that has it and its number of copies. In each
round, every run is merged with its neighbour, which keeps the smallest
identifier of a digest that both have, until a single run is left.

Runs are stored sorted, in buckets by digest. Spark merges two of them bucket by
bucket, as it reads them, without dealing or sorting their rows again. A run is
spread over tasks by its digests, so neither a long run nor a text with
millions of copies lands in one task: what travels is one row per run and
digest. Digests count as equal only if the texts' lengths and a second hash
agree too.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dossier.llm.tables import corpus_table, stored
from dossier.session import scratch_path

RUNS = 8
DIGEST = ["digest", "n_bytes", "check"]
IN_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def normalised(text: Column) -> Column:
    """NULL as empty, and each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class SortedRuns:
    """Stores runs as tables in buckets by digest, sorted by digest, while the ``with`` block lasts."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets, self.names = spark, buckets, []

    def __enter__(self) -> SortedRuns:
        self.before = self.spark.conf.get(IN_ORDER)
        self.spark.conf.set(IN_ORDER, "true")  # Spark relies on a bucket's order if it is a single file
        return self

    def store(self, run: DataFrame) -> tuple[str, str]:
        """A run's table and folder."""
        path = scratch_path(self.spark, "digest-run")
        self.names.append("run_" + path.rpartition("-")[2])
        run.write.bucketBy(self.buckets, *DIGEST).sortBy(*DIGEST).option("path", path).saveAsTable(self.names[-1])
        return self.names[-1], path

    def __exit__(self, *_: object) -> None:
        self.spark.conf.set(IN_ORDER, self.before)
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two sorted runs as one, with the smallest identifier and all copies of each digest."""
    both = a.hint("merge").join(b, DIGEST, "full_outer")
    size = F.coalesce(a["group_size"], F.lit(0)) + F.coalesce(b["group_size"], F.lit(0))
    return both.select(*DIGEST, F.least(a["keep_id"], b["keep_id"]).alias("keep_id"), size.alias("group_size"))


def merged_runs(digests: DataFrame, runs: int) -> DataFrame:
    """All ``digests`` as one run: each distinct one with its smallest ``doc_id`` and number of copies."""
    spark = digests.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with SortedRuns(spark, buckets) as sorted_runs:
        left = []
        for k in range(runs):
            own = digests.where(F.col("part") % runs == k).groupBy(*DIGEST)
            run = own.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            left.append(sorted_runs.store(run.repartition(buckets, *DIGEST)))
        while len(left) > 1:
            pairs = zip(left[::2], left[1::2])
            left = [sorted_runs.store(merged(spark.table(a), spark.table(b))) for (a, _), (b, _) in pairs] + left[len(left) & ~1 :]
        name, path = left[0]
        return spark.read.schema(spark.table(name).schema).parquet(path)


def exact_copies(docs: DataFrame, runs: int = RUNS) -> DataFrame:
    """For each row of ``docs``: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; NULL equals the empty text. ``keep_id`` is the smallest
    ``doc_id`` of equal texts. Rows that repeat a ``doc_id`` and its text count
    in ``group_size`` and share one decision. A NULL ``doc_id`` is never chosen
    while an equal text has one. Other columns of ``docs`` are ignored.
    """
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    digests = stored(
        text.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("check"),
            F.spark_partition_id().alias("part"),
        ),
        "digests",
    )
    groups = merged_runs(digests, runs).where("group_size > 1").select(*DIGEST, "keep_id", "group_size")
    return digests.join(groups, DIGEST, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for all of its exact copies."""
    return exact_copies(corpus_table(spark, folder, "documents"))
