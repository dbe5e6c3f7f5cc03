"""Alerts for accounts that change again after a long silence.

Each batch stores the last change of its accounts beside its alerts, and reads what
earlier batches stored. Every ``WHOLE``th batch stores the last change of all accounts
known by then, so that no batch reads more than that and the few batches since.
Both are kept in the shared folder under the batch's number: a stopped job resumes
with what it knew, and a batch that is run again replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from dossier import schemas
from dossier.operators import changes as ch
from dossier.session import scratch_path
from dossier.sources import stages, tables
from dossier.streaming.sources import feed_stream

WHOLE = 20
DAY = 24 * 3600 * 1_000_000  # microseconds

ALERT = T.StructType(
    [
        T.StructField("feed_id", T.LongType()), T.StructField("accountId", T.StringType()), T.StructField("customerId", T.StringType()),
        T.StructField("quietSince", T.TimestampType()), T.StructField("arrival_time", T.TimestampType()),
    ]
)
LAST_CHANGE = T.StructType(
    [T.StructField("accountId", T.StringType()), T.StructField("arrival_time", T.TimestampType()), T.StructField("feed_id", T.LongType())]
)


def ended_silences(messages: DataFrame, known: DataFrame, days: int) -> DataFrame:
    """Those of ``messages`` that arrive at least ``days`` days after the previous one of their account.

    ``known`` has changes of earlier batches, each account's last one among them. Messages that
    don't follow it are copies delivered again, and are left out.
    """
    place = F.struct("arrival_time", "feed_id")
    rows = messages.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)), allowMissingColumns=True)
    account = Window.partitionBy("accountId")
    rows = rows.withColumn("last", F.max(F.when(~F.col("new"), place)).over(account))
    rows = rows.where(~F.col("new") | F.col("last").isNull() | (place > F.col("last")))
    rows = rows.withColumn("quietSince", F.lag("arrival_time").over(account.orderBy("arrival_time", "feed_id")))
    silence = F.unix_micros("arrival_time") - F.unix_micros("quietSince")
    return rows.where(F.col("new") & (silence >= days * DAY)).select(*ALERT.fieldNames())


def run_dormancy_alerts(
    spark: SparkSession, feed_path: str, root: str, days: int = 30, available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Alert once for each valid account message that arrives at least ``days`` days after the account's previous one.

    The feed has to be read in order of arrival, in batches of any size. Messages follow each other by
    arrival, then ``feed_id``; redelivered copies and invalid messages change
    nothing. An account's first message raises no alert.
    """
    last_changes = f"{root}/last-changes"

    def each(batch: DataFrame, batch_id: int) -> None:
        messages = ch.valid_account_changes(batch).select("accountId", "feed_id", "customerId", "arrival_time")
        whole = (batch_id - 1) // WHOLE * WHOLE
        known = stages.read_batches(spark, last_changes, LAST_CHANGE, range(whole, batch_id))
        its_own = known.join(messages.select("accountId"), "accountId", "left_semi")
        stages.write_batch(ended_silences(messages, its_own, days), f"{root}/alerts", batch_id)
        changes = messages.select(*LAST_CHANGE.fieldNames())
        changes = changes if batch_id % WHOLE else changes.unionByName(known)
        stages.write_batch(ch.latest_per_key(changes, "accountId", ["arrival_time", "feed_id"], []), last_changes, batch_id)

    messages = feed_stream(spark, feed_path, schemas.ACCOUNT_FEED, max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def dormancy_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stages.read_batches(spark, f"{root}/alerts", ALERT)


def dormant_accounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Account changes that end a silence of 30 days or more, from the account feed read as a stream."""
    root = scratch_path(spark, "dormant-accounts")
    query = run_dormancy_alerts(spark, tables.table_path(folder, "account_feed"), root)
    query.awaitTermination()
    return dormancy_alerts(spark, root)
