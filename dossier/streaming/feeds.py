"""Streaming jobs over the change feeds.

Every job reads its feed with :func:`feed_stream` and keeps its progress in a
checkpoint folder under its output root, so a stopped job restarts where it
left off. Jobs that count or list messages drop redelivered copies with a
watermarked de-duplication; the merges need none, since a copy of a message
never changes the latest message of its key.

Outputs are exactly-once. Appends use Spark's file sink (its commit log lists
the files of finished batches only) or, where one batch feeds several
tables, ``foreachBatch`` writing each batch to a folder named by its batch id:
a replayed batch overwrites its own folder.

Merged tables are kept as they come: the table that the first start was given,
and each batch's valid messages. Reading the current state takes the latest
message of each key, so replaying a batch after a stop changes nothing, and a
batch writes no more than its messages. To begin anew once there are many
of them, start a job in a fresh folder with the state read from the old one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from dossier import schemas
from dossier.operators import changes as ch
from dossier.operators.screening import watchlist_hits
from dossier.sources import stages
from dossier.streaming.sources import feed_stream, once_per_message

CHECKPOINT = "_checkpoint"


def _start(writer, root: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{root}/{CHECKPOINT}")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def seed(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> None:
    """Store ``build()`` at ``path`` unless an earlier start did."""
    if not stages.is_complete(spark, path):
        stages.write_stage(build(), path)


def _snapshot_before(spark: SparkSession, root: str, batch_id: int) -> str:
    """The newest complete snapshot numbered at most ``batch_id``."""
    for v, path in reversed(stages.versions(spark, root)):
        if v <= batch_id and stages.is_complete(spark, path):
            return path
    raise stages.IncompleteStage(f"no snapshot at or before {batch_id} under {root}")


# ------------------------------------------------------------------ dedup


@dataclass(frozen=True)
class FeedPaths:
    """The folders a streaming job writes under its root."""

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def messages(self) -> str:
        """De-duplicated messages (file sink)."""
        return self._sub("messages")

    @property
    def valid(self) -> str:
        """Valid messages, one folder per batch."""
        return self._sub("valid")

    @property
    def quarantine(self) -> str:
        """Rejected messages with a reason, one folder per batch."""
        return self._sub("quarantine")

    @property
    def initial(self) -> str:
        """The table that messages are merged into, as it was at the first start."""
        return self._sub("initial")

    @property
    def windows(self) -> str:
        """Running window counts (snapshots)."""
        return self._sub("windows")

    @property
    def late(self) -> str:
        """Late messages per window, one folder per batch."""
        return self._sub("late")

    @property
    def closed(self) -> str:
        """Windows appended once they close, one folder per batch."""
        return self._sub("closed")

    @property
    def alerts(self) -> str:
        """Watchlist alerts, one folder per batch."""
        return self._sub("alerts")


def run_feed_dedup(
    spark: SparkSession, feed_path: str, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each account message once to ``root/messages`` (Spark's file sink)."""
    p = FeedPaths(root)
    s = once_per_message(feed_stream(spark, feed_path, schemas.ACCOUNT_FEED, max_files_per_trigger))
    w = s.writeStream.format("parquet").option("path", p.messages).outputMode("append")
    return _start(w, root, available_now, processing_time)


def deduplicated_messages(spark: SparkSession, root: str) -> DataFrame:
    return schemas.conform(spark.read.schema(schemas.ACCOUNT_FEED).parquet(FeedPaths(root).messages),
                           schemas.ACCOUNT_FEED)


# ------------------------------------------------------------- validation

VALID_ACCOUNT_MESSAGE = T.StructType(
    [
        T.StructField("feed_id", T.LongType()), T.StructField("customerId", T.StringType()),
        T.StructField("accountId", T.StringType()), T.StructField("balance", T.LongType()),
        T.StructField("op", T.StringType()), T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)
ACCOUNT_QUARANTINE = T.StructType(schemas.ACCOUNT_FEED.fields + [T.StructField("reason", T.StringType())])
ADDRESS_QUARANTINE = T.StructType(schemas.ADDRESS_FEED.fields + [T.StructField("reason", T.StringType())])


def run_feed_validation(
    spark: SparkSession, feed_path: str, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Append valid account messages (typed) to ``root/valid``, the rest to ``root/quarantine``."""
    p = FeedPaths(root)
    s = once_per_message(feed_stream(spark, feed_path, schemas.ACCOUNT_FEED, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stages.write_batch(ch.valid_account_changes(batch), p.valid, batch_id)
        stages.write_batch(ch.invalid_account_changes(batch), p.quarantine, batch_id)
        batch.unpersist()

    return _start(s.writeStream.foreachBatch(each), root, available_now, processing_time)


# ---------------------------------------------------------- account merge

TOTALS = T.StructType(
    [T.StructField("customerId", T.StringType()), T.StructField("accounts", T.LongType()),
     T.StructField("totalBalance", T.LongType())]
)


def run_account_merge(
    spark: SparkSession, feed_path: str, initial_accounts: DataFrame, root: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Merge the account feed into an account table and its per-customer totals.

    ``initial_accounts`` holds typed ``(customerId, accountId, balance)`` rows,
    used on the first start only. Each batch appends its valid messages to
    ``root/valid`` and the others to ``root/quarantine``. Redelivered copies
    never change the latest message of an account, so they need no state.
    """
    p = FeedPaths(root)
    seed(spark, p.initial, lambda: ch.initial_account_state(initial_accounts))
    s = feed_stream(spark, feed_path, schemas.ACCOUNT_FEED, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        stages.write_batch(ch.valid_account_changes(batch), p.valid, batch_id)
        stages.write_batch(ch.invalid_account_changes(batch), p.quarantine, batch_id)

    return _start(s.writeStream.foreachBatch(each), root, available_now, processing_time)


def merged_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table after all batches so far: ``accountId, customerId, balance, lastEventTime``."""
    p = FeedPaths(root)
    changes = stages.read_batches(spark, p.valid, VALID_ACCOUNT_MESSAGE)
    return ch.live_accounts(ch.merge_account_changes(stages.read_stage(spark, p.initial), changes))


def merged_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and total balance of each customer after all batches so far."""
    return schemas.conform(ch.customer_totals(merged_accounts(spark, root)), TOTALS)


# ---------------------------------------------------------- address merge

def run_address_merge(
    spark: SparkSession, feed_path: str, initial_addresses: DataFrame, root: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Merge the address feed into an address table, as :func:`run_account_merge` does accounts."""
    p = FeedPaths(root)
    seed(spark, p.initial, lambda: ch.initial_address_state(initial_addresses))
    s = feed_stream(spark, feed_path, schemas.ADDRESS_FEED, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        stages.write_batch(ch.valid_address_changes(batch), p.valid, batch_id)
        stages.write_batch(ch.invalid_address_changes(batch), p.quarantine, batch_id)

    return _start(s.writeStream.foreachBatch(each), root, available_now, processing_time)


def merged_addresses(spark: SparkSession, root: str) -> DataFrame:
    p = FeedPaths(root)
    changes = stages.read_batches(spark, p.valid, schemas.ADDRESS_FEED)
    return ch.merge_address_changes(stages.read_stage(spark, p.initial), changes).select("addressId", "customerId", "address")


# ---------------------------------------------------------- window counts

WINDOWS = T.StructType(
    [
        T.StructField("windowStart", T.TimestampType()), T.StructField("windowEnd", T.TimestampType()),
        T.StructField("messages", T.LongType()), T.StructField("upserts", T.LongType()),
        T.StructField("deletes", T.LongType()), T.StructField("upsertBalance", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
COUNTS = ["messages", "upserts", "deletes", "upsertBalance"]


def run_window_counts(
    spark: SparkSession, feed_path: str, root: str, lateness: str = "1 hour", available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Count valid account messages per hour of event time, dropping late ones.

    A message is late when it arrives after its window's end plus
    ``lateness``; late messages are not counted and are tallied per window in
    ``root/late``. The running counts are merged into ``root/windows``; once
    the feed's arrival time passes a window's close, the window is final and
    is appended once to ``root/closed``.
    """
    p = FeedPaths(root)
    if stages.latest_version(spark, p.windows) is None:
        stages.publish_version(spark.createDataFrame([], WINDOWS), p.windows, 0)
    s = once_per_message(feed_stream(spark, feed_path, schemas.ACCOUNT_FEED, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        msgs = ch.hour_windows(ch.valid_account_changes(batch), lateness)
        stages.write_batch(
            msgs.where("late").groupBy("windowStart", "windowEnd").agg(F.count(F.lit(1)).alias("lateMessages")),
            p.late, batch_id,
        )
        part = ch.window_counts(msgs)
        prev = spark.read.parquet(_snapshot_before(spark, p.windows, batch_id))
        j = prev.join(part.select("windowStart", *[F.col(c).alias(f"b_{c}") for c in ["windowEnd"] + COUNTS]),
                      "windowStart", "full_outer")
        now = batch.agg(F.max("arrival_time")).first()[0]
        merged = j.select(
            "windowStart",
            F.coalesce(F.col("windowEnd"), F.col("b_windowEnd")).alias("windowEnd"),
            *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"b_{c}"), F.lit(0))).cast("long").alias(c)
              for c in COUNTS],
            F.coalesce(F.col("closed"), F.lit(False)).alias("was_closed"),
        )
        close_at = F.col("windowEnd") + F.expr(f"INTERVAL {lateness}")
        merged = merged.withColumn(
            "closed", F.col("was_closed") | (F.lit(now).cast("timestamp") > close_at) if now else F.col("was_closed")
        ).persist()
        stages.write_batch(merged.where(F.col("closed") & ~F.col("was_closed")).drop("was_closed", "closed"),
                           p.closed, batch_id)
        stages.publish_version(merged.drop("was_closed"), p.windows, batch_id + 1)
        merged.unpersist()
        batch.unpersist()

    return _start(s.writeStream.foreachBatch(each), root, available_now, processing_time)


def window_results(spark: SparkSession, root: str) -> DataFrame:
    return stages.read_latest(spark, FeedPaths(root).windows, WINDOWS).drop("closed")


# ------------------------------------------------------ address screening

ALERTS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()), T.StructField("addressId", T.StringType()),
        T.StructField("customerId", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("watchCountry", T.StringType()), T.StructField("tier", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


def run_address_screening(
    spark: SparkSession, feed_path: str, watchlist: DataFrame, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Alert once for each address message whose parsed country is watch-listed."""
    p = FeedPaths(root)
    s = once_per_message(feed_stream(spark, feed_path, schemas.ADDRESS_FEED, max_files_per_trigger))
    wl = watchlist.select("country", "tier")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        checked = ch.address_message_checks(batch)
        stages.write_batch(checked.where(~F.col("valid")).select(*schemas.ADDRESS_FEED.fieldNames(), "reason"),
                           p.quarantine, batch_id)
        hits = watchlist_hits(checked.where("valid"), wl)
        stages.write_batch(hits.select(*ALERTS.fieldNames()), p.alerts, batch_id)
        batch.unpersist()

    return _start(s.writeStream.foreachBatch(each), root, available_now, processing_time)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return stages.read_batches(spark, FeedPaths(root).alerts, ALERTS)
