"""Alerts for account changes that follow an address change of the same customer within a day.

Both feeds are read as one stream. An account change can only be judged once both
feeds have been read beyond its arrival; until then it waits, so the alerts don't
depend on how the feeds are cut into batches or which of them is read faster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from dossier import schemas
from dossier.operators import changes as ch
from dossier.session import scratch_path
from dossier.sources import stages, tables
from dossier.streaming.sources import feed_stream

DAY = 24 * 3600 * 1_000_000  # microseconds

MESSAGE = T.StructType(
    [
        T.StructField("accountId", T.StringType()), T.StructField("feed_id", T.LongType()), T.StructField("customerId", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()), T.StructField("isAddress", T.BooleanType()),
    ]
)
PROGRESS = T.StructType([T.StructField("accounts", T.TimestampType()), T.StructField("addresses", T.TimestampType())])
ALERT = T.StructType(
    [
        T.StructField("feed_id", T.LongType()), T.StructField("customerId", T.StringType()), T.StructField("accountId", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()), T.StructField("addressChanges", T.LongType()),
        T.StructField("addressFeedId", T.LongType()),
    ]
)


def after_address_changes(messages: DataFrame) -> DataFrame:
    """Account messages with the number of address messages in the day before them, where there are any, and the latest.

    Each address message counts from its arrival until a day later, so one
    running sum per customer gives all numbers and no pairs are built. Customers are
    worked on day by day: a busy one is spread over as many tasks as there are days.
    """
    at = F.unix_micros("arrival_time")
    day = F.floor(at / DAY)
    accounts = messages.where(~F.col("isAddress")).select(
        "*", day.alias("day"), at.alias("at"), F.lit(0).alias("change"), F.lit(None).cast("struct<at: bigint, id: bigint>").alias("latest")
    )
    turns = F.array(
        F.struct(at.alias("at"), F.lit(1).alias("change"), F.struct(at.alias("at"), F.col("feed_id").alias("id")).alias("latest")),
        F.struct((at + DAY + 1).alias("at"), F.lit(-1).alias("change"), F.struct(at.alias("at"), F.col("feed_id").alias("id")).alias("latest")),
    )
    addresses = messages.where("isAddress").select("*", F.explode(F.array(day, day + 1)).alias("day")).select("*", F.inline(turns))
    so_far = Window.partitionBy("customerId", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = accounts.unionByName(addresses).select(
        *MESSAGE.names, F.sum("change").over(so_far).alias("addressChanges"), F.max("latest").over(so_far)["id"].alias("addressFeedId")
    )
    return counted.where(~F.col("isAddress") & (F.col("addressChanges") > 0)).select(*ALERT.names)


def _read_until(spark: SparkSession, root: str, before: int | None = None) -> tuple[datetime | None, datetime | None]:
    """The latest arrivals in the account and the address feed, as of the last batch (``before`` another)."""
    done = [path for batch, path in stages.batches(spark, f"{root}/progress") if before is None or batch < before]
    return tuple(spark.read.schema(PROGRESS).parquet(done[-1]).first()) if done else (None, None)


def _judged(spark: SparkSession, root: str, start: datetime | None) -> DataFrame:
    """Alerts for the account messages from ``start`` on; of older messages, only those of the day before are read."""
    messages = stages.read_batches(spark, f"{root}/messages", MESSAGE)
    if start is None:
        return after_address_changes(messages)
    recent = messages.where(F.col("arrival_time") >= F.lit(start) - F.expr("INTERVAL 24 HOURS"))
    return after_address_changes(recent).where(F.col("arrival_time") >= F.lit(start))


def run_takeover_alerts(
    spark: SparkSession, account_feed: str, address_feed: str, root: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Alert once for each valid account message that an address message of its customer precedes by 24 hours at most.

    Each feed has to be read in order of arrival, in batches of any size.
    Redelivered copies, invalid messages and those without a customer change nothing.
    """
    kept = ["feed_id", "customerId", "arrival_time"]
    accounts = ch.valid_account_changes(feed_stream(spark, account_feed, schemas.ACCOUNT_FEED, max_files_per_trigger))
    addresses = ch.valid_address_changes(feed_stream(spark, address_feed, schemas.ADDRESS_FEED, max_files_per_trigger))
    both = accounts.select("accountId", *kept, F.lit(False).alias("isAddress")).unionByName(
        addresses.select(F.lit(None).cast("string").alias("accountId"), *kept, F.lit(True).alias("isAddress"))
    )
    messages = both.where("customerId is not null").dropDuplicates(["isAddress", "feed_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        stages.write_batch(batch, f"{root}/messages", batch_id)
        new = spark.read.schema(MESSAGE).parquet(stages.batch_path(f"{root}/messages", batch_id)).agg(
            F.max(F.when(~F.col("isAddress"), F.col("arrival_time"))), F.max(F.when(F.col("isAddress"), F.col("arrival_time")))
        ).first()
        old = _read_until(spark, root, batch_id)
        now = [max(filter(None, pair), default=None) for pair in zip(old, new)]
        if all(now):
            # More messages of the very last moment may follow, so it waits for the next batch.
            ready = _judged(spark, root, min(old) if all(old) else None).where(F.col("arrival_time") < F.lit(min(now)))
            stages.write_batch(ready, f"{root}/alerts", batch_id)
        stages.write_batch(spark.createDataFrame([tuple(now)], PROGRESS).coalesce(1), f"{root}/progress", batch_id)

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def takeover_alerts(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The alerts so far; with ``ended``, when nothing more will come, also those that waited for the other feed."""
    alerts = stages.read_batches(spark, f"{root}/alerts", ALERT)
    if not ended:
        return alerts
    read = _read_until(spark, root)
    return alerts.unionByName(_judged(spark, root, min(read) if all(read) else None))


def takeover_alerts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Account changes within a day after an address change of the same customer, from both feeds read as streams."""
    root = scratch_path(spark, "takeover-alerts")
    query = run_takeover_alerts(spark, tables.table_path(folder, "account_feed"), tables.table_path(folder, "address_feed"), root)
    query.awaitTermination()
    return takeover_alerts(spark, root, ended=True)
