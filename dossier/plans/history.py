"""How customers' balances and exposure developed, from the raw tables and their change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dossier.operators import changes as ch
from dossier.operators.addresses import parse_addresses
from dossier.operators.screening import watchlist_hits
from dossier.plans.documents import typed_accounts
from dossier.session import scratch_path
from dossier.sources import stages, tables

FOREVER = "9999-12-31 23:59:59.999999"


def closing_states(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """``(accountId, day, owner)``: each account at the start (``day`` NULL) and at the close of each day with a valid message.

    ``owner`` is a record of ``customerId`` and ``balance``, NULL for a deleted
    account. A message counts on the UTC day it happened, however late it arrived;
    the day's last one by event time, then ``feed_id``, decides.
    """
    initial = ch.initial_account_state(accounts)
    messages = ch.valid_account_changes(feed).withColumn("day", F.to_date("event_time"))
    last = messages.groupBy("accountId", "day").agg(
        F.max(F.struct("event_time", "feed_id", "op", "customerId", "balance")).alias("m")
    )
    owner = lambda c, b: F.struct(F.col(c).alias("customerId"), F.col(b).alias("balance"))
    return initial.select("accountId", F.lit(None).cast("date").alias("day"), owner("customerId", "balance").alias("owner")).unionByName(
        last.select("accountId", "day", F.when(F.col("m.op") == "upsert", owner("m.customerId", "m.balance")).alias("owner"))
    )


def balance_history(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Per customer id and UTC day on which they changed: the closing number of accounts and total balance.

    An account's states follow each other day by day. Each change takes the account from
    its former owner's totals and adds it to the new one's; these differences are
    summed by customer and day first, so that even a customer with a large
    share of all accounts has one row a day when the running totals are formed.
    """
    in_order = Window.partitionBy("accountId").orderBy(F.asc_nulls_first("day"))
    states = closing_states(accounts, feed).withColumn("former", F.lag("owner").over(in_order))
    change = lambda owner, sign: F.when(
        F.col(owner).isNotNull(),
        F.struct(F.col(f"{owner}.customerId").alias("customerId"), F.lit(sign).alias("n"), (F.col(f"{owner}.balance") * sign).alias("b")),
    )
    moves = states.select("day", F.explode(F.array_compact(F.array(change("former", -1), change("owner", 1)))).alias("move"))
    daily = moves.where("move.customerId IS NOT NULL").groupBy("move.customerId", "day").agg(F.sum("move.n").alias("n"), F.sum("move.b").alias("b"))
    so_far = Window.partitionBy("customerId").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    running = daily.where("day IS NULL OR n <> 0 OR b <> 0").select(
        "customerId", "day", F.sum("n").over(so_far).cast("long").alias("accounts"), F.sum("b").over(so_far).cast("long").alias("totalBalance")
    )
    return running.where("day IS NOT NULL")


def address_holdings(addresses: DataFrame, feed: DataFrame) -> DataFrame:
    """Every address as it was over time: its row holds until the first valid message arrives, each message until the next.

    Columns of a parsed address, ``heldFrom`` (NULL: from the beginning) and ``heldTo`` (NULL: for good).
    """
    initial = ch.initial_address_state(addresses).select(
        "addressId", "customerId", "address", F.col("lastArrivalTime").alias("heldFrom"), F.col("lastFeedId").alias("feed_id")
    )
    messages = ch.valid_address_changes(feed).dropDuplicates(["feed_id"]).withColumnRenamed("arrival_time", "heldFrom")
    in_order = Window.partitionBy("addressId").orderBy(F.asc_nulls_first("heldFrom"), "feed_id")
    held = initial.unionByName(messages).withColumn("heldTo", F.lead("heldFrom").over(in_order)).drop("feed_id")
    return parse_addresses(held, "address", "raise")


def exposure_periods(addresses: DataFrame, feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The unbroken periods in which each customer id had an address in each watch-listed country.

    A country counts from the day it was listed. ``exposedTo`` is excluded, and NULL
    while the exposure lasts. Periods that overlap or touch are one.
    """
    hits = watchlist_hits(address_holdings(addresses, feed).where("customerId IS NOT NULL"), watchlist)
    spans = hits.select(
        "customerId", F.col("watchCountry").alias("country"), F.greatest("listed_on", "heldFrom").alias("start"),
        F.coalesce("heldTo", F.lit(FOREVER).cast("timestamp")).alias("end"),
    ).where("start < end")
    by_start = Window.partitionBy("customerId", "country").orderBy("start", "end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("fresh", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(False)).cast("int"))
    numbered = fresh.withColumn("period", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customerId", "country", "period").agg(
        F.min("start").alias("exposedFrom"), F.nullif(F.max("end"), F.lit(FOREVER).cast("timestamp")).alias("exposedTo")
    ).drop("period")


# ------------------------------------------------------ changes stored by day


def store_daily_changes(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Bring a delivery of account messages into the table at ``path``, which is stored by day.

    The table holds the last valid message of each account and UTC day on which it
    happened. Only the days of this delivery's valid messages are written, each
    as a whole: what they held before is read and merged, stored aside so that a stopped run can
    be repeated, and put in their place by Spark's dynamic partition overwrite.
    All other days keep their files. ``delivery`` numbers the run that wrote a day.
    """
    new = ch.valid_account_changes(messages).withColumn("day", F.to_date("event_time")).drop("arrival_time")
    number = 1
    if stages.exists(spark, path):
        kept = spark.read.parquet(path)
        number += kept.agg(F.max("delivery")).first()[0] or 0
        days = [r.day for r in new.select("day").distinct().collect()]
        new = new.unionByName(kept.where(F.col("day").isin(days)).select(*new.columns) if days else kept.limit(0).select(*new.columns))
    last = new.groupBy("day", "accountId").agg(F.max(F.struct("event_time", "feed_id", "customerId", "op", "balance")).alias("m"))
    merged = tables.stored(last.select("accountId", "m.*", F.lit(number).alias("delivery"), "day"), "daily-changes")
    writer = merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def daily_changes(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; ``rewritten`` marks the days that a later delivery than the first wrote."""
    return spark.read.parquet(path).select(
        "day", "accountId", "feed_id", "customerId", "op", "balance", (F.col("delivery") > 1).alias("rewritten")
    )


# ---------------------------------------------------------------- queries


def balance_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """Closing number of accounts and total balance of each customer for every day they changed."""
    return balance_history(typed_accounts(tables.accounts_text(spark, folder)), tables.account_feed(spark, folder))


def exposure_periods_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the periods in which customers were exposed to watch-listed countries, and read them back."""
    found = exposure_periods(tables.addresses_text(spark, folder), tables.address_feed(spark, folder), tables.watchlist(spark, folder))
    path = scratch_path(spark, "exposure-periods")
    stages.write_stage(found, path)
    return stages.read_stage(spark, path)


def daily_changes_at(spark: SparkSession, folder: str, moment: str = "2026-03-25 00:00:00") -> DataFrame:
    """Account changes stored by day: first what arrived before ``moment`` (UTC), then the rest as a later delivery."""
    feed, path = tables.account_feed(spark, folder), scratch_path(spark, "account-changes-by-day")
    early = F.col("arrival_time") < F.lit(moment).cast("timestamp")
    store_daily_changes(spark, feed.where(early), path)
    store_daily_changes(spark, feed.where(~early), path)
    return daily_changes(spark, path)
