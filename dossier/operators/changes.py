"""Change messages for accounts and addresses, and merging them into state.

A message is identified by ``feed_id``; redelivered copies are identical. An
account message is valid when ``op`` is ``upsert`` or ``delete`` (any case)
and, for an upsert, its balance text is a valid integer. An address message
is valid when its address parses.

Resolution is order-independent: for each key the valid message with the
greatest ``(time, feed_id)`` decides, where time is ``event_time`` for
accounts and ``arrival_time`` for addresses. That makes merging associative
and idempotent: applying the messages in one batch or in many, once or again
after a restart, gives the same state. Deleted accounts are kept in the state
as tombstones so that an older upsert arriving late cannot bring them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dossier.functions.addresses import parsed_address
from dossier.functions.balances import parse_balance

OPS = ("upsert", "delete")

ACCOUNT_STATE_COLS = ["accountId", "customerId", "balance", "lastEventTime", "lastFeedId", "present"]
ADDRESS_STATE_COLS = ["addressId", "customerId", "address", "lastArrivalTime", "lastFeedId"]


def account_message_checks(feed: DataFrame) -> DataFrame:
    """Append ``opNorm`` (lower-cased op), ``balanceValue``, ``valid`` and ``reason``."""
    op = F.lower(F.col("op"))
    value = parse_balance("balance")
    good_op = F.coalesce(op.isin(*OPS), F.lit(False))
    valid = good_op & ((op == "delete") | value.isNotNull())
    reason = (
        F.when(F.col("op").isNull(), F.lit("missing op"))
        .when(~good_op, F.lit("unknown op"))
        .when(F.col("balance").isNull() & (op == "upsert"), F.lit("missing balance"))
        .when(value.isNull() & (op == "upsert"), F.lit("invalid balance"))
    )
    return feed.select(
        *feed.columns, op.alias("opNorm"), value.alias("balanceValue"),
        F.coalesce(valid, F.lit(False)).alias("valid"), reason.alias("reason"),
    )


def valid_account_changes(feed: DataFrame) -> DataFrame:
    """Valid account messages with a typed balance and a lower-cased op."""
    c = account_message_checks(feed).where("valid")
    return c.select(
        "feed_id", "customerId", "accountId", F.col("balanceValue").alias("balance"),
        F.col("opNorm").alias("op"), "event_time", "arrival_time",
    )


def invalid_account_changes(feed: DataFrame) -> DataFrame:
    """Invalid account messages as they came, with the reason."""
    return account_message_checks(feed).where(~F.col("valid")).select(*feed.columns, "reason")


def address_message_checks(feed: DataFrame) -> DataFrame:
    p = parsed_address(F.col("address"))
    reason = F.when(F.col("address").isNull(), F.lit("missing address")).when(
        ~p["valid"], F.lit("malformed address")
    )
    return feed.select(*feed.columns, p["valid"].alias("valid"), reason.alias("reason"),
                       p["country"].alias("country"))


def latest_per_key(changes: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the message with the greatest ``order`` values, as columns ``order + payload``.

    A ``max`` over a struct led by the ordering fields: it aggregates
    partially on the map side, so a key with many messages costs one row per
    partition in the shuffle.
    """
    w = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("__w")
    return changes.groupBy(key).agg(w).select(key, *[F.col(f"__w.{c}").alias(c) for c in order + payload])


def initial_account_state(accounts: DataFrame) -> DataFrame:
    """State rows from typed account rows; repeated rows of one accountId are copies."""
    one = accounts.groupBy("accountId").agg(F.max(F.struct("customerId", "balance")).alias("__a"))
    return one.select(
        "accountId", F.col("__a.customerId").alias("customerId"), F.col("__a.balance").alias("balance"),
        F.lit(None).cast("timestamp").alias("lastEventTime"), F.lit(None).cast("long").alias("lastFeedId"),
        F.lit(True).alias("present"),
    )


def _newer(t: Column, fid: Column, st: Column, sfid: Column) -> Column:
    return st.isNull() | (t > st) | ((t == st) & (fid > sfid))


def merge_account_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid account ``changes`` to ``state`` (both as described above)."""
    w = latest_per_key(changes, "accountId", ["event_time", "feed_id"], ["op", "customerId", "balance"])
    w = w.select(*[F.col(c).alias(f"w_{c}") if c != "accountId" else F.col(c) for c in w.columns])
    j = state.join(w, "accountId", "full_outer")
    take = F.col("w_feed_id").isNotNull() & (
        F.col("present").isNull() | _newer(F.col("w_event_time"), F.col("w_feed_id"),
                                           F.col("lastEventTime"), F.col("lastFeedId"))
    )
    return j.select(
        "accountId",
        F.when(take, F.col("w_customerId")).otherwise(F.col("customerId")).alias("customerId"),
        F.when(take, F.col("w_balance")).otherwise(F.col("balance")).alias("balance"),
        F.when(take, F.col("w_event_time")).otherwise(F.col("lastEventTime")).alias("lastEventTime"),
        F.when(take, F.col("w_feed_id")).otherwise(F.col("lastFeedId")).alias("lastFeedId"),
        F.when(take, F.col("w_op") == "upsert").otherwise(F.col("present")).alias("present"),
    )


def live_accounts(state: DataFrame) -> DataFrame:
    """Accounts present in a state: ``accountId, customerId, balance, lastEventTime``."""
    return state.where("present").select("accountId", "customerId", "balance", "lastEventTime")


def valid_address_changes(feed: DataFrame) -> DataFrame:
    return address_message_checks(feed).where("valid").select(
        "feed_id", "addressId", "customerId", "address", "arrival_time"
    )


def invalid_address_changes(feed: DataFrame) -> DataFrame:
    return address_message_checks(feed).where(~F.col("valid")).select(*feed.columns, "reason")


def initial_address_state(addresses: DataFrame) -> DataFrame:
    one = addresses.groupBy("addressId").agg(F.max(F.struct("customerId", "address")).alias("__a"))
    return one.select(
        "addressId", F.col("__a.customerId").alias("customerId"), F.col("__a.address").alias("address"),
        F.lit(None).cast("timestamp").alias("lastArrivalTime"), F.lit(None).cast("long").alias("lastFeedId"),
    )


def merge_address_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid address ``changes``: the latest arrival per addressId replaces or adds it."""
    w = latest_per_key(changes, "addressId", ["arrival_time", "feed_id"], ["customerId", "address"])
    w = w.select(*[F.col(c).alias(f"w_{c}") if c != "addressId" else F.col(c) for c in w.columns])
    j = state.join(w, "addressId", "full_outer")
    take = F.col("w_feed_id").isNotNull() & (
        F.col("address").isNull() | _newer(F.col("w_arrival_time"), F.col("w_feed_id"),
                                           F.col("lastArrivalTime"), F.col("lastFeedId"))
    )
    return j.select(
        "addressId",
        F.when(take, F.col("w_customerId")).otherwise(F.col("customerId")).alias("customerId"),
        F.when(take, F.col("w_address")).otherwise(F.col("address")).alias("address"),
        F.when(take, F.col("w_arrival_time")).otherwise(F.col("lastArrivalTime")).alias("lastArrivalTime"),
        F.when(take, F.col("w_feed_id")).otherwise(F.col("lastFeedId")).alias("lastFeedId"),
    )


def customer_totals(accounts: DataFrame) -> DataFrame:
    """Per non-NULL customerId owning an account: ``accounts`` and exact ``totalBalance``."""
    return accounts.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast("long").alias("totalBalance")
    )


def hour_windows(valid: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Valid account messages with their hour window, close time and ``late`` flag.

    A message is late when it arrives after its window's end plus ``lateness``.
    """
    w = F.window("event_time", "1 hour")
    return valid.select(
        *valid.columns,
        w.start.alias("windowStart"), w.end.alias("windowEnd"),
    ).withColumn("closeTime", F.col("windowEnd") + F.expr(f"INTERVAL {lateness}")).withColumn(
        "late", F.col("arrival_time") > F.col("closeTime")
    )


def window_counts(messages: DataFrame) -> DataFrame:
    """Per window of counted (not late) messages: messages, upserts, deletes, upsert balance."""
    m = messages.where(~F.col("late"))
    return m.groupBy("windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.coalesce(F.sum(F.when(F.col("op") == "upsert", F.col("balance"))), F.lit(0)).cast("long").alias(
            "upsertBalance"
        ),
    )
