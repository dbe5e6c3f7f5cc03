"""Streaming jobs over a feed cut into several files: batch-independent, restartable."""

import os
import time

import pytest
from pyspark.sql import functions as F
from dossier.operators import changes as ch
from dossier.operators.addresses import parse_address_records
from dossier.plans import sql
from dossier.sources import tables
from dossier.streaming import dormancy, feeds as sf, takeovers
from dossier.streaming.sources import feed_stream, once_per_message

from tests import compare


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pieces(spark, folder, tmp_path_factory):
    """The account feed written as four files in arrival order."""
    out = str(tmp_path_factory.mktemp("feed"))
    feed = tables.account_feed(spark, folder)
    ids = sorted(r.feed_id for r in feed.select("feed_id").distinct().collect())
    cuts = [ids[len(ids) * i // 4] for i in range(1, 4)] + [ids[-1] + 1]
    lo = ids[0]
    for i, hi in enumerate(cuts):
        feed.where((F.col("feed_id") >= lo) & (F.col("feed_id") < hi)).coalesce(1).write.parquet(f"{out}/p{i}")
        lo = hi
        time.sleep(0.05)
    return f"{out}/p*"


def test_dedup_delivers_each_message_once(spark, folder, pieces, tmp_out):
    q = sf.run_feed_dedup(spark, pieces, tmp_out, max_files_per_trigger=1)
    q.awaitTermination()
    got = sf.deduplicated_messages(spark, tmp_out)
    assert got.count() == got.select("feed_id").distinct().count()
    assert compare.same(got.collect(), tables.account_feed(spark, folder).distinct().collect())


def test_window_counts_do_not_depend_on_batches(spark, folder, pieces, tmp_out):
    q = sf.run_window_counts(spark, pieces, tmp_out, max_files_per_trigger=1)
    q.awaitTermination()
    msgs = ch.hour_windows(ch.valid_account_changes(tables.account_feed(spark, folder).distinct()))
    assert compare.same(sf.window_results(spark, tmp_out).collect(), ch.window_counts(msgs).collect())
    closed = spark.read.parquet(f"{tmp_out}/closed")
    assert closed.count() == closed.select("windowStart").distinct().count()


def test_validation_quarantines_each_invalid_message_once(spark, folder, pieces, tmp_out):
    q = sf.run_feed_validation(spark, pieces, tmp_out, max_files_per_trigger=1)
    q.awaitTermination()
    feed = tables.account_feed(spark, folder).distinct()
    quarantine = spark.read.parquet(f"{tmp_out}/quarantine")
    valid = spark.read.parquet(f"{tmp_out}/valid")
    assert quarantine.count() == quarantine.select("feed_id").distinct().count()
    assert quarantine.count() + valid.count() == feed.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_messages_far_behind_the_newest_are_delivered(spark, folder, tmp_path):
    feed = tables.account_feed(spark, folder)
    days = feed.agg(F.percentile_approx(F.unix_timestamp("arrival_time"), [0.25, 0.5, 0.75])).first()[0]
    bounds = [0, *days, 1 << 40]
    for i in reversed(range(4)):  # the newest quarter arrives first
        at = F.unix_timestamp("arrival_time")
        feed.where((at >= bounds[i]) & (at < bounds[i + 1])).coalesce(1).write.parquet(f"{tmp_path}/in/p{3 - i}")
        time.sleep(0.05)
    stream = once_per_message(feed_stream(spark, f"{tmp_path}/in/p*", feed.schema, 1))
    query = stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
        "checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out")
    assert got.count() == feed.select("feed_id").distinct().count() == got.select("feed_id").distinct().count()


@pytest.mark.parametrize("restart", [False, True])
def test_dormancy_alerts_do_not_depend_on_batches(spark, folder, pieces, tmp_out, restart):
    if restart:
        q = dormancy.run_dormancy_alerts(spark, pieces, tmp_out, max_files_per_trigger=1, processing_time="0 seconds")
        deadline = time.time() + 120
        while time.time() < deadline and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2:
            time.sleep(0.1)
        q.stop()
    q = dormancy.run_dormancy_alerts(spark, pieces, tmp_out, max_files_per_trigger=1)
    q.awaitTermination()
    got = dormancy.dormancy_alerts(spark, tmp_out).collect()
    want = compare.duck(folder).sql(sql.read("dormant_accounts")).fetchall()
    assert got and compare.same(got, want), compare.diff(got, want)


def test_many_accounts_wake_in_one_batch(spark, tmp_path):
    # Made-up messages: each account changes on the first day and again after 40 days; every third message is delivered twice.
    day, n = 86_400_000_000, 300_000
    message = spark.range(2 * n).select(
        F.col("id").alias("feed_id"), F.lit("C").alias("customerId"), F.format_string("A%d", F.col("id") % n).alias("accountId"),
        F.lit("5").alias("balance"), F.lit("upsert").alias("op"), F.timestamp_micros(F.expr(f"id div {n} * {40 * day} + id")).alias("event_time"),
    ).withColumn("arrival_time", F.col("event_time"))
    message.unionByName(message.where("feed_id % 3 = 0")).write.parquet(f"{tmp_path}/feed")
    started = time.time()
    dormancy.run_dormancy_alerts(spark, f"{tmp_path}/feed", f"{tmp_path}/out").awaitTermination()
    assert time.time() - started < 40
    got = dormancy.dormancy_alerts(spark, f"{tmp_path}/out").agg(F.count("*"), F.countDistinct("feed_id"), F.min("feed_id")).first()
    assert tuple(got) == (n, n, n)


def test_dormancy_alerts_with_all_accounts_stored_every_second_batch(spark, folder, pieces, tmp_out, monkeypatch):
    monkeypatch.setattr(dormancy, "WHOLE", 2)
    dormancy.run_dormancy_alerts(spark, pieces, tmp_out, max_files_per_trigger=1).awaitTermination()
    got = dormancy.dormancy_alerts(spark, tmp_out).collect()
    want = compare.duck(folder).sql(sql.read("dormant_accounts")).fetchall()
    assert got and compare.same(got, want), compare.diff(got, want)


@pytest.mark.parametrize("faster", ["account_feed", "address_feed", None])
def test_takeover_alerts_do_not_depend_on_batches(spark, folder, tmp_path, faster):
    paths = {}
    for name in ("account_feed", "address_feed"):
        paths[name] = f"{tmp_path}/{name}/*.parquet"
        feed = spark.read.parquet(tables.table_path(folder, name))
        bounds = [0, *feed.agg(F.percentile_approx(F.unix_micros("arrival_time"), [0.2, 0.5, 0.8])).first()[0], 1 << 60]
        for i, (a, b) in enumerate([(0, 1 << 60)] if name == faster else zip(bounds, bounds[1:])):
            part = feed.where(F.unix_micros("arrival_time").between(a, b - 1)).toPandas()
            os.makedirs(f"{tmp_path}/{name}", exist_ok=True)
            part.to_parquet(f"{tmp_path}/{name}/{i}.parquet", coerce_timestamps="us", index=False)
            time.sleep(0.02)
    q = takeovers.run_takeover_alerts(spark, paths["account_feed"], paths["address_feed"], f"{tmp_path}/out", max_files_per_trigger=1)
    q.awaitTermination()
    got = takeovers.takeover_alerts(spark, f"{tmp_path}/out", ended=True).collect()
    want = compare.duck(folder).sql(sql.read("takeover_alerts")).fetchall()
    assert got and compare.same(got, want), compare.diff(got, want)
    assert takeovers.takeover_alerts(spark, f"{tmp_path}/out").count() > 0
