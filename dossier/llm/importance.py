"""A draw of the documents that are most like a target corpus.

Hashed importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Words and pairs of words fall into buckets by a checksum.
How much more frequent a bucket is in the target than in the corpus is its gain, and the mean
gain of a document's features is its weight. Noise of a Gumbel distribution, fixed for
each document, turns the choice of the highest scores into a random draw without
replacement that favours high weights.

The draw needs no global sort. Scores are stored once; exact counts of the documents above a
few thresholds at a time narrow down the score, then the document id, of the last
one drawn. Only those drawn are then sorted, in ranges spread over the cluster.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.decontamination import WORDS
from dossier.llm.tables import corpus_table, python_on_executors, stored

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
PROBES = 15  # thresholds that one count job tries: each job leaves a sixteenth of the range

SHORT = 48  # bytes of a word up to which checksums are looked up in tables
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _following() -> np.ndarray:
    """``[n, b]``: how byte ``b`` changes a text's CRC-32 when ``n`` bytes follow it."""
    plain = [zlib.crc32(bytes(n + 1)) for n in range(SHORT + 1)]
    return np.array([[zlib.crc32(bytes([b]) + bytes(n)) ^ plain[n] for b in range(256)] for n in range(SHORT + 1)], np.uint32)


FOLLOWING = _following()
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(SHORT + 2)], np.uint32)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``; spans ascend and don't overlap."""
    lengths = ends - starts
    short = lengths <= SHORT
    s, n = starts[short], lengths[short]
    begins = np.cumsum(n) - n
    out = np.zeros(len(starts), np.uint32)
    if len(s):
        place = np.arange(n.sum()) - np.repeat(begins, n)
        terms = FOLLOWING[np.repeat(n, n) - place - 1, data[place + np.repeat(s, n)]]
        out[short] = np.bitwise_xor.reduceat(terms, begins) ^ ZEROS[n]
    for i in np.flatnonzero(~short):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return out


def carried(checksum: int, n: int) -> int:
    """What a text's CRC-32 adds to that of the text with ``n`` more bytes."""
    return zlib.crc32(bytes(n), checksum) ^ zlib.crc32(bytes(n))


# [n, k, b]: the same for byte k of the checksum being b and the others 0, as it is linear.
CARRIED = np.array([[[carried(b << 8 * k, n) for b in range(256)] for k in range(4)] for n in range(SHORT + 2)], np.uint32)
SPACE = np.array([carried(zlib.crc32(b" "), n) for n in range(SHORT + 1)], np.uint32)


def pair_checksums(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word but the last, a space and the word after it, from those of the words."""
    first, out, n = words[:-1], words[1:].copy(), lengths[1:]
    short = np.minimum(n, SHORT)
    out ^= SPACE[short]
    for k in range(4):
        out ^= CARRIED[short + 1, k, (first >> np.uint32(8 * k)) & np.uint32(255)]
    for i in np.flatnonzero(n > SHORT):
        out[i] = words[i + 1] ^ carried(zlib.crc32(b" ", int(first[i])), int(n[i]))
    return out


def features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words, then of all pairs; the texts these belong to; and each text's number of words.

    Pairs don't reach from one text into the next.
    """
    data = LOWER[data]
    starts, ends, firsts = wordhash.word_spans(data, offsets, WORDS)
    words, counts = checksums(data, starts, ends), np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = owner[1:] == owner[:-1]
    pairs = pair_checksums(words, ends - starts)[within] if len(words) else words
    return np.concatenate([words, pairs]) % np.uint32(buckets), np.concatenate([owner, owner[1:][within]]), counts


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own counts first."""
    python_on_executors(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data, offsets = wordhash.buffer_of(batch.column(0))
            for a, b in wordhash.byte_blocks(offsets):
                found, _, _ = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], buckets)
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    One is added to each count, so that no bucket is impossible.
    """
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = [(int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)) for a, b in zip(corpus, target)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def noise(seed: int) -> Column:
    """A thousandfold draw from a Gumbel distribution, the same for a ``doc_id`` in every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def with_importance(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score``, all whole numbers.

    A document's features are its words and pairs of neighbouring words, repeats
    included. ``weight`` is the mean gain of their buckets, times 1000 and rounded down;
    ``score`` adds the noise. A-Z equal a-z. NULL and empty texts have no features and
    weight 0. All rows and other columns stay; columns with the four names are
    replaced. ``target`` needs a column ``text`` only; without texts in it, all
    buckets are as likely there.
    """
    values = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    shared = python_on_executors(docs.sparkSession).broadcast(values)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = wordhash.buffer_of(texts)
            out = np.zeros((3, len(texts)), np.int64)
            for a, b in wordhash.byte_blocks(offsets):
                found, owner, words = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], buckets)
                n = words + np.maximum(words - 1, 0)
                total = np.zeros(b - a, np.int64)
                np.add.at(total, owner, shared.value[found])
                out[:, a:b] = words, n, total // np.maximum(n, 1)
            yield pa.StructArray.from_arrays(list(map(pa.array, out)), names=["n_words", "n_features", "weight"])

    names = ("n_words", "n_features", "weight")
    plain = docs.drop(*names, "score")
    found = plain.select(*plain.columns, weigh(F.col("text").cast("string")).alias("__found"))
    found = found.withColumns({c: F.col(f"__found.{c}") for c in names}).drop("__found")
    return found.withColumn("score", F.col("weight") + noise(seed))


def last_of(rows: DataFrame, column: str, n: int, highest: bool) -> tuple[int, int]:
    """The ``n``-th value of an integer column from its top (``highest``) or bottom, and how many rows lie before it.

    Each job counts the rows beyond ``PROBES`` thresholds exactly, and the range
    that holds the value shrinks accordingly.
    """
    value = -F.col(column) if highest else F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    before = 0  # rows below low
    while low < high:
        steps = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)} | {low} - {high})
        counts = rows.agg(*[F.count_if(value <= s) for s in steps]).first()
        for step, count in zip(steps, counts):
            if count >= n:
                high = step
                break
            low, before = step + 1, count
    return (-low if highest else low), before


def drawn(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 and so on for the rows drawn, NULL for the others.

    Drawn are the highest ``score``s among rows of at least ``least_words`` words,
    ``percent`` of these in number, rounded down; of equal scores the smaller
    ``doc_id`` first. Of repeated rows any may be the last one drawn. Rows without a
    ``doc_id`` are never drawn and don't count. All columns stay, but one
    named ``rank`` is replaced. ``scored`` is stored once, so give it the columns needed only.
    """
    rows = stored(scored.drop("rank"), "scored")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    candidates = rows.where(able).select("score", F.col("doc_id").cast("long").alias("doc_id"))
    n = percent * candidates.count() // 100
    if not n:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    score, above = last_of(candidates, "score", n, highest=True)
    last, _ = last_of(candidates.where(F.col("score") == score), "doc_id", n - above, highest=False)
    inside = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last)))
    return ranked(rows.where(inside), n).unionByName(
        rows.where(~F.coalesce(inside, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    )


def ranked(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` with their ``rank`` by falling ``score``, then ``doc_id``; NULL beyond ``n``.

    Rows are dealt into ranges and sorted there; each range's first rank follows from
    the sizes of those before it.
    """
    order = F.desc("score"), F.asc("doc_id")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row's place in it
    placed = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("__place", place), "drawn")
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    firsts, total = [], 0
    for size in sorted(placed.groupBy(part.alias("part")).count().collect()):
        firsts.append((size["part"], total))
        total += size["count"]
    firsts = F.broadcast(rows.sparkSession.createDataFrame(firsts, "__part long, __first long"))
    rank = F.col("__first") + row + 1
    found = placed.withColumn("__part", part).join(firsts, "__part")
    return found.withColumn("rank", F.when(rank <= n, rank)).select(*rows.columns, "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the corpus, drawn in favour of documents that read like the benchmark, with the ranks of those drawn."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_importance(docs, corpus_table(spark, folder, "benchmark"))
    return drawn(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
