"""Token sequences of a fixed length filled in controlled proportions of sources.

Documents are encoded once and dealt into shards by a hash of their key, so
that each shard holds a share of every source. In a shard, each source is a
queue of documents, and deficit round-robin fills one window after another:
every window adds each source's target share of the window to its deficit,
and sources are served, the largest deficit first, as far as their deficits
reach, but with no more than twice their share in one window. What a source could not send, or sent in place of others whose queues
were empty, stays in its deficit for the next windows. The deficits with which
a shard begins are those that all shards before it leave, known beforehand
from the token counts.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from dossier.llm.encoding import encoder
from dossier.llm.tables import corpus_table, python_on_executors, stored
from dossier.llm.token_counts import tokenizer_json

TOKENIZER = "word_bpe_49k.json"
END = 2
LENGTH = 4096
LEAST_PIECE = 128
QUEUED = 1 << 20
EARLIER = (Window.unboundedPreceding, -1)

PIECES = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def with_ids(docs: DataFrame, definition: str, end: int, kind: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids``: each document's ids, then ``end``.

    ``kind`` is the numpy type in which ``ids`` holds them.
    """
    shared = python_on_executors(docs.sparkSession).broadcast(definition)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(shared.value, "ids")
        for texts in batches:
            ids, bounds = known.encoded(texts)
            ids = np.insert(ids, bounds[1:], end).astype(kind)
            bounds = (bounds + np.arange(len(bounds))) * ids.itemsize
            buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)]
            yield pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(pa.binary())

    ids = docs.select("doc_id", "source", encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / np.dtype(kind).itemsize).cast("long"))


class Pieces:
    """Gathers rows of ``PIECES`` into record batches of a few megabytes."""

    NAMES = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    TYPES = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]

    def __init__(self):
        self.rows: list[tuple] = []

    def take(self, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            self.rows.append(row)
            if len(self.rows) == 4096:
                yield from self.left()

    def left(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*self.rows), self.TYPES)], names=self.NAMES
            )
            self.rows = []


class Mixer:
    """Deficit round-robin over the queues of one shard."""

    def __init__(self, shard: int, length: int, least: int):
        self.length, self.least = length, least
        self.queues: dict[str | None, deque] = defaultdict(deque)
        self.shares: dict[str | None, float] = {}
        self.deficits: dict[str | None, float] = defaultdict(float)
        self.queued, self.sequence = 0, shard << 32

    def add(self, source: str | None, doc_id: int, ids: np.ndarray) -> None:
        self.queues[source].append([doc_id, ids, 0])
        self.queued += len(ids)

    def _send(self, source: str | None, most: int, offset: int) -> Iterator[tuple]:
        """Up to ``most`` tokens from the front of a queue, as pieces from ``offset`` on."""
        queue = self.queues[source]
        while most and queue:
            doc_id, ids, start = queue[0]
            n = min(most, len(ids) - start)
            yield doc_id, source, start, n, len(ids), self.sequence, offset, ids[start : start + n].astype("<u4").tobytes()
            queue[0][2] += n
            if queue[0][2] == len(ids):
                queue.popleft()
            most, offset = most - n, offset + n
            self.deficits[source] -= n
            self.queued -= n

    def window(self, length: int) -> Iterator[tuple]:
        """The pieces of one full window; at least ``length`` tokens are queued."""
        for source, share in self.shares.items():
            self.deficits[source] += share * length
        offset, waiting = 0, [s for s, q in self.queues.items() if q]
        waiting.sort(key=lambda s: (-self.deficits[s], s is None, s or ""))
        quantum = {s: max(self.least, int(self.shares.get(s, 0) * length)) for s in waiting}
        owed = True  # first what is due to each source, then further quanta of those that have tokens
        while offset < length:
            for source in waiting:
                due = min(2 * quantum[source], int(self.deficits[source])) if owed else quantum[source]
                if due >= self.least or not owed:
                    for piece in self._send(source, min(due, length - offset), offset):
                        offset += piece[3]
                        yield piece
            owed = False
        self.sequence += 1

    def windows(self, left: int) -> Iterator[tuple]:
        """Full windows until fewer than ``left`` tokens, or than a window needs, are queued."""
        while self.queued >= max(left, self.length):
            yield from self.window(self.length)

    def rest(self) -> Iterator[tuple]:
        """All that is queued: full windows, then shorter ones whose lengths are powers of two."""
        yield from self.windows(0)
        while self.queued:
            yield from self.window(1 << (self.queued.bit_length() - 1))


def pack(
    docs: DataFrame,
    definition: str,
    shares: dict[str | None, float] | None = None,
    length: int = LENGTH,
    shards: int | None = None,
    least_piece: int = LEAST_PIECE,
    end: int = END,
) -> DataFrame:
    """Every token of every document of ``docs`` in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``source``, ``start`` (the document's tokens
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (where the piece begins in its sequence) and ``ids`` (little-endian
    unsigned 32-bit integers). Sequences are full, but for the last ones of a
    shard, whose lengths are smaller powers of two, so none is padded.

    ``shares`` are the target proportions by source, by default those of the
    corpus; sources that are not named only fill up windows. ``shards``
    defaults to the session's number of shuffle partitions.

    A NULL or empty text is a document of the end token alone. A NULL source is
    a source of its own. Repeated rows are packed as often as they occur; those
    with a NULL ``doc_id`` too. Other columns of ``docs`` are ignored, and an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end + 1) <= 1 << 16 else "<u4"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    order = F.xxhash64("doc_id", "n_tokens")
    encoded = stored(
        with_ids(docs, definition, end, kind).withColumn("shard", F.pmod(order, F.lit(shards)).cast("int")), "encoded"
    )
    rows = encoded.withColumns({"share": F.lit(None).cast("double"), "deficit": F.lit(None).cast("double")})
    dealt = (
        openings(encoded, shares)
        .unionByName(rows, allowMissingColumns=True)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", F.col("share").isNull(), order, "doc_id")
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, shard, out = None, None, Pieces()
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("shard", "source", "doc_id", "share", "deficit")}
            for i, (k, source, doc_id, share, deficit) in enumerate(zip(*columns.values())):
                if k != shard:
                    if mixer:
                        yield from out.take(mixer.rest())
                    mixer, shard = Mixer(k, length, least_piece), k
                if share is not None:
                    mixer.shares[source], mixer.deficits[source] = share, deficit
                    continue
                mixer.add(source, doc_id, np.frombuffer(batch.column("ids")[i].as_buffer(), kind))
                if mixer.queued >= 2 * QUEUED:
                    yield from out.take(mixer.windows(QUEUED))
        if mixer:
            yield from out.take(mixer.rest())
        yield from out.left()

    return dealt.select("shard", "source", "doc_id", "share", "deficit", "ids").mapInArrow(fill, PIECES)


def openings(encoded: DataFrame, shares: dict[str | None, float] | None) -> DataFrame:
    """For each shard and source: the source's target share and its deficit when the shard begins.

    The rows are counts, as many as there are shards times sources at most.
    """
    counts = encoded.groupBy("shard", "source").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("shard").rowsBetween(*EARLIER)), F.lit(0))
    whole = encoded.groupBy("shard").agg(F.sum("n_tokens").alias("all")).select(
        "shard",
        F.coalesce(F.sum("all").over(Window.orderBy("shard").rowsBetween(*EARLIER)), F.lit(0)).alias("all_before"),
        F.sum("all").over(Window.partitionBy()).alias("total"),
    )
    table = counts.withColumns({"before": before, "of_source": F.sum("n").over(Window.partitionBy("source"))})
    share = F.col("of_source") / F.col("total")
    if shares is not None:
        share, total = F.lit(0.0), sum(shares.values())
        for source, part in shares.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), part / total).otherwise(share)
    return table.join(whole, "shard").select(
        "shard", "source", share.alias("share"), (share * F.col("all_before") - F.col("before")).alias("deficit")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the corpus lies in the training sequences, with a checksum of each piece."""
    pieces = pack(corpus_table(spark, folder, "documents"), tokenizer_json(TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
