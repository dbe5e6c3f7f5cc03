"""Passages that repeat across documents, deleted from all but the earliest one.

A passage is a run of ``BLOCK_WORDS`` words or more, wherever it begins and ends
and however its lines are broken. Each run of just that many words has a key, the
smallest hash of the ``KEY_WORDS`` words in a row within it. Equal runs have equal
keys, and neighbouring runs mostly share theirs, so a document has few. Keys that
several documents have are marked in a filter of fixed size, and only runs whose key
is marked are then compared, by a hash of all their words. Each document gets those it
is the earliest to have, and loses the words of its other marked runs.

Nothing is compared document by document, so the work doesn't grow with the
square of the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.tables import corpus_table, python_on_executors

BLOCK_WORDS = 20
KEY_WORDS = 8
FILTER_BITS = 28  # 32 MB; where more keys are shared than fit, more runs are compared

WORDS = ~np.isin(np.arange(256), [32, *range(9, 14)])
VALUES = wordhash.folded(wordhash.BYTE_VALUES)


def keyed_runs(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of all runs of ``size`` words within a text, given word hashes and each text's first word."""
    at = np.flatnonzero(np.arange(len(words)) + size <= np.repeat(firsts[1:], np.diff(firsts)))
    if not len(at):
        return at, np.zeros(0, np.uint64)
    part = min(KEY_WORDS, size)
    parts = wordhash.joint_hashes(words, np.arange(len(words) - part + 1), part)
    keys = parts[: len(words) - size + 1].copy()
    for k in range(1, size - part + 1):
        np.minimum(keys, parts[k : k + len(keys)], out=keys)
    return at, keys[at]


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set at the last ``FILTER_BITS`` bits of the keys that several documents have."""
    held = keys.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = held.where("first < last").select(F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1).alias("place"))
    bits = shared.groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return out


def marked_runs(words: np.ndarray, firsts: np.ndarray, size: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs whose key is marked in ``marks``."""
    at, keys = keyed_runs(words, firsts, size)
    place = keys & np.uint64((1 << FILTER_BITS) - 1)
    at = at[marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1]
    return at, wordhash.joint_hashes(words, at, size)


def hashed_runs(docs: DataFrame, size: int, shared: Broadcast | None = None) -> DataFrame:
    """A row for each document and key of its runs of ``size`` words, or hash of those whose key is ``shared``."""

    @F.arrow_udf("array<long>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = wordhash.buffer_of(texts)
            found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for a, b in wordhash.byte_blocks(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, firsts = wordhash.word_spans(part, offsets[a : b + 1] - offsets[a], WORDS)
                words = wordhash.span_hashes(part, starts, ends, VALUES)
                at, hashes = marked_runs(words, firsts, size, shared.value) if shared else keyed_runs(words, firsts, size)
                new = np.ones(len(at), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (np.diff(at) > 1)
                found.append(hashes[new])
                counts.append(np.diff(np.searchsorted(at[new], firsts)))
            bounds = np.concatenate(counts).cumsum().astype(np.int32)
            yield pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(found).view(np.int64)))

    return docs.select("doc_id", F.explode(find("text")).alias("hash"))


def without_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and ``n_lines`` and ``n_deleted``.

    Earlier means a smaller ``doc_id``. Words are equal but for the case of A-Z,
    whatever white space is between them. ``n_lines`` counts the lines with words,
    ``n_deleted`` those of which no word is left. A document that holds nothing
    new ends with an empty text. Every row and column stays; columns with the two
    names are replaced. NULL texts stay NULL and have no lines. Rows that repeat a
    ``doc_id`` are one document, which never loses words to itself; rows without
    one stay as they are. ``block_words`` is 64 at most.
    """
    docs = docs.drop("n_lines", "n_deleted")
    context = python_on_executors(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    shared = context.broadcast(key_filter(hashed_runs(texts, block_words)))
    earliest = hashed_runs(texts, block_words, shared).groupBy("hash").agg(F.min("doc_id").alias("__first"))
    own = earliest.groupBy("__first").agg(F.collect_list("hash").alias("__own"))

    @F.arrow_udf("struct<text: string, n_lines: long, n_deleted: long>")
    def delete(texts: pa.Array, named: pa.Array, own: pa.Array) -> pa.Array:
        data, offsets = wordhash.buffer_of(texts)
        named = named.to_numpy(zero_copy_only=False)
        changed, kept = np.zeros(len(texts), bool), []
        n_lines, n_deleted = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for a, b in wordhash.byte_blocks(offsets):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, ends, firsts = wordhash.word_spans(part, bounds, WORDS)
            new = np.ones(len(starts), bool)
            new[1:] = np.diff(np.searchsorted(np.flatnonzero(part == 10), starts)) > 0
            new[firsts[:-1][firsts[:-1] < len(starts)]] = True
            n_lines[a:b] = np.diff(np.searchsorted(np.flatnonzero(new), firsts))
            at, hashes = marked_runs(wordhash.span_hashes(part, starts, ends, VALUES), firsts, block_words, shared.value)
            runs = np.searchsorted(at, firsts)
            for i in np.flatnonzero((np.diff(runs) > 0) & named[a:b]):
                known = at[runs[i] : runs[i + 1]] - firsts[i]
                if own[a + i].is_valid:
                    known = known[~np.isin(hashes[runs[i] : runs[i + 1]].view(np.int64), own[a + i].values.to_numpy())]
                if not len(known):
                    continue
                mine = slice(firsts[i], firsts[i + 1])
                n = firsts[i + 1] - firsts[i]
                repeated = (np.bincount(known, minlength=n + 1) - np.bincount(known + block_words, minlength=n + 1)).cumsum()[:-1] > 0
                changed[a + i] = True
                n_deleted[a + i] = np.logical_and.reduceat(repeated, np.flatnonzero(new[mine])).sum()
                turns = np.flatnonzero(np.diff(np.concatenate([[True], repeated, [True]])))
                cuts = np.append(starts[mine], bounds[i + 1])[turns].tolist()
                if not repeated[0]:
                    cuts[0] = bounds[i]
                kept.append(b"".join(part[p:q].tobytes() for p, q in zip(cuts[::2], cuts[1::2])).decode())
        shorter = pc.replace_with_mask(texts, pa.array(changed), pa.array(kept, texts.type))
        columns = [shorter.cast(pa.string()), pa.array(n_lines), pa.array(n_deleted)]
        return pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_deleted"])

    # Called nondeterministic, or Spark runs it once more for a filter on the counts, with twice the Python workers.
    once = delete.asNondeterministic()
    done = docs.join(own, F.col("doc_id") == F.col("__first"), "left").withColumn(
        "__done", once("text", F.col("doc_id").isNotNull(), "__own")
    )
    kept = [F.col("__done.text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return done.select(*kept, "__done.n_lines", "__done.n_deleted")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has already."""
    docs = corpus_table(spark, folder, "documents")
    return without_repeated_lines(docs.select("doc_id", "text"))
