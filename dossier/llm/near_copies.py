"""Near copies among documents: MinHash candidates, confirmed links, connected components.

A document's set holds its distinct runs of five words. Documents with equal
sets are one class, and only classes are compared. 512 universal hash
functions give each class the minima of its set; the first 128 minima form 32
bands of 4, so that two sets of similarity 0.75 share a band but for about one
pair in 200,000. Four bits of every minimum are kept as a sketch, which
estimates the similarity of two sets within about 0.02.

Classes that share a band are first linked with a few leaders of the band. The
links are confirmed on the full sets, and their components found. Only what is
still apart within a band is then compared pair by pair on the sketches, and
confirmed likewise. So a large group of near copies never makes all its pairs,
and no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.tables import corpus_table, python_on_executors, stored
from dossier.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 75  # percent
BANDS, ROWS, HASHES = 32, 4, 512
GROUPS = HASHES // 64
LEADERS = 4
# Estimates this far below the threshold are still confirmed: 3.5 standard deviations.
MARGIN = 0.07

WORDS = ~np.isin(np.arange(256), [32, *range(9, 14)])
VALUES = wordhash.folded(wordhash.BYTE_VALUES)
FACTORS = (wordhash.random_values(HASHES, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (wordhash.random_values(HASHES, 4) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of consecutive texts, and where each text's begin."""
    data, offsets = wordhash.buffer_of(texts)
    for a, b in wordhash.byte_blocks(offsets):
        part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, firsts = wordhash.word_spans(part, bounds, WORDS)
        words = wordhash.span_hashes(part, starts, ends, VALUES)
        runs, at = wordhash.windows(words, firsts, SHINGLE)
        sizes = np.zeros(b - a, np.int64)
        for i in range(b - a):
            one = runs[at[i] : at[i + 1]]
            one.sort()
            if len(one):
                keep = np.concatenate([[True], one[1:] != one[:-1]])
                sizes[i] = keep.sum()
                if sizes[i] < len(one):
                    one[: sizes[i]] = one[keep]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        yield runs[np.arange(bounds[-1]) + np.repeat(at[:-1] - bounds[:-1], sizes)], bounds


def minima(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each set; ``begins`` are those of sets that aren't empty."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(begins), HASHES), 0xFFFFFFFF, np.uint32)
    at = 0
    while at < len(keys):  # parts that fit a core's cache; a set may span several
        to = min(at + (1 << 15), len(keys))
        low, high = np.searchsorted(begins, at, "right") - 1, np.searchsorted(begins, to)
        inner = np.maximum(begins[low:high], at) - at
        part = keys[at:to]
        for j in range(HASHES):
            least = np.minimum.reduceat(part * FACTORS[j] + SHIFTS[j], inner)
            np.minimum(out[low:high, j], least, out=out[low:high, j])
        at = to
    return out


def sketches(least: np.ndarray) -> np.ndarray:
    """Four mixed bits of every minimum: for each bit, one integer per 64 hash functions."""
    mix = wordhash.mixed(least.astype(np.uint64))
    planes = np.stack([(mix >> np.uint64(60 + b)) & np.uint64(1) for b in range(4)], 1).astype(np.uint8)
    return np.packbits(planes.reshape(len(least), -1, 64), axis=2).view(">u8")[..., 0].astype(np.int64)


SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def signatures(docs: DataFrame) -> DataFrame:
    """For each document its set's size, two sums that stand for the set, its band keys and its sketch."""
    python_on_executors(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for shingles, bounds in shingle_sets(batch.column("text")):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sizes)), np.uint64)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                planes = np.zeros((len(sizes), 4 * GROUPS), np.int64)
                if len(full):
                    begins = bounds[:-1][full]
                    sums[0, full] = np.add.reduceat(wordhash.mixed(shingles), begins)
                    sums[1, full] = np.add.reduceat(wordhash.mixed(~shingles), begins)
                    least = minima(shingles, begins)
                    rows = least[:, : BANDS * ROWS].astype(np.uint64).reshape(len(full), BANDS, ROWS)
                    bands[full] = wordhash.mixed((rows * wordhash.PLACES[:ROWS]).sum(2))
                    planes[full] = sketches(least)
                lists = [
                    pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel().view(np.int64)))
                    for x in (bands, planes)
                ]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(sizes)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), *lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )
                at += len(sizes)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted hashes of its whole set."""

    @F.arrow_udf("array<long>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.ListArray.from_arrays(b.astype(np.int32), pa.array(s.view(np.int64))) for s, b in shingle_sets(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return docs.select("doc_id", whole("text").alias("shingles"))


def estimate(a: str, b: str) -> Column:
    """The share of equal minima by two sketches, without the matches that four bits give by chance."""
    equal = []
    for g in range(GROUPS):
        differ = [F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]) for i in range(g, 4 * GROUPS, GROUPS)]
        equal.append(F.lit(64) - F.bit_count(reduce(Column.bitwiseOR, differ)))
    return (reduce(Column.__add__, equal) / HASHES - 1 / 16) * (16 / 15)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``(a, b)`` whose full sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(full_sets(docs.join(wanted, "doc_id", "left_semi")), "shingles")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= SIMILAR * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """For each document: ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` has distinct ``doc_id`` and ``text``; other columns are ignored.
    Words are what white space separates, A-Z as a-z. Documents of similarity
    0.75 or more are linked, and ``component_id`` is the smallest ``doc_id``
    that links lead to; that document is ``kept``. A text of fewer than five
    words has its whole sequence as its set. NULL, empty and blank texts have
    no set and are linked with nothing. Rows without a ``doc_id`` can be
    neither named nor linked and are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first"))
    firsts = stored(signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "classes")
    entries = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    leaders = [F.min("doc_id").alias("l0")] + [
        F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))).alias(f"l{i}") for i in range(1, LEADERS)
    ]
    shared = stored(
        entries.groupBy("band", "key").agg(F.count("*").alias("n"), *leaders).where("n > 1")
        .join(entries, ["band", "key"]),
        "bands",
    )
    sketch = stored(
        firsts.select("doc_id", "sketch", "bands").join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "sketches"
    )

    starred = (
        shared.select(F.col("doc_id").alias("b"), F.explode(F.array(*[f"l{i}" for i in range(LEADERS)])).alias("a"))
        .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    likely = (
        starred.join(sketch.alias("p"), F.col("a") == F.col("p.doc_id"))
        .join(sketch.alias("q"), F.col("b") == F.col("q.doc_id"))
        .where(estimate("p", "q") >= SIMILAR / 100 - MARGIN).select("a", "b")
    )
    links = stored(confirmed(stored(likely, "likely"), docs), "links")
    joined = connected_components(links, "a", "b")

    placed = (
        shared.select("band", "key", "doc_id").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    apart = placed.groupBy("band", "key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = stored(placed.join(apart.select("band", "key"), ["band", "key"], "left_semi").join(sketch, "doc_id"), "apart")
    first_shared = F.array_position(F.zip_with("p.bands", "q.bands", lambda x, y: x == y), True) == F.col("p.band") + 1
    across = (
        rest.alias("p").join(
            rest.alias("q"),
            (F.col("p.band") == F.col("q.band")) & (F.col("p.key") == F.col("q.key"))
            & (F.col("p.component") < F.col("q.component"))
            & (estimate("p", "q") >= SIMILAR / 100 - MARGIN) & first_shared,
        ).select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b"))
    )
    more = stored(confirmed(stored(across, "across"), docs), "links")
    final = connected_components(links.unionByName(more), "a", "b")

    member = classes.join(final, F.col("first") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first").alias("component_id")
    )
    return (
        signed.select("doc_id", *sets).join(member, sets, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, so that one of each group can stay."""
    return near_copies(corpus_table(spark, folder, "documents"))
