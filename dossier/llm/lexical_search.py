"""The best documents for each query by words, found with the Best Position Algorithm.

Each word of a query weighs more the fewer documents hold it, and counts in a
document by how often it occurs there and how long the document is. That product is the
word's impact on the document.

One pass over the texts gives the corpus statistics and an index: each document's
query words with their counts. Tasks then turn blocks of the index into impact
lists, one a word, highest impact first. For a query its lists are read side by side.
A document that turns up is looked up in all of the query's lists at once, which gives
its score, and its place in each list counts as seen. A list's best position is the
last one before the first place not seen yet. No document that is still unknown has a
higher impact there, so the search ends as soon as the impacts at all best positions
add up to less than the lowest score among the best documents so far (Akbarinia,
Pacitti, Valduriez: "Best Position Algorithms for Top-k Queries", 2007). A block begins
with the best documents of the task's earlier ones, so later blocks end sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dossier.llm import wordhash
from dossier.llm.decontamination import VALUES, WORDS
from dossier.llm.tables import corpus_table, python_on_executors, stored

BEST = 10
MOST_TERMS = 1_000_000  # distinct query words that are searched for at once
POSTINGS = 2_000_000  # in a block of impact lists
STEP = 32  # positions read of each list before the first look at the stopping rule

FOUND = "item long, doc_id long, score long"


@dataclass
class Queries:
    """Queries as rows of terms; terms are the distinct words of all queries, ordered by hash."""

    hashes: np.ndarray
    terms: list[np.ndarray]  # of each query: its distinct terms
    repeats: list[np.ndarray]  # of each query: how often it has each of them

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        data, offsets = wordhash.buffer_of(pa.array(texts, pa.string()))
        starts, ends, firsts = wordhash.word_spans(data, offsets, WORDS)
        words = wordhash.span_hashes(data, starts, ends, VALUES)
        hashes, term = np.unique(words, return_inverse=True)
        own = [np.unique(term[a:b], return_counts=True) for a, b in zip(firsts[:-1], firsts[1:])]
        return cls(hashes, [t for t, _ in own], [n.astype(np.int64) for _, n in own])


def indexed(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, ``n`` (its words) and ``index``: the document's query terms and their counts.

    ``index`` holds two runs of little-endian 32-bit integers, terms ascending
    first, then the counts.
    """
    shared = python_on_executors(docs.sparkSession).broadcast(queries.hashes)

    @F.arrow_udf("struct<n: long, index: binary>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            data, offsets = wordhash.buffer_of(texts)
            counts, index = [np.zeros(0, np.int64)], []
            for a, b in wordhash.byte_blocks(offsets):
                part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, firsts = wordhash.word_spans(part, bounds, WORDS)
                counts.append(np.diff(firsts))
                words = wordhash.span_hashes(part, starts, ends, VALUES)
                term = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = np.flatnonzero(known[term] == words) if len(known) else term[:0]
                doc = np.searchsorted(firsts, hit, "right") - 1
                pairs, times = np.unique(doc * len(known) + term[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(b - a + 1) * len(known)) if len(known) else np.zeros(b - a + 1, int)
                terms, times = (pairs % max(len(known), 1)).astype("<u4"), times.astype("<u4")
                index += [terms[s:e].tobytes() + times[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:])]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(index, pa.binary())], names=["n", "index"])

    found = docs.select(F.col("doc_id").cast("long"), scan(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", "found.n", "found.index")


def document_counts(index: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for entry in batch.column("index"):
                whole = np.frombuffer(entry.as_buffer(), "<u4")
                total[whole[: len(whole) // 2]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    rows = index.select("index").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return out


class ImpactLists:
    """The impact lists of a block of documents, and direct access by document."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        """``docs`` and ``terms`` are the postings' documents (0 to n) and terms, ``weights`` their impacts."""
        order = np.lexsort((docs, -weights, terms))
        self.docs, self.impacts = docs[order], weights[order]
        self.begins = np.searchsorted(terms[order], np.arange(len(lengths) + 1))
        self.lengths, self.width = lengths, int(docs.max(initial=-1)) + 1
        keys = terms[order] * self.width + self.docs
        self.places = np.argsort(keys, kind="stable")  # postings by term and document
        self.keys = keys[self.places]

    def access(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The posting of each document in each term's list, or -1: a row for each term."""
        keys = terms[:, None] * self.width + docs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.places[at], -1)

    def best(self, terms: np.ndarray, repeats: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the ``k`` best, given the scores ``known`` so far."""
        full = self.begins[terms] < self.begins[terms + 1]
        full[full] = self.impacts[self.begins[terms[full]]] > 0
        terms, repeats = terms[full], repeats[full]
        begins, ends = self.begins[terms], self.begins[terms + 1]
        seen = [np.zeros(e - b, bool) for b, e in zip(begins, ends)]
        best = np.zeros(len(terms), np.int64)  # of each list: how many positions from its top are seen
        met = np.zeros(self.width, bool)
        found, scores, read, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, STEP
        while len(terms):
            rows = [self.docs[min(b + read, e) : min(b + read + step, e)] for b, e in zip(begins, ends)]
            new = np.unique(np.concatenate(rows))
            new = new[~met[new]]
            met[new] = True
            if len(new):
                at = self.access(terms, new)
                for i in range(len(terms)):
                    seen[i][at[i][at[i] >= 0] - begins[i]] = True
                found.append(new)
                scores.append((np.where(at >= 0, self.impacts[at], 0) * repeats[:, None]).sum(0))
                known = np.sort(np.concatenate([known, scores[-1]]))[-k:]
            for i, places in enumerate(seen):
                rest = places[best[i] :]
                best[i] = best[i] + (rest.argmin() if not rest.all() else len(rest))
            left = begins + best < ends  # a document not met yet is in none of the other lists
            bound = np.where(left, self.impacts[begins + np.maximum(best - 1, 0)], 0) @ repeats
            if not left.any() or (len(known) == k and bound < known[0]):
                break
            read, step = read + step, step * 2
        return np.concatenate(found), np.concatenate(scores)


def kept(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending document id."""
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def search(index: DataFrame, queries: Queries, weights: np.ndarray, documents: int, words: int, k: int, postings: int) -> DataFrame:
    """The best documents of each task for each query."""
    shared = python_on_executors(index.sparkSession).broadcast((queries, weights))

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        for ids, lengths, sizes, terms, times in blocks(batches, postings):
            share = 25 + (75 * lengths * documents) // max(words, 1)
            doc = np.repeat(np.arange(len(ids)), sizes)
            impacts = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * share[doc]))
            lists = ImpactLists(doc, weights, terms, impacts)
            for q, (own, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                found, scores = lists.best(own, repeats, best[q][1], k)
                best[q] = kept(np.concatenate([best[q][0], ids[found]]), np.concatenate([best[q][1], scores]), k)
        items = np.repeat(np.arange(len(best)), [len(s) for _, s in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *[b[i] for b in best]]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(items), *map(pa.array, columns)], names=["item", "doc_id", "score"])

    return index.where("doc_id is not null and octet_length(index) > 0").mapInArrow(best_of_task, FOUND)


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Index rows in blocks of about ``most`` postings: ids, words, and terms; then all terms and their counts."""
    waiting, postings = [], 0

    def whole() -> tuple[np.ndarray, ...]:
        ids, lengths, entries = zip(*waiting)
        sizes = np.array([len(e) // 2 for e in entries])
        terms = np.concatenate([e[: len(e) // 2] for e in entries]).astype(np.int64)
        times = np.concatenate([e[len(e) // 2 :] for e in entries]).astype(np.int64)
        return np.array(ids, np.int64), np.array(lengths, np.int64), sizes, terms, times

    for batch in batches:
        for doc_id, n, entry in zip(*(batch.column(c) for c in ("doc_id", "n", "index"))):
            waiting.append((doc_id.as_py(), n.as_py(), np.frombuffer(entry.as_buffer(), "<u4")))
            postings += len(waiting[-1][2]) // 2
            if postings >= most:
                yield whole()
                waiting, postings = [], 0
    if waiting:
        yield whole()


def query_sets(queries: DataFrame, most: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of queries that have at most ``most`` words together (a longer one stands alone)."""
    ids, texts, room = [], [], most
    for row in queries.select("item_id", "text").where("text <> ''").distinct().toLocalIterator():
        needed = len(row.text) // 2 + 1  # a word and its separator have two characters at least
        if ids and needed > room:
            yield ids, texts
            ids, texts, room = [], [], most
        ids.append(row.item_id)
        texts.append(row.text)
        room -= needed
    if ids:
        yield ids, texts


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = BEST, most: int = MOST_TERMS, postings: int = POSTINGS
) -> DataFrame:
    """For each row of ``queries`` (``item_id``, ``text``) its ``k`` best documents of ``docs``.

    One row per match: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``,
    higher scores first and equal ones by ascending ``doc_id``. Documents that
    share no word with a query never match it, so there can be fewer rows.

    Words are runs of digits, letters and characters beyond ASCII; A-Z equal
    a-z. NULL and empty texts have none: such a document isn't found but for
    statistics, where it doesn't count, and such a query finds nothing.
    Repeated rows of ``docs`` are documents of their own; those without a ``doc_id``
    count in the statistics only. Repeated rows of ``queries`` count once, and rows
    with one ``item_id`` but different texts are searched for and ranked separately.
    Other columns are ignored. Queries with more than ``most`` words together take
    a pass over ``docs`` for each such set. A task holds impact lists of about ``postings`` entries at a time.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    every = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for ids, texts in query_sets(queries, most):
        batch = Queries.of(texts)
        index = stored(indexed(docs, batch), "term-index")
        documents, words = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = document_counts(index, len(batch.hashes)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding], np.int64)
        matches = search(index, batch, weights, documents, words, k, postings).where("score > 0")
        ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}"))
        every = every.unionByName(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return every


def best_documents_of_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that are nearest to each benchmark item by their words."""
    return best_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
