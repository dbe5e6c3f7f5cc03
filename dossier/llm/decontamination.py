"""Benchmark items found in training texts, and removed from them.

The items' word windows form a hash set that every executor gets. Each
document's windows are looked up in it with numpy, hits are compared word by
word, and the documents or the words hit are removed. The set's size is checked
first: items beyond ``MOST_WINDOWS`` go into further sets, one scan each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.tables import corpus_table, python_on_executors, set_apart, stored

WINDOW = 10
MOST_WINDOWS = 4_000_000

# Digits, letters and every character beyond ASCII.
WORDS = np.zeros(256, bool)
WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
VALUES = wordhash.folded(wordhash.BYTE_VALUES)


@dataclass
class Windows:
    """The windows of some items, ordered by hash, and the words to compare."""

    hashes: np.ndarray
    sizes: np.ndarray
    items: np.ndarray  # of each window: the index of its item
    texts: list[bytes]  # of each window: its words, each followed by a space
    names: list[str]

    @classmethod
    def of(cls, names: list[str], texts: pa.Array, size: int) -> Windows:
        data, offsets = wordhash.buffer_of(texts)
        starts, ends, firsts = wordhash.word_spans(data, offsets, WORDS)
        hashes, bounds = wordhash.windows(wordhash.span_hashes(data, starts, ends, VALUES), firsts, size)
        items = np.repeat(np.arange(len(names)), np.diff(bounds))
        sizes = np.minimum(np.diff(firsts), size)[items]
        begin = firsts[items] + np.arange(len(hashes)) - bounds[items]
        words = [data[s:e].tobytes().lower() for s, e in zip(starts, ends)]
        order = np.argsort(hashes, kind="stable")
        joined = [b" ".join(words[begin[i] : begin[i] + sizes[i]]) for i in order]
        return cls(hashes[order], sizes[order], items[order], joined, names)

    def found(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(first word, number of words, item)`` of each window that occurs in the texts."""
        words = wordhash.span_hashes(data, starts, ends, VALUES)
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        for size in np.unique(self.sizes):
            at = np.arange(max(0, len(words) - size + 1))
            at = at[owner[at] == owner[at + size - 1]]
            hashes = wordhash.joint_hashes(words, at, int(size))
            low = np.searchsorted(self.hashes, hashes)
            inside = low < len(self.hashes)
            inside[inside] = self.hashes[low[inside]] == hashes[inside]
            for first, row in zip(at[inside], low[inside]):
                text = b" ".join(data[s:e].tobytes().lower() for s, e in zip(starts[first : first + size], ends[first : first + size]))
                hash_ = self.hashes[row]
                while row < len(self.hashes) and self.hashes[row] == hash_:
                    if self.texts[row] == text:
                        yield int(first), int(size), int(self.items[row])
                    row += 1


def hits(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` with ``scan``: its number of words, the indexes of words hit, and the items found."""
    shared = python_on_executors(docs.sparkSession).broadcast(windows)

    @F.arrow_udf("struct<n_words: long, hit: array<int>, items: array<string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            data, offsets = wordhash.buffer_of(texts)
            counts, hit, items = [], [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
            for a, b in wordhash.byte_blocks(offsets):
                part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, firsts = wordhash.word_spans(part, bounds, WORDS)
                counts.append(np.diff(firsts))
                marks: dict[int, tuple[set, set]] = {}
                for first, size, item in known.found(part, starts, ends, firsts):
                    doc = int(np.searchsorted(firsts, first, "right")) - 1
                    words, names = marks.setdefault(doc, (set(), set()))
                    words.update(range(first - int(firsts[doc]), first - int(firsts[doc]) + size))
                    names.add(known.names[item])
                for doc, (words, names) in marks.items():
                    hit[a + doc], items[a + doc] = sorted(words), sorted(names)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
                    pa.array(hit, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["n_words", "hit", "items"],
            )

    return docs.withColumn("scan", scan(F.coalesce("text", F.lit(""))))


def item_sets(benchmark: DataFrame, size: int, most: int) -> Iterator[Windows]:
    """The items' windows in sets of at most ``most`` (an item that has more stands alone).

    Items come to the driver one set at a time.
    """
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text <> ''")
    names, texts, room = [], [], most
    for item in named.toLocalIterator():
        needed = len(item.text) // 2 + 1  # a word and its separator have two characters at least
        if names and needed > room:
            yield Windows.of(names, pa.array(texts), size)
            names, texts, room = [], [], most
        names.append(item.item_id)
        texts.append(item.text)
        room -= needed
    yield Windows.of(names, pa.array(texts, pa.string()), size)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: int = MOST_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit`` (indexes of words within an item's window) and ``items``.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window. A-Z equal a-z. NULL and empty texts have no
    words and match nothing. Repeated items count once; items without an id are
    named by the empty string. All rows and columns of ``docs`` stay, but
    columns with the three names are replaced.
    """
    docs = docs.drop("n_words", "hit", "items", "scan")
    found = None
    for windows in item_sets(benchmark, window, most):
        if found is not None:
            docs = stored(found, "scanned")
        found = hits(docs, windows)
        fresh = {"n_words": F.col("scan.n_words"), "hit": F.col("scan.hit"), "items": F.col("scan.items")}
        if "hit" in docs.columns:
            fresh |= {c: F.array_union(c, f"scan.{c}") for c in ("hit", "items")}
        found = found.withColumns(fresh).drop("scan")
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans: bool = False, **options: int) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or (``spans``) without the words hit.

    Removed words take what separates them with them; one space stays in their place.
    All columns of ``docs`` stay as they are, whatever their names. Documents without words are never removed.
    """
    found = contamination(set_apart(docs, "text"), benchmark, **options)
    if not spans:
        return found.where(F.size("hit") == 0).select("row.*")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hit: pa.Array) -> pa.Array:
        out = []
        for text, words in zip(texts.to_pylist(), hit.to_pylist()):
            if words:
                data, offsets = wordhash.buffer_of(pa.array([text]))
                starts, ends, _ = wordhash.word_spans(data, offsets, WORDS)
                parts, at = [], 0
                for k, word in enumerate(words):
                    if not k or words[k - 1] != word - 1:
                        parts.append(data[at : starts[word]].tobytes())
                    at = ends[word]
                text = b" ".join([*parts, data[at:].tobytes()]).decode()
            out.append(text)
        return pa.array(out, pa.string())

    text = cut("text", "hit").alias("text")
    return found.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = contamination(
        corpus_table(spark, folder, "documents").select("doc_id", "text"), corpus_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
