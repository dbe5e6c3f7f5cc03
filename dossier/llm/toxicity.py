"""Toxicity of documents by a convolutional text classifier.

A word's embedding is the sum of hashed embeddings of the whole word and of its
first letters, so that unseen forms of a known stem are recognised. Filters of
several widths slide over a text's words, the strongest response of each filter
anywhere in the text counts, and a logistic layer turns the responses into a
score. The network is trained with numpy on the driver from a bounded sample of
labelled documents; executors score whole texts of any length.

Part of the sample isn't trained on. It sets the scale of the scores, so that
``DECISION`` separates the classes best, and a threshold of its own for each
language with enough examples. Neither language nor source is an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.tables import corpus_table, python_on_executors

DECISION = 0.7
HIDDEN = 0.3  # part of a text's words left out in a step of training, so that all of its signs are learnt
SAMPLE = 4000  # labelled documents of each class at most
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
BUCKETS = 1 << 18
STEMS = (4, 5, 6)  # bytes
EXAMPLES = 30  # of each class, for a language to have its own threshold
EPOCHS = 12
SEEN = 3  # documents of the sample that a word or stem must occur in to be learnt

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
VALUES = wordhash.folded(wordhash.BYTE_VALUES)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word of each text, and where each text begins.

    Every text is followed by as many blank words as a filter can reach over.
    """
    starts, ends, firsts = wordhash.word_spans(data, offsets, LETTERS)
    counts, pad = np.diff(firsts), max(WIDTHS) - 1
    bounds = firsts + pad * np.arange(len(firsts))
    rows = np.full((bounds[-1] + pad, 1 + len(STEMS)), BUCKETS, np.int64)
    at = np.arange(len(starts)) + np.repeat(pad * np.arange(len(counts)), counts)
    for k, stem in enumerate((None, *STEMS)):
        hashes = wordhash.span_hashes(data, starts, ends if stem is None else np.minimum(ends, starts + stem), VALUES)
        rows[at, k] = (wordhash.mixed(hashes + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int64)
    return rows, bounds


@dataclass
class Classifier:
    """The network's weights and how its scores are read."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    biases: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 7) -> Classifier:
        draw = np.random.default_rng(seed)
        embedding = draw.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
        embedding[BUCKETS] = 0
        filters = [draw.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = len(WIDTHS) * FILTERS
        return cls(embedding, filters, np.zeros(n, np.float32), draw.normal(0, 0.3, n).astype(np.float32))

    def words(self, rows: np.ndarray) -> np.ndarray:
        total = self.embedding[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            total += self.embedding[rows[:, k]]
        return total

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Each filter's response at each word; a text's last word can start a window that ends in blanks."""
        n, out = len(words) - max(WIDTHS) + 1, []
        for width, weights in zip(WIDTHS, self.filters):
            total = words[:n] @ weights[0]
            for k in range(1, width):
                total += words[k : k + n] @ weights[k]
            out.append(total)
        return np.concatenate(out, 1) + self.biases

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(offsets) - 1, len(self.biases)), np.float32)
        for a, b in wordhash.byte_blocks(offsets):
            rows, bounds = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            for at in range(0, int(bounds[-1]), CHUNK):  # a long text spans several chunks
                to = min(at + CHUNK, int(bounds[-1]))
                found = self.responses(self.words(rows[at : to + max(WIDTHS) - 1]))
                low, high = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, to)
                inner = np.maximum(bounds[low:high], at) - at
                np.maximum(pooled[a + low : a + high], np.maximum.reduceat(found, inner), out=pooled[a + low : a + high])
        return pooled @ self.output + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(*wordhash.buffer_of(texts)) + self.shift, -30, 30).astype(np.float64)))

    def train(self, texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, batch: int = 64) -> None:
        """Adagrad on the logistic loss. Only the words that gave a filter's maximum get a gradient.

        Words and stems of fewer than ``SEEN`` documents stay without an
        embedding; otherwise those would be learnt by heart that only one has.
        """
        draw, data, offsets = np.random.default_rng(5), *wordhash.buffer_of(texts)
        order = draw.permutation(len(labels))
        groups, spread = [], np.zeros(BUCKETS + 1, np.int32)
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            part = [data[offsets[i] : offsets[i + 1]] for i in some]
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in part])])
            rows, begins = features(np.concatenate(part), bounds)
            groups.append((rows.astype(np.int32), begins, labels[some].astype(np.float32)))
            for k in range(len(some)):
                spread[np.unique(rows[begins[k] : begins[k + 1]])] += 1
        rare = spread < SEEN
        self.embedding[rare] = 0
        for rows, _, _ in groups:
            rows[rare[rows]] = BUCKETS
        weights = 0.5 / np.array([1 - labels.mean(), labels.mean()]).clip(1e-3)
        seen = [np.full_like(x, 1e-3) for x in (self.embedding, *self.filters, self.biases, self.output)]
        seen_bias = 1e-3

        def step(x: np.ndarray, s: np.ndarray, gradient: np.ndarray) -> None:
            s += gradient**2
            x -= rate * gradient / np.sqrt(s)

        for _ in range(epochs):
            for g in draw.permutation(len(groups)):
                rows, begins, wanted = groups[g]
                rows = np.where(draw.random((len(rows), 1)) < HIDDEN, BUCKETS, rows)
                words = self.words(rows)
                found = self.responses(words)
                best = np.stack([b + found[b:e].argmax(0) for b, e in zip(begins[:-1], begins[1:])])
                pooled = np.take_along_axis(found, best, 0)
                active = pooled > 0
                pooled = pooled * active
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))
                error = (p - wanted) * weights[wanted.astype(int)] / len(wanted)
                back = error[:, None] * self.output * active
                places, changes = [], []
                for i, (width, weight) in enumerate(zip(WIDTHS, self.filters)):
                    mine = slice(i * FILTERS, (i + 1) * FILTERS)
                    gradient = np.zeros_like(weight)
                    for k in range(width):
                        at = best[:, mine] + k
                        gradient[k] = np.einsum("dfs,df->sf", words[at], back[:, mine])
                        places.append(at.ravel())
                        changes.append((back[:, mine][..., None] * weight[k].T).reshape(-1, SIZE))
                    step(weight, seen[1 + i], gradient)
                step(self.output, seen[-1], pooled.T @ error)
                step(self.biases, seen[-2], back.sum(0))
                seen_bias += error.sum() ** 2
                self.bias -= rate * float(error.sum()) / np.sqrt(seen_bias)
                rows, changes = rows[np.concatenate(places)], np.concatenate(changes)
                used, where = np.unique(rows, return_inverse=True)
                total = np.zeros((len(used), SIZE), np.float32)
                np.add.at(total, where.reshape(rows.shape), changes[:, None])
                total[used == BUCKETS] = 0
                s = seen[0][used] + total**2
                seen[0][used] = s
                self.embedding[used] -= rate * total / np.sqrt(s)

    def calibrate(self, texts: pa.Array, labels: np.ndarray, languages: list[str | None]) -> None:
        """Set the scale of scores, then the threshold of each language with enough examples."""
        logits = self.logits(*wordhash.buffer_of(texts)).astype(np.float64)
        best = separation(logits, labels)
        self.shift = float(np.log(DECISION / (1 - DECISION)) - best)
        for language in {x for x in languages if x is not None}:
            mine = np.array([x == language for x in languages])
            if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= EXAMPLES:
                own = separation(logits[mine], labels[mine], near=best)
                self.thresholds[language] = float(1 / (1 + np.exp(-(own + self.shift))))


CHUNK = 1 << 17


def separation(logits: np.ndarray, labels: np.ndarray, near: float | None = None) -> float:
    """The threshold with the highest F1; in the middle of a gap, or ``near`` if that is as good."""
    order = np.argsort(-logits)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
    if near is not None and (n := int((logits >= near).sum())) and f1[n - 1] >= f1.max():
        return near
    at = int(f1.argmax())
    below = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float(logits[order[at]] + below) / 2


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """A classifier from at most ``sample`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either are left
    out, and a document with both labels counts as toxic. One document in five
    is kept for calibration. Without examples of both classes nothing can be
    learnt, and every score is the same.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    rows = (
        docs.select("doc_id", "text", "lang").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
        .where("text is not null").toArrow()
    )
    model = Classifier.new()
    wanted = rows.column("toxic").to_numpy().astype(np.int64)
    if len(set(wanted.tolist())) < 2:
        return model
    turn = np.argsort(wordhash.mixed(rows.column("doc_id").to_numpy().astype(np.int64).view(np.uint64)), kind="stable")
    turn = turn[np.argsort(wanted[turn], kind="stable")]
    kept = np.sort(turn[::5]), np.sort(np.setdiff1d(turn, turn[::5]))
    test, train = (rows.take(pa.array(k)) for k in kept)
    model.train(train.column("text"), wanted[kept[1]])
    model.calibrate(test.column("text"), wanted[kept[0]], test.column("lang").to_pylist())
    return model


def with_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``threshold`` (of its language) and ``toxic``.

    NULL and empty texts are scored as texts without words. A language without
    a threshold of its own has ``DECISION``. All rows are kept, and all other
    columns; those with the three names are replaced.
    """
    shared = python_on_executors(docs.sparkSession).broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(texts))

    threshold = F.lit(DECISION)
    for language, own in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    scored = docs.withColumns({"score": score(F.coalesce("text", F.lit(""))), "threshold": threshold})
    return scored.withColumn("toxic", F.col("score") >= F.col("threshold"))


def held_out(doc_id: str = "doc_id"):
    """Every third document by the checksum of its id is never learnt from, to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, from labels of two thirds of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    model = trained(docs, corpus_table(spark, folder, "labels").where(~held_out()))
    return with_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )
