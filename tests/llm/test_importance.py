"""The importance draw equals a plain computation in Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dossier.llm.importance import drawn, with_importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BUCKETS = 50


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice([f"w{i}" for i in range(60)] + ["É", "der", "x" * 47, "y" * 48, "z" * 200, "A"], n))


# Made up for the test: empty, blank, short and long texts.
TEXTS = [None, "", " .,- ", "One", "one, TWO", "x" * 100_000, prose(1, 40_000), *[prose(i, 10 + i) for i in range(60)]]
TARGET = [prose(2, 30), prose(3, 5), None, "der der DER"]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def buckets(text: str | None) -> list[int]:
    w = words(text)
    return [zlib.crc32(f.encode()) % BUCKETS for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def test_draw_equals_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(TEXTS)], "doc_id long, text string, rank string, score string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = {r.doc_id: r for r in drawn(with_importance(docs.repartition(3), target, buckets=BUCKETS)).collect()}
    corpus, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in (TEXTS, TARGET))
    s, t = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(BUCKETS)]
    scores = {}
    for i, text in enumerate(TEXTS):
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (len(words(text)), len(found), weight, scores[i])
    able = sorted((i for i, x in enumerate(TEXTS) if len(words(x)) >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: k + 1 for k, i in enumerate(able[: 25 * len(able) // 100])}
    assert {i: r["rank"] for i, r in got.items()} == {i: ranks.get(i) for i in range(len(TEXTS))}


@pytest.mark.parametrize("percent", [0, 1, 37, 100])
def test_ties_repeats_and_missing_ids(spark, percent):
    rows = [(i % 211, (i % 211) % 3 - 10**12 * (i % 211 == 5), 20 - (i % 211 == 7)) for i in range(300)] + [(None, 9, 99)]
    out = drawn(spark.createDataFrame(rows, "doc_id long, score long, n_words long"), percent).collect()
    able = sorted((-s, d) for d, s, n in rows if d is not None and n >= 20)
    n = percent * len(able) // 100
    taken = sorted((r["rank"], -r.score, r.doc_id) for r in out if r["rank"] is not None)
    assert taken == [(i + 1, *able[i]) for i in range(n)] and len(out) == len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drawn(with_importance(docs, docs)).count() == 0
