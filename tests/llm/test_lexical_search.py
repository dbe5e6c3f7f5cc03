"""The best documents by words equal those of scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from dossier.llm.lexical_search import best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"w{int(x)}" for x in np.minimum(draw.pareto(0.7, n) * 3, 400))


# Made up for the test: empty, equal and very long texts, and many with the same words.
TEXTS = [None, "", "...", "W1", "w1 w2", *["w3 w3 w4"] * 30, prose(0, 50_000), *[prose(i, 3 + i % 90) for i in range(1, 400)]]
QUERIES = [(1, "w3 w4"), (2, prose(5, 30)), (2, prose(6, 12)), (3, None), (4, "nowhere"), (None, "W1, w1 w399"), (1, "w3 w4"), (5, "")]


def expected(text: str, k: int) -> list[tuple]:
    found = [Counter(w.lower() for w in WORD.findall(t or "")) for t in TEXTS]
    n = [sum(c.values()) for c in found]
    documents, words, holding = sum(x > 0 for x in n), sum(n), Counter(w for c in found for w in c)
    scores = []
    for i, c in enumerate(found):
        m = 25 + 75 * n[i] * documents // words
        score = 0
        for w in WORD.findall(text.lower()):
            if c[w]:
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
        if score > 0:
            scores.append((-score, i))
    return [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]


@pytest.mark.parametrize("k, most, postings", [(10, 1_000_000, 2_000_000), (3, 20, 100)])
def test_search_equals_scoring_every_document(spark, k, most, postings):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(TEXTS)], "doc_id long, text string, item_id string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    got = sorted((r.item_id or 0, r["rank"], r.doc_id, r.score) for r in best_documents(docs, queries, k, most, postings).collect())
    wanted = sorted((i or 0, *row) for i, text in {q for q in QUERIES if q[1]} for row in expected(text, k))
    assert got == wanted


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert best_documents(docs.limit(0), queries).count() == best_documents(docs, queries.limit(0)).count() == 0
