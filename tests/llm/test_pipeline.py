"""The stages of the corpus pipeline on odd rows, alone and one after another."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = [f"w{i}x" for i in range(900)]
# Columns whose names the operators use themselves.
CLASHING = "score string, threshold string, toxic string, hit int, items string, scan string, n_words string, n_lines string, n_deleted int, kept string, row string, ids string"
COLUMNS = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ITEM = prose(1, 12)
PASSAGE = prose(2, 60)
# Made up for the test: "vile" and "rotten" mark toxic texts.
TEXTS = {
    0: None, 1: "", 2: " \n", 3: "word", 4: prose(3, 200), 5: f"{prose(4, 90)} {PASSAGE}", 6: f"{PASSAGE} {prose(5, 90)}", 7: PASSAGE,
    8: f"{prose(6, 50)} {ITEM} {prose(7, 50)}", 9: f"{prose(8, 40)} vile rotten vile {prose(9, 40)} rotten vile", 10: prose(10, 20_000),
}
TEXTS[11] = " ".join(w if i % 60 != 30 else f"new{i}" for i, w in enumerate(TEXTS[4].split()))  # a near copy
SHORTER = {6: TEXTS[6].replace(PASSAGE + " ", ""), 11: "new30 new90 new150"}
ORDER = [name for name, _ in pipeline.STAGES]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", -1, *"abc", 7, *"defg", 8, *"hij") for i, t in TEXTS.items()]
    rows += [rows[4], (None, "no id", None, None, None, *[None] * 12)]
    docs = spark.createDataFrame(rows, COLUMNS)
    examples = [(1000 + i, prose(1000 + i, 60) + " vile rotten" * 3 * (i % 2), "en", "web", 0, *[None] * 12) for i in range(240)]
    docs.unionByName(spark.createDataFrame(examples, COLUMNS)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + i, i % 2, i % 2) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


@pytest.mark.parametrize(
    "name, gone, changed",
    [("toxicity", [9], []), ("line dedup", [7], [6, 11]), ("near copies", [11], []), ("decontamination", [8], [])],
)
def test_a_stage_keeps_what_it_does_not_reject(spark, corpus, name, gone, changed):
    docs, folder = corpus
    stage = dict(pipeline.STAGES)[name]
    out = stage(spark, docs, folder)
    assert out.dtypes == docs.dtypes
    rows, given = out.collect(), docs.collect()
    assert sorted(r.doc_id or -1 for r in rows) == sorted(r.doc_id or -1 for r in given if r.doc_id not in gone)
    before = {r.doc_id: r for r in given}
    for r in rows:
        same = [c for c in docs.columns if c != "n_chars" and (c != "text" or r.doc_id not in changed)]
        assert [r[c] for c in same] == [before[r.doc_id][c] for c in same]
        assert r.doc_id not in changed or r.text.split() == SHORTER[r.doc_id].split()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_passages_are_deleted_once_for_text_and_counts(spark, corpus):
    docs, folder = corpus
    plan = pipeline.drop_repeated_lines(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("[delete(") == 1


def test_all_stages(spark, corpus):
    assert ORDER == ["toxicity", "line dedup", "near copies", "decontamination", "packing"]
    docs, folder = corpus
    pieces = pipeline.run(spark, folder)
    ids = {r.doc_id for r in pieces.where(F.col("doc_id") < 1000).select("doc_id").distinct().collect()}
    assert ids == set(TEXTS) - {7, 8, 9}
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"), F.count_if(F.col("start") == 0).alias("copies"))
    assert whole.where("doc_id is not null and n <> tokens * copies").count() == 0
    empty = pipeline.pack_sequences(spark, docs.limit(0), folder)
    assert empty.count() == 0
