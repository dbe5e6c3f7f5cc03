"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the corpus tables. ``run`` writes every stage's
result to the cluster's shared folder and reads it again for the next one, so a
lost executor costs a part of one stage only.

All stages but the last keep the columns of their documents as they are,
whatever their names, except for ``text`` and ``n_chars`` where passages are
deleted. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.llm.decontamination import decontaminate
from dossier.llm.line_dedup import without_repeated_lines
from dossier.llm.near_copies import near_copies
from dossier.llm.packing import TOKENIZER, pack
from dossier.llm.tables import corpus_table, set_apart, stored
from dossier.llm.token_counts import tokenizer_json
from dossier.llm.toxicity import held_out, trained, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject.

    Texts without words are never rejected for what they don't say; repeated rows share one decision.
    """
    labels = corpus_table(spark, folder, "labels").where(~held_out())
    model = trained(corpus_table(spark, folder, "documents"), labels)
    return with_toxicity(set_apart(docs, "text", "lang"), model).where(~F.col("toxic")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of earlier ones; those that held nothing else go.

    Empty texts and rows without a ``doc_id`` stay as they are. Rows that repeat a ``doc_id`` are one document.
    """
    done = without_repeated_lines(set_apart(docs, "doc_id", "text"))
    kept = done.where((F.col("n_deleted") == 0) | (F.col("n_deleted") < F.col("n_lines")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Texts without words and rows without a ``doc_id`` are copies of nothing and stay; so do rows that repeat one that stays.
    """
    copies = near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item. Texts without words hold none."""
    return decontaminate(docs, corpus_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids.

    An empty text is a piece with its end token alone; repeated rows are packed as often as they occur.
    """
    return pack(docs, tokenizer_json(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the document table; the result is that of the last one."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
