"""Token counts of documents under a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dossier.llm.encoding import encoder
from dossier.llm.tables import corpus_table, python_on_executors

TOKENIZER = "byte_bpe_50k.json"
CONTEXT = 1024


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file in ``folder`` (by default that named by TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def token_count(text: Column, spark: SparkSession, definition: str) -> Column:
    """The number of tokens of each whole text, without added special tokens.

    ``definition`` is the JSON text of a ``tokenizers`` file; it travels to the
    executors as a broadcast of a few megabytes. Only lengths come back.
    """
    shared = python_on_executors(spark).broadcast(definition)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(shared.value, "counts")
        for texts in batches:
            yield pa.array(known.counts(texts), pa.int64())

    return count(text)


def with_token_counts(
    docs: DataFrame, definition: str, text: str = "text", limit: int = CONTEXT
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row is kept, repeated ones too. NULL and empty texts have 0 of both
    and are not over the limit. Columns of ``docs`` with these names are
    replaced; all others stay as they are.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(content).cast("long"),
            "n_tokens": token_count(content, docs.sparkSession, definition),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to plan context lengths and training budgets."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_json(TOKENIZER)).drop("text")
