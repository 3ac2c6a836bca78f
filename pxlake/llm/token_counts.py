"""Token counts of whole texts, for budgets, length limits and mixing weights."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.llm.pieces import encoder

CONTEXT_TOKENS = 1024


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without begin, end or padding tokens; 0 for null or empty.

    Only lengths leave the Python worker.  Texts of any length are counted whole: they are cut where
    the tokenizer itself always starts a new word, and new parts are encoded in batches of a bounded
    number of bytes (see ``pieces``).
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        of = encoder(tokenizer_path)
        return pa.array((of.count(t.as_py()) for t in texts), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS,
                 text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit; columns of these names are replaced.

    Null counts as the empty text.  Rows are handled one by one, so repeated rows and ids stay.
    """
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text), tokenizer_path))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds one context."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
