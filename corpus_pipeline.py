"""From raw documents to packed training sequences.

``run(spark, root)`` reads ``documents`` under ``root`` and applies the stages in order.  Each stage
takes all that the one before it kept and is written to the shared workspace, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.llm import divergence, mixing, packing, secrets, similar
from pxlake.llm.scratch import free_name, written

# Near duplicates share 80 percent of their five-word shingles.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and the name of that column.

    Ids that are all there and unique serve as numbers; only where they are not, the rows are numbered in a table
    of their own.
    """
    row, doc_id = free_name(docs, "row"), F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().filter("id is null or count > 1").isEmpty():
        return docs.withColumn(row, doc_id), row
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts fail them; equal rows pass or fail alike."""
    verdict = free_name(docs, "quality")
    return divergence.quality(docs, name=verdict).filter(f"{verdict}.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, copies and repeated rows included.

    Texts without words, null included, resemble nothing and all stay.
    """
    rows, row = numbered(docs)
    groups = similar.similar_groups(rows, SHINGLE_WORDS, SIMILAR_PERCENT, row)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the values of credentials masked.  Null texts stay null."""
    return docs.withColumn("text", secrets.masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it; never one without words.  A null source is one of its own."""
    rows, row = numbered(docs)
    times = free_name(rows, "times")
    taken = mixing.copies(rows, row=row).filter("copies > 0").select(row, F.sequence(F.lit(1), F.col("copies").cast("int")).alias(times))
    return rows.join(taken, row).withColumn(times, F.explode(times)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 1024 tokens.  Null texts are empty."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(docs, path))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("secret masking", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
