"""Mixing sources to target weights: how often each document is taken, without drawing at random per row.

A source's target, divided by its size, is the number of copies each of its documents should
get on average.  The whole copies are given; what remains is a probability below one.  Pivotal
rounding pairs two such documents and moves probability from one to the other, in a random
direction that keeps both expectations, until one of them is decided.  The move is measured in
words, so a source's words never leave its target by more than one document.  Each task is left
with one undecided document per source; those of a source then meet in one task, which decides them all.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import totals_before, word_count, written

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17
# Documents rounded by one task.
TASK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared by weight, no target above ``max_copies`` times its source.

    Sources take the weights in turn, in code-point order with null last.  What a full source cannot take is
    shared among the others by weight until every target fits.
    """
    order = F.col("source").asc_nulls_last()
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).repartitionByRange(order)
                     .sortWithinPartitions(order).withColumn("part", F.spark_partition_id()), "sources")
    before = totals_before(totals.groupBy("part").agg(F.count("*").alias("n")), "part", "n")
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # One row per written partition.
    totals = totals.join(F.broadcast(before), "part").select("source", "source_size", weight.alias("weight"))
    most = F.col("source_size") * max_copies
    share, full = 0.0, -1
    while True:
        is_full = most <= F.col("weight") * share
        all_words, full_words, open_weight, now_full = totals.agg(
            F.sum("source_size"), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight"))),
            F.count_if(is_full)).first()
        if now_full == full or not open_weight:
            break
        share, full = ((all_words or 0) - (full_words or 0)) / open_weight, now_full
    return totals.select("source", "source_size", F.least(most, F.col("weight") * share).cast("double").alias("target"))


def _decide(rows: Iterator[dict], draw: random.Random, last: bool) -> Iterator[dict]:
    """Rows of one task in order of source; ``share`` becomes 0 or 1 for all but one row of each source."""
    held: dict | None = None
    for row in rows:
        if not 0 < row["share"] < 1:
            yield row
            continue
        if held is not None and held["source"] != row["source"]:
            yield _settled(held, draw, last)
            held = None
        if held is None:
            held = row
            continue
        a, b = held, row
        # Words that can move from b to a, and from a to b, until one of them is decided.
        to_a = min((1 - a["share"]) * a["size"], b["share"] * b["size"])
        to_b = min(a["share"] * a["size"], (1 - b["share"]) * b["size"])
        gains, loses, words = (a, b, to_a) if draw.random() * (to_a + to_b) < to_b else (b, a, to_b)
        gain_done = (1 - gains["share"]) * gains["size"] <= words
        loss_done = loses["share"] * loses["size"] <= words
        gains["share"] = 1.0 if gain_done else gains["share"] + words / gains["size"]
        loses["share"] = 0.0 if loss_done else loses["share"] - words / loses["size"]
        held = None
        for x in (a, b):
            if 0 < x["share"] < 1 and held is None:
                held = x
            else:
                yield x
    if held is not None:
        yield _settled(held, draw, last)


def _settled(row: dict, draw: random.Random, last: bool) -> dict:
    return row | {"share": float(draw.random() < row["share"])} if last else row


def _tasks(rows: DataFrame) -> int:
    return -(-rows.count() // TASK_ROWS) or 1


def _rounded(rows: DataFrame, tasks: int, by: str, last: bool, seed: int) -> DataFrame:
    """``rows`` dealt by a column and decided in each task; the last step leaves none undecided."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = random.Random(f"{seed}:{by}:{TaskContext.get().partitionId()}")
        schema, out = None, []
        def read() -> Iterator[dict]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield from batch.to_pylist()
        for row in _decide(read(), draw, last):
            out.append(row)
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    # The order within a task follows from the rows alone, so a task run again decides alike.
    order = ["source", "key", "doc_id", "size"]
    return rows.repartition(tasks, by).sortWithinPartitions(*order).mapInArrow(decide, rows.schema)


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
           seed: int = SEED, row: str | None = None) -> DataFrame:
    """Per document doc_id, key, size, source_size, target and copies, the times that the mix takes it.

    ``docs`` has doc_id, source and text; ``size`` is the number of words.  Null texts and texts without
    words have size 0 and no copies.  ``key`` is a hash of the row: equal rows have equal keys and may still
    get different copies.  The same rows give the same copies, however they are stored.  ``row`` names a column
    that tells rows apart and comes out as well.
    """
    sizes = written(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "source", "text").alias("key"),
                                *([F.col(row)] if row else [])),
                    "sizes")
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "of")
    exact = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(exact)).withColumn("share", exact - F.col("whole")))
    tasks = _tasks(sizes)
    out = written(_rounded(rows, tasks, "key", tasks == 1, seed), "rounded")
    if tasks > 1:
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        left = out.filter(is_open)
        out = out.filter(~is_open).unionByName(written(_rounded(left, _tasks(left), "source", True, seed), "settled"))
    return out.select("doc_id", "key", "size", "source_size", "target", *([row] if row else []),
                      (F.col("whole") + F.col("share")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", taken)
