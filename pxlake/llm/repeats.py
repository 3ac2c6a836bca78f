"""Removal of byte strings that occur earlier in the corpus, wherever they start.

A string of ``length`` bytes is a repeat if the same bytes start at an earlier place; every
byte that a repeat covers is removed.  Sorting all suffixes of a large corpus would move each
of them over the network, so the common strings are grown from anchors instead, in steps of
increasing length that drop whatever has no partner:

1. Each string is known by its anchor, the 32 bytes with the least hash in it.  Equal strings
   have equal anchors at equal distances, and about one byte in 35 starts an anchor.
2. Neighbouring strings with the same anchor form a run.  Runs meet by anchor: an anchor that
   occurs once is dropped, and a run whose whole text occurred before is a repeat throughout.
3. What is left are first runs whose anchor also occurs in other surroundings, that is, the edges of
   common passages.  Their strings are grown to the full length, and meet one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import scratch_path, written
from pxlake.operators.bundles import global_positions

LENGTH = 100
ANCHOR = 32
# Bytes of a text looked at together; longer texts are taken in overlapping parts.
PART_BYTES = 1 << 19
_PLACE_BITS = 20
# A place holds the start and the number of strings in a run (at most 127).
_RUN_BITS = 7


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = np.cumprod(np.full(PART_BYTES + 256, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(PART_BYTES + 256, pow(_BASE, -1, 1 << 64), np.uint64))


class Hashes:
    """64-bit hashes of any substrings of a part, from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _POWERS[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _INVERSES[start])


def _parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, bytes) of parts which together hold every string of ``length`` bytes once."""
    for at in range(0, max(len(data) - length + 1, 0), PART_BYTES):
        yield at, data[at:at + PART_BYTES + length - 1]


def runs(data: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor hash, hash of the run's text, start, number of strings) of each run of a text."""
    found = []
    for at, part in _parts(data, length):
        hashes, n = Hashes(part), len(part)
        anchors = hashes.of(slice(0, n - anchor + 1), slice(anchor, n + 1))
        places = np.uint64((1 << _PLACE_BITS) - 1)
        # The least hash of each string's anchors; among equal ones the first.
        least = (anchors & ~places) | np.arange(len(anchors), dtype=np.uint64)
        width, span = length - anchor + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & places).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        count = np.diff(np.append(start, len(place)))
        found.append((anchors[place[start]], hashes.of(start, start + count + length - 1), start + at, count))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _place(start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return (start.astype(np.int64) << _RUN_BITS) | count


def _start_and_count(places: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    p = np.array(places or [], np.int64)
    return p >> _RUN_BITS, p & ((1 << _RUN_BITS) - 1)


def _batch(schema: pa.Schema, *columns: list) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays], schema=schema)


def _find_runs(length: int):
    schema = pa.schema([(n, pa.int64()) for n in ("anchor", "run", "doc", "place")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                anchor, run, start, count = runs(np.frombuffer(text.as_buffer(), np.uint8), length)
                for column, values in zip(out, (anchor, run, np.full(len(start), doc.as_py()), _place(start, count)), strict=True):
                    column.append(values)
            yield _batch(schema, *out)

    return find


def _find_strings(length: int):
    schema = pa.schema([(n, pa.int64()) for n in ("string", "doc", "place")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [])
            for doc, text, edges in zip(*(batch[c] for c in ("doc", "text", "edges")), strict=True):
                start, count = _start_and_count(edges.as_py())
                wanted = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at, part in _parts(data, length):
                    own = wanted[(wanted >= at) & (wanted < at + PART_BYTES)]
                    if len(own):
                        out[0].append(Hashes(part).of(own - at, own - at + length))
                        out[1].append(np.full(len(own), doc.as_py()))
                        out[2].append(_place(own, 1))
            yield _batch(schema, *out)

    return find


def _remove(length: int):
    def remove(texts: pa.Array, repeats: pa.Array, strings: pa.Array) -> pa.Array:
        rows = []
        for text, *marked in zip(texts, repeats, strings, strict=True):
            data = text.as_buffer()
            start, count = map(np.concatenate, zip(*(_start_and_count(m.as_py()) for m in marked), strict=True))
            removed = spans = 0
            if len(start):
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + count + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~gone]
            rows.append((len(text.as_buffer()), removed, spans, hashlib.sha256(data).hexdigest(), bytes(data)))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove


def _in_order(docs: DataFrame, doc_id: Column) -> tuple[DataFrame, DataFrame | None]:
    """(doc, text), where ``doc`` is a number of its own for each document in order of the ids, and (doc, doc_id).

    Ids that are all there and unique serve as they are, without the second table.  Otherwise the ids are sorted,
    without the texts, and each document takes its position.
    """
    own = docs.select(doc_id.cast("long").alias("doc"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    if own.groupBy("doc").count().filter("doc is null or count > 1").isEmpty():
        # Never null, so that all joins on it can share one shuffle of the texts.
        return own.withColumn("doc", F.coalesce("doc", F.lit(0))), None
    stored = written(own.withColumnRenamed("doc", "doc_id").withColumn("row", F.monotonically_increasing_id()), "texts")
    order = [F.asc_nulls_first("doc_id"), F.asc("hash"), F.asc("row")]
    positions = global_positions(stored.select("row", "doc_id", F.xxhash64("text").alias("hash")), order, scratch_path(docs, "positions"), "doc")
    return written(stored.join(positions.select("row", "doc"), "row").select("doc", "text"), "ordered"), positions.select("doc", "doc_id")


def without_repeats(docs: DataFrame, length: int = LENGTH, doc_id: Column | str = "doc_id") -> DataFrame:
    """Per document doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (bytes).

    Earlier means a smaller doc_id, null being the smallest, or the same document and an earlier start.
    Documents with equal ids, or without one, are documents of their own, in an order that follows from a hash of
    their texts; of repeated rows all but one are repeats throughout.  Null texts are empty.  What is left of a
    text may end within a character, so it is binary.
    """
    own, ids = _in_order(docs, F.col(doc_id) if isinstance(doc_id, str) else doc_id)
    by_anchor = Window.partitionBy("anchor").orderBy("run", "doc", "place")
    whole = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = F.coalesce(F.lag("run").over(by_anchor) == F.col("run"), F.lit(False))
    met = (own.mapInArrow(_find_runs(length), "anchor long, run long, doc long, place long")
           .select("doc", "place", seen.alias("seen"),
                   (F.first("run").over(whole) != F.last("run").over(whole)).alias("edge"))
           .filter("seen or edge").select("doc", "place", "seen"))
    runs_of = written(met, "runs").groupBy("doc").agg(
        F.collect_list(F.when(F.col("seen"), F.col("place"))).alias("repeats"),
        F.collect_list(F.when(~F.col("seen"), F.col("place"))).alias("edges"))
    earlier = Window.partitionBy("string").orderBy("doc", "place")
    strings = (own.join(runs_of.filter(F.size("edges") > 0).select("doc", "edges"), "doc")
               .mapInArrow(_find_strings(length), "string long, doc long, place long")
               .withColumn("n", F.row_number().over(earlier)).filter("n > 1")
               .groupBy("doc").agg(F.collect_list("place").alias("strings")))
    kept = F.arrow_udf(_remove(length), "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    left = (own.join(runs_of.select("doc", "repeats"), "doc", "left").join(strings, "doc", "left")
            .select("doc", kept("text", "repeats", "strings").alias("kept")).select("doc", "kept.*"))
    if ids is None:
        return left.withColumnRenamed("doc", "doc_id")
    return left.join(ids, "doc").select("doc_id", *left.columns[1:])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return without_repeats(docs).drop("kept")
