"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; every other document stays whole.  Shorter pieces
are dealt into partitions of bounded size, each packed by best-fit decreasing.  A lower bound
from dual feasible functions tells how many sequences a partition needs at least: where the
packing meets it, it is optimal and final; the other partitions pool the documents of their
sequences with room left, deal them anew and pack them again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.llm.pieces import encoder
from pxlake.llm.scratch import written

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces packed by one call; bounds its memory, and costs at most about one sequence in some thousands.
GROUP_PIECES = 50_000
EXCHANGES = 3
# Words remembered by a worker; fewer than usual, as packing often follows steps whose memory workers still hold.
MEMO_PARTS = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: all full but perhaps the first."""
    first = n % capacity
    return [first] * bool(first) + [capacity] * (n // capacity)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document's ids, which end with ``end_id``.

    Null and empty texts give one piece that holds the end id alone.  ids_crc32 is the checksum of
    the piece's ids as little-endian unsigned 32-bit integers.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(tokenizer_path, MEMO_PARTS)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = of.ids(text.as_py()) + end
                at = 0
                for k, n in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, at, n, zlib.crc32(ids[4 * at:4 * (at + n)])))
                    at += n
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length; ``lengths`` come in decreasing order.

    Each piece goes to the open sequence with the least room that still takes it.  Bit r of ``open_rooms``
    is set while a sequence with r free places exists, so the best fit is the lowest bit from the length on.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fits = open_rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            s = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, s = capacity, used
            used += 1
        sequence[i], offset[i] = s, capacity - room
        left = room - n
        if left:
            if not rooms[left]:
                open_rooms |= 1 << left
            rooms[left].append(s)
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of sequences that ``lengths`` need.

    For each cut-off e up to half the capacity, the function that raises lengths above capacity - e to the
    full capacity, drops those below e and keeps the rest is dual feasible: no sequence that holds its
    pieces can hold more than its capacity of the changed lengths.  The largest bound of them counts.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    e = np.arange(capacity // 2 + 1)
    high = number[-1] - number[capacity - e + 1]
    middle = tokens[capacity - e + 1] - tokens[e]
    return int((-(-(high * capacity + middle) // capacity)).max())


def _packed(pieces: DataFrame, groups: int, step: int, capacity: int) -> DataFrame:
    """Pieces with sequence_id, offset, room (places free in their sequence) and gap (of their partition)."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "uid"], ascending=[False, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        rows["sequence_id"] = (((step << 26) + key[0]) << 32) + sequence
        rows["offset"] = offset
        rows["room"] = capacity - filled[sequence]
        rows["gap"] = len(filled) - fewest_sequences(lengths, capacity)
        return rows.drop(columns="group")

    schema = PIECES + ", uid long, sequence_id long, offset long, room long, gap long"
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("uid", F.lit(step)), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
                exchanges: int = EXCHANGES) -> DataFrame:
    """Pieces with sequence_id and offset: each sequence is filled without gaps from offset 0.

    Every piece is placed once, repeated rows included.  An empty table gives an empty result.
    """
    # The written table fixes the row numbers, which name pieces even where all their columns are equal.
    pieces = written(pieces, "pieces").withColumn("uid", F.monotonically_increasing_id())
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = pieces.filter(F.col("length") == capacity).select(
        *result[:5], (-1 - F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.filter(F.col("length") < capacity)
    n = short.count()
    done = [full]
    best = written(_packed(short, -(-n // group_pieces) or 1, 0, capacity), "packed")
    for step in range(1, exchanges + 1):
        loose = (F.col("gap") > 0) & (F.col("room") > 0)
        n, before = best.filter(loose).agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not n:
            break
        pool = best.filter(loose).drop("sequence_id", "offset", "room", "gap")
        again = written(_packed(pool, -(-n // group_pieces), step, capacity), "packed")
        if again.filter("offset = 0").count() >= before:
            break
        done.append(best.filter(~loose).select(result))
        best = again
    out = best.select(result)
    for part in done:
        out = out.unionByName(part)
    return out


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 byte-level BPE tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(spark.read.parquet(f"{root}/documents.parquet"), path))
