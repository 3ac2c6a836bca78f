"""Token ids of a corpus in files that give any token without decoding its neighbours.

An id is split into chunks of 8 bits, lowest first.  Level k of a file holds chunk k of the
ids that have one; a bitmap tells for each entry whether the id goes on in the next level,
and a rank directory counts the marks before each block of 512, so an id's place in the next
level is one lookup and one count of bits within a block.

The files are Parquet tables of such code blocks with their documents' ids and lengths, in
ascending order of document.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.llm.pieces import encoder
from pxlake.llm.scratch import scratch_path, totals_before

END_ID = 2
# Tokens after which a block of codes ends; the document that reaches it is still written whole.
BLOCK_TOKENS = 1 << 20
RANK_BITS = 512

FILE_SCHEMA = "part int, first_token long, doc_ids array<long>, doc_tokens array<long>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """A block: number of levels, then per level its entries, chunks, continuation bitmap and rank directory.

    The last level has no bitmap and no directory.  No ids give a block without levels.
    """
    levels, rest = [], ids.astype("<u4", copy=False)
    while len(rest):
        chunks, higher = rest.astype(np.uint8), rest >> 8
        more = higher > 0
        rest = higher[more]
        parts = [struct.pack("<I", len(chunks)), chunks.tobytes()]
        if len(rest):
            bits = np.packbits(more, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
            marks = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint32)
            parts += [bits.tobytes(), (np.cumsum(marks, dtype="<u4") - marks).astype("<u4").tobytes()]
        levels.append(b"".join(parts))
    return struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Reads a block made by :func:`encode_codes`."""

    def __init__(self, data: bytes):
        count, at = struct.unpack_from("<I", data)[0], 4
        #: (chunks, bitmap, ranks) of each level.
        self.levels = []
        for level in range(count):
            n = struct.unpack_from("<I", data, at)[0]
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            at += 4 + n
            if level + 1 == count:
                self.levels.append((chunks, None, None))
                break
            blocks = -(-n // RANK_BITS)
            bits = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at)
            ranks = np.frombuffer(data, "<u4", blocks, at + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        """Token i."""
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * k)
            if bits is None or not bits[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(bits, ranks, i)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Marks before entry i."""
        block = i // RANK_BITS
        whole = int(np.bitwise_count(bits[block * RANK_BITS // 8:i >> 3]).sum())
        last = int(bits[i >> 3]) & ((1 << (i & 7)) - 1) if i & 7 else 0
        return int(ranks[block]) + whole + last.bit_count()

    def slice(self, start: int, end: int) -> np.ndarray:
        """Tokens from ``start`` up to ``end``; only their own chunks are read."""
        spans = []
        for chunks, bits, ranks in self.levels:
            if start >= end:
                break
            if bits is None:
                spans.append((chunks[start:end], None))
                break
            first = start >> 3
            more = np.unpackbits(bits[first:(end + 7) >> 3], bitorder="little")[start & 7:(start & 7) + end - start]
            spans.append((chunks[start:end], more.astype(bool)))
            start = self._rank(bits, ranks, start)
            end = start + int(more.sum())
        value = np.empty(0, "<u4")
        for chunks, more in reversed(spans):
            wider = chunks.astype("<u4")
            if more is not None and len(value):
                wider[more] |= value << 8
            value = wider
        return value


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every document, append ``end_id`` to each, and write the ids in ascending doc_id order.

    Null texts count as empty.  Null ids come first; rows with equal ids are ordered by their text, so
    an id with very many rows spreads over several files.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        names, lengths, parts, first, held = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            codes = encode_codes(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([names], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                names=["part", "first_token", "doc_ids", "doc_tokens", "codes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = of.ids(text.as_py()) + end
                names.append(doc_id)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                held += len(ids) // 4
                if held >= block_tokens:
                    yield block()
                    names, lengths, parts, first, held = [], [], [], first + held, 0
        if names:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document its doc_id, start (tokens of all documents before it), n_tokens and ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, lengths = Codes(row["codes"]), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                ids = codes.slice(0, len(codes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths, pa.int64()),
                     pa.array(lengths), pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths, strict=True)],
                                                 pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per written partition, so its size is bounded by the number of files.
    before = F.broadcast(totals_before(parts, "part", "n"))
    return (blocks.join(before, "part").withColumn("start", F.col("before") + F.col("first_token"))
            .select("start", "doc_ids", "doc_tokens", "codes")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """The documents' ids written as token files of the 49k-word vocabulary, and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = scratch_path(docs, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
