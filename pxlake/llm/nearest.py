"""Exact search for the k best inner products of every query, by global score histograms.

Queries and vectors are packed into blocks, and each tile of query blocks and vector blocks is
scored as one matrix product.  No scores are stored.  A first round counts each query's scores
in wide bins over all tiles, which shows the bin that holds its k-th best; further rounds
divide that bin until it is a single value.  A last round keeps what reaches the value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import written

BEST = 20
SCALE = 64
BINS = 256
# Vectors in one block, and about how many vectors and queries meet in one tile.
BLOCK = 1024
TILE_VECTORS = 8192
TILE_QUERIES = 1024

_BLOCKS = "width int, n int, ids binary, vectors binary, longest double"
_NONE = -2.0**62


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(usable).select(F.col("vec_id").cast("long"),
                                         F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def _packed(vectors: DataFrame, name: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, rows = held.pop(width)
            data = np.array(rows, "<f8").reshape(len(ids), width)
            longest = float(np.sqrt((data**2).sum(axis=1)).max())
            return pa.RecordBatch.from_pylist(
                [{"width": width, "n": len(ids), "ids": np.array(ids, "<i8").tobytes(), "vectors": data.tobytes(), "longest": longest}],
                pa.schema([("width", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("longest", pa.float64())]))

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"], strict=True):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                rows.append(vector.values.to_numpy())
                if len(ids) == BLOCK:
                    yield block(len(vector))
        for width in list(held):
            yield block(width)

    return written(vectors.mapInArrow(pack, _BLOCKS), name).withColumn("block", F.monotonically_increasing_id())


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores, query ids, vector ids) of a pair of blocks; a query's score with its own id is out of reach."""
    of = [np.frombuffer(row[c], "<i8") for c in ("query_ids", "ids")]
    q, v = (np.frombuffer(row[c], "<f8").reshape(len(i), row["width"]) for c, i in zip(("queries", "vectors"), of, strict=True))
    scores = q @ v.T
    scores[of[0][:, None] == of[1][None, :]] = _NONE
    return scores, *of


def _count(step: float, best: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def counts() -> pa.RecordBatch:
            columns: list[list] = [[], [], [], []]
            for block, n in held.items():
                above = np.cumsum(n[:, ::-1], axis=1)[:, ::-1] - n
                # A bin with ``best`` scores above it in these tiles cannot hold the k-th best of all.
                query, place = np.nonzero((n > 0) & (above < best))
                for column, values in zip(columns, (np.full(len(query), block), query, place, n[query, place]), strict=True):
                    column.append(values)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns],
                                              names=["query_block", "query", "bin", "n"])

        for batch in batches:
            for row in batch.to_pylist():
                scores, queries, _ = _scores(row)
                low = np.frombuffer(row["low"], "<f8")
                place = np.clip(np.floor((scores - low[:, None]) / step), -1, BINS).astype(np.int64)
                at = (place + 1 + np.arange(len(queries))[:, None] * (BINS + 2)).ravel()
                n = np.bincount(at, minlength=len(queries) * (BINS + 2)).reshape(len(queries), -1)[:, 1:]
                held[row["query_block"]] = held.get(row["query_block"], 0) + n
                if len(held) == 16:
                    yield counts()
        if held:
            yield counts()

    return count


def _reached(best: int):
    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                scores, queries, ids = _scores(row)
                query, vector = np.nonzero((scores >= np.frombuffer(row["low"], "<f8")[:, None]) & (scores > _NONE))
                value = scores[query, vector]
                order = np.lexsort((ids[vector], -value, query))
                query, vector, value = query[order], vector[order], value[order]
                # Of a query's pairs in this tile only the first ``best`` can count, however many tie.
                first = np.searchsorted(query, query)
                own = np.arange(len(query)) - first < best
                columns = (np.full(own.sum(), row["query_block"]), query[own], queries[query[own]], ids[vector[own]], value[own].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["query_block", "query", "query_id", "vec_id", "score"])

    return reached


def best_matches(vectors: DataFrame, queries: Column, best: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``best`` highest inner products; ties go to the smaller vec_id.

    ``vectors`` comes from :func:`whole_components`; ``queries`` selects the query rows.  Only vectors of
    equal width meet, and never those of the query's own id.  A query with fewer partners gets them all.
    Scores are exact below 2**53.
    """
    asked = _packed(vectors.filter(queries), "queries")
    stored = _packed(vectors, "vectors")
    n_queries = asked.agg(F.sum("n")).first()[0]
    n_vectors, longest = stored.agg(F.sum("n"), F.max("longest")).first()
    across, down = -(-(n_vectors or 1) // TILE_VECTORS), -(-(n_queries or 1) // TILE_QUERIES)

    def share(n: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(n))

    tiles = (stored.withColumn("x", share(across)).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
             .select("width", "x", "y", "ids", "vectors"))
    asked = (asked.withColumn("y", share(down)).select(
        "width", "y", F.col("n").alias("size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("block").alias("query_block")))

    def paired(low: DataFrame) -> DataFrame:
        """Pairs of blocks, tile by tile, with the lower edges of the queries' current bins."""
        across_tiles = asked.join(low, "query_block").withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        return tiles.join(across_tiles, ["width", "x", "y"])

    # No inner product exceeds the product of the two lengths.
    bottom = -float(np.ceil((longest or 0.0) ** 2)) - 1
    step = max(1.0, float(np.ceil(-2 * bottom / BINS)))
    start = F.arrow_udf(lambda n: pa.array((np.full(x, bottom, "<f8").tobytes() for x in n.to_pylist()), pa.binary()), "binary")
    low = asked.select("query_block", start("size").alias("low"))
    while True:
        counts = (paired(low).mapInArrow(_count(step, best), "query_block long, query long, bin long, n long")
                  .groupBy("query_block", "query", "bin").agg(F.sum("n").alias("n")))
        down_to = Window.partitionBy("query_block", "query").orderBy(F.desc("bin"))
        found = (counts.withColumn("above", F.sum("n").over(down_to)).groupBy("query_block", "query")
                 .agg(F.coalesce(F.max(F.when(F.col("above") >= best, F.col("bin"))), F.lit(0)).alias("bin"))
                 .groupBy("query_block").agg(F.collect_list(F.struct("query", "bin")).alias("found")))
        low = written(low.join(found, "query_block", "left").select("query_block", _raised(step)("low", "found").alias("low")), "bins")
        if step == 1:
            break
        step = float(np.ceil(step / BINS))
    pairs = paired(low).mapInArrow(_reached(best), "query_block long, query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_block", "query").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def _raised(step: float):
    """Lower edges moved to the bins that were found, one list of at most ``BLOCK`` queries a row."""
    def raise_(low: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for edges, bins in zip(low, found.to_pylist(), strict=True):
            edges = np.frombuffer(edges.as_buffer(), "<f8").copy()
            for b in bins or []:
                edges[b["query"]] += b["bin"] * step
            out.append(edges.tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(raise_, "binary")


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = whole_components(spark.read.parquet(f"{root}/embeddings.parquet"))
    return best_matches(vectors, F.col("vec_id") % 20 == 0)
