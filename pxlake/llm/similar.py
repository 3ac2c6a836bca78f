"""Documents that share most of their word shingles, joined exactly and without comparing all pairs.

Two sets of which 85 percent are common share an element among the first 15 percent of either, in
any order that is the same for all.  Rare shingles come first in the order used here, so these
few elements lead only to true relatives.  Sets meet in tiles, one for each size band and such
element.  In a tile, bitmaps of the sets' parities bound the overlap of a pair from above, and
only pairs that may reach the threshold have their sorted arrays intersected.

A group of thousands of near copies needs few intersections: each set first meets its nearest
partner in another group only, and pairs that are already connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.components import components
from pxlake.llm.scratch import written

#: Words in a shingle, and percent of the union that two linked sets have in common at least.
SHINGLE = 4
PERCENT = 85
# Shingles are ranked by the count of their bucket among this many.
BUCKETS = 1 << 18
CHUNKS = 64
BITMAP_BITS = 1024
# Upper size of a band over its lower size.
BAND = 4.0
# Rounds in which each set of a tile meets its nearest partner, before all remaining pairs are looked at.
NEAREST_ROUNDS = 3
# Sets of one tile that are compared in one task; larger tiles are cut into pairs of such blocks.
TILE_SETS = 2048

_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of UTF-8 text, A-Z in lower case.

    A text with fewer words has one shingle of all of them; without words it has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - size + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD[k % 4] + h[k:k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD[3]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _set_id(hashes: np.ndarray) -> int:
    """Name of a set; equal sets have equal names."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def _bitmap(hashes: np.ndarray, bits: int = BITMAP_BITS) -> bytes:
    """Bits that tell whether an odd number of a set's elements fell on them."""
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (bytes(t.as_buffer()) if t.is_valid else b"" for t in batch["text"])


def _survey(size: int):
    """Rows of documents with their set and its size, and rows of shingle counts by bucket, one per chunk and task."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("set", pa.int64()), ("n", pa.int64()), ("bitmap", pa.binary()), ("chunk", pa.int32()), ("counts", pa.binary())])

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sets, sizes, bitmaps = [], [], []
            for text in _texts(batch):
                found = shingles(text, size)
                np.add.at(counts, (found % np.uint64(BUCKETS)).astype(np.int64), 1)
                sets.append(_set_id(found) if len(found) else None)
                sizes.append(len(found))
                bitmaps.append(_bitmap(found))
            none = [None] * len(sets)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_id"], *(pa.array(c, f.type) for c, f in zip((sets, sizes, bitmaps, none, none), list(schema)[2:], strict=True))], schema=schema)
        chunks = counts.reshape(CHUNKS, -1)
        yield pa.RecordBatch.from_pylist([{"chunk": k, "counts": c.tobytes()} for k, c in enumerate(chunks)], schema)

    return survey


def _added(counts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in counts["counts"])
    return pa.table({"chunk": counts["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _commonness(counts: DataFrame) -> np.ndarray:
    """0 to 15 for each bucket: the binary logarithm of its count over the mean.  Of fixed size, whatever the input."""
    some = counts.withColumn("some", F.monotonically_increasing_id() % 61)
    schema = "chunk int, counts binary"
    rows = some.groupBy("chunk", "some").applyInArrow(_added, schema).groupBy("chunk").applyInArrow(_added, schema).collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["chunk"])])
    return np.clip(np.log2(np.maximum(total, 1) / max(total.mean(), 1)), 0, 15).astype(np.uint64)


def _bands(n: int, percent: int) -> list[int]:
    """The set's own band, and the next if a set there may be linked with it."""
    own = int(np.log(n) / np.log(BAND))
    return list(range(own, int(np.log(n * 100 / percent + 1) / np.log(BAND)) + 1))


def _meet(size: int, percent: int, commonness: np.ndarray):
    """(tile, set, n) for each of a set's first elements; a task lists equal sets once."""
    schema = pa.schema([("tile", pa.int64()), ("set", pa.int64()), ("n", pa.int64())])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tiles, sets, sizes = [], [], []
            for text in _texts(batch):
                found = shingles(text, size)
                n = len(found)
                if not n or (own := _set_id(found)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(own)
                first = n - -(-percent * n // 100) + 1
                common = commonness[(found % np.uint64(BUCKETS)).astype(np.int64)]
                order = np.argsort((common << np.uint64(60)) | (found >> np.uint64(4)), kind="stable")[:first]
                for band in _bands(n, percent):
                    tiles.append(found[order] * _ODD[0] + np.uint64(band))
                    sets.append(np.full(first, own))
                    sizes.append(np.full(first, n))
            if tiles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (tiles, sets, sizes)], schema=schema)

    return meet


def _wide_bitmaps(size: int):
    """Bitmaps with at least as many bits as the set has elements."""
    def wide(texts: pa.Array) -> pa.Array:
        found = (shingles(bytes(t.as_buffer()), size) for t in texts)
        return pa.array((_bitmap(x, max(BITMAP_BITS, 1 << len(x).bit_length())) for x in found), pa.binary())

    return F.arrow_udf(wide, "binary")


def _differing(a: np.ndarray, b: np.ndarray) -> int:
    """Differing bits of two bitmaps; the halves of the wider one are laid over each other until both fit."""
    while len(a) > len(b):
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _near(percent: int):
    """Whether wide bitmaps allow the overlap that a link needs."""
    def near(bits_a: pa.Array, bits_b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        out = []
        for a, b, n, m in zip(bits_a, bits_b, n_a.to_pylist(), n_b.to_pylist(), strict=True):
            differ = _differing(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)))
            most = min(n, m, (n + m - differ) // 2)
            out.append(100 * most >= percent * (n + m - most))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(near, "boolean")


def _linked(size: int, percent: int):
    """Whether the sorted shingle arrays of two texts have enough in common."""
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        array = lru_cache(maxsize=8)(lambda text: shingles(text, size))  # a text with many partners comes many times in a row
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = (array(bytes(x.as_buffer())) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(linked, "boolean")


def _may_link(percent: int, want: str):
    """Pairs of one tile that lie in different groups and whose bitmaps allow the overlap that a link needs.

    Rows come tile by tile.  ``want`` is ``sets`` for the sets that have such a partner, each paired with itself;
    ``nearest`` for one pair of each set, with the partner whose bitmap differs least; or ``all``.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def pairs(rows: pa.Table, tile: np.ndarray) -> pa.RecordBatch:
        sets, n, group = (rows[c].to_numpy() for c in ("set", "n", "group"))
        bits = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(len(rows), -1)
        left, found, partner, step = np.arange(len(rows)), [np.zeros((2, 0), np.int64)], np.zeros(len(rows), bool), 1
        nearest, least = np.arange(len(rows)), np.full(len(rows), BITMAP_BITS + 1)
        while True:
            left = left[:np.searchsorted(left, len(rows) - step)]
            left = left[tile[left] == tile[left + step]]
            if not len(left):
                break
            i = left[~(partner[left] & partner[left + step])]
            i = i[group[i] != group[i + step]]
            j = i + step
            # Elements on one side alone are at least as many as the differing bits.
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
            most = np.minimum((n[i] + n[j] - differ) // 2, np.minimum(n[i], n[j]))
            may = 100 * most >= percent * (n[i] + n[j] - most)
            if want == "sets":
                partner[i[may]] = partner[j[may]] = True
            elif want == "nearest":
                for x, y in ((i[may], j[may]), (j[may], i[may])):
                    nearer = differ[may] < least[x]
                    nearest[x[nearer]], least[x[nearer]] = y[nearer], differ[may][nearer]
            else:
                found.append(np.sort([sets[i[may]], sets[j[may]]], axis=0))
            step += 1
        if want == "nearest":
            x = np.flatnonzero(least <= BITMAP_BITS)
            found.append(np.sort([sets[x], sets[nearest[x]]], axis=0))
        a, b = [np.unique(sets[partner])] * 2 if want == "sets" else np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            key = np.stack([rows[c].to_numpy() for c in ("tile", "low", "high")])
            starts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            # The last tile may go on in the next batch.
            end = int(starts[-1]) if len(starts) else 0
            if end:
                yield pairs(rows.slice(0, end), np.searchsorted(starts, np.arange(end), side="right"))
            held = rows.slice(end)
        if held is not None:
            yield pairs(held, np.zeros(len(held), np.int64))

    return compare


def _compared(rows: DataFrame, percent: int, want: str) -> DataFrame:
    """Pairs that may link, from rows (tile, set, n, group, bitmap, sets); tiles of many sets go to several tasks."""
    blocks = F.ceil(F.col("sets") / TILE_SETS).cast("int")
    key = ["tile", "low", "high"]
    return (rows.withColumn("block", F.pmod(F.xxhash64("set"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set", "n", "group", "bitmap")
            .repartition(*key).sortWithinPartitions(*key).mapInArrow(_may_link(percent, want), "a long, b long").distinct())


def _links(pairs: DataFrame, texts: DataFrame, bits: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that are linked.  Only pairs that pass the wide bitmaps have their texts brought together."""
    def with_both(rows: DataFrame, of: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(of.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return rows

    near = with_both(pairs, bits, "bits", "n").withColumn("near", _near(percent)("bits_a", "bits_b", "n_a", "n_b")).filter("near")
    near = written(near.select("a", "b"), "near")
    return with_both(near, texts, "text").withColumn("linked", _linked(size, percent)("text_a", "text_b")).filter("linked").select("a", "b")


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, doc_id: Column | str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when 100 times their common shingles reach ``percent`` times their union.  The
    component is the smallest doc_id that links lead to.  A document without words is linked with nothing; a
    null id is kept and counts as larger than any other, so a component of null ids alone has a null component.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    own = docs.select(column.cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = written(own.withColumn("text_id", F.xxhash64("text")).mapInArrow(_survey(size), "doc_id long, text_id long, set long, n long, bitmap binary, chunk int, counts binary"), "sets")
    sets = found.filter("chunk is null").select("doc_id", "text_id", "set", "n", "bitmap")
    commonness = _commonness(found.filter("chunk is not null").select("chunk", "counts"))

    tile = Window.partitionBy("tile")
    code = F.xxhash64("set")
    # Tiles with the same sets are one tile, named for its sets: relatives share many elements.
    name = F.xxhash64(F.min("set").over(tile), F.max("set").over(tile), F.sum(code.bitwiseAND(0xFFFFFFFF)).over(tile),
                      F.sum(F.shiftrightunsigned(code, 32)).over(tile))
    tiles = (own.select("text").mapInArrow(_meet(size, percent, commonness), "tile long, set long, n long")
             .select(name.alias("name"), "set", "n", (F.min("set").over(tile) != F.max("set").over(tile)).alias("meet"))
             .filter("meet").select(F.col("name").alias("tile"), "set", "n").distinct())
    tiles = written(tiles, "tiles")
    # Most tiles hold texts that share a passage and no more; their bitmaps tell.
    bitmaps = sets.filter("set is not null").groupBy("set").agg(F.min("bitmap").alias("bitmap"))
    members = tiles.groupBy("tile").agg(F.count("*").alias("sets"))
    hopeful = written(_compared(tiles.withColumn("group", F.col("set")).join(members, "tile").join(bitmaps, "set"), percent, "sets")
                      .select(F.col("a").alias("set")), "hopeful")
    tiles = written(tiles.join(hopeful, "set", "left_semi"), "tiles")

    # One text of each set that may have a partner.
    first = own.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    of_set = (sets.join(hopeful, "set", "left_semi").groupBy("set")
              .agg(F.min("n").alias("n"), F.min(F.struct("doc_id", "text_id")).alias("of")).select("set", "n", F.col("of.doc_id").alias("id"), F.col("of.text_id").alias("of_text")))
    texts = first.join(of_set, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("of_text")))
    texts = written(texts.dropDuplicates(["set"]).select("set", "n", "text"), "texts")
    bits = written(texts.select("set", "n", _wide_bitmaps(size)("text").alias("bits")), "bits")

    links = sets.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)
    groups = tiles.select("set", F.col("set").alias("group")).distinct()
    for step in range(NEAREST_ROUNDS + 1):
        grouped = tiles.join(groups, "set")
        tiles_apart = (grouped.groupBy("tile").agg(F.count("*").alias("sets"), (F.min("group") != F.max("group")).alias("apart"))
                       .filter("apart"))
        rows = grouped.join(tiles_apart, "tile").join(bitmaps, "set")
        pairs = _compared(rows, percent, "nearest" if step < NEAREST_ROUNDS else "all")
        new = written(_links(pairs, texts, bits, size, percent), "links")
        if new.isEmpty():
            continue
        links = links.unionByName(new)
        roots = components(links)
        groups = written(groups.select("set").join(roots, F.col("set") == F.col("node"), "left")
                         .select("set", F.coalesce("root", "set").alias("group")), "groups")

    # The smallest id of each set, then of each group of sets.
    smallest = sets.filter("set is not null").groupBy("set").agg(F.min("doc_id").alias("least")).join(groups, "set", "left")
    smallest = smallest.withColumn("group", F.coalesce("group", "set"))
    of_group = smallest.groupBy("group").agg(F.min("least").alias("component_id"))
    named = smallest.join(of_group, "group").select("set", "component_id")
    linked = sets.filter("set is not null").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = sets.filter("set is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 percent in common."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
