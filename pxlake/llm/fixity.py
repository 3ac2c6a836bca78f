"""Fixity audit of web archives: which records differ between two replicas, and where.

Each replica gets a hash tree.  The leaves hash records; above them each node hashes, in order
of offset, the nodes of a range of the archive file, and ranges widen up to a single root per
archive.  Equal roots settle an archive.  Otherwise only the children of differing nodes are
compared, level by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.llm.scratch import written

# Bytes of an archive under one node above the records, and nodes under one node further up.
RANGE_BYTES = 1 << 18
FAN = 16


def hash_tree(records: DataFrame, name: str) -> DataFrame:
    """(level, archive, node, digest, length) of every node; level 0 holds the records by their offset.

    ``records`` has archive, start and record (binary).  A null record counts as empty; records listed
    twice at one offset are hashed together.
    """
    record = F.coalesce(F.col("record"), F.lit("").cast("binary"))
    leaves = (records.groupBy("archive", F.col("start").alias("node"))
              .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(F.sha2(record, 256))), "").cast("binary"), 256).alias("digest"),
                   F.sum(F.octet_length(record)).cast("long").alias("length")))
    leaves = written(leaves.select(F.lit(0).alias("level"), "archive", "node", "digest", "length"), f"{name}-records")
    tree, below, level = leaves, leaves, 0
    while level == 0 or not below.filter("node > 0").isEmpty():
        level += 1
        node = F.floor(F.col("node") / (RANGE_BYTES if level == 1 else FAN)).cast("long")
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        below = written(below.groupBy("archive", node.alias("above")).agg(
            F.sha2(F.to_json(children).cast("binary"), 256).alias("digest"), F.sum("length").alias("length"))
            .select(F.lit(level).alias("level"), "archive", F.col("above").alias("node"), "digest", "length"), f"{name}-ranges")
        tree = tree.unionByName(below)
    return tree


def damaged_records(replica: DataFrame, other: DataFrame) -> DataFrame:
    """(archive, start, length, other_length, state) of each record that differs: changed, missing or extra.

    ``missing`` and ``extra`` are seen from ``replica``: the other one lacks the record, or has it alone.  Two
    empty replicas are equal.
    """
    trees = [hash_tree(r, n) for r, n in ((replica, "replica"), (other, "other"))]
    top = [t.agg(F.max("level")).first()[0] or 0 for t in trees]
    # A lower tree has no nodes on the levels above its root, so the descent starts at the lower root's level.
    level = min(top)
    suspects = None
    while True:
        nodes = []
        for tree, digest, length in zip(trees, ("digest", "other_digest"), ("length", "other_length"), strict=True):
            here = tree.filter(F.col("level") == level)
            if suspects is not None:
                width = RANGE_BYTES if level == 0 else FAN
                here = here.withColumn("above", F.floor(F.col("node") / width).cast("long"))
                here = here.join(suspects, F.col("archive").eqNullSafe(F.col("_archive")) & F.col("above").eqNullSafe(F.col("_node")),
                                 "left_semi")
            nodes.append(here.select("archive", "node", F.col("digest").alias(digest), F.col("length").alias(length)))
        # Records may lack an archive, so keys are compared null-safely.
        right = nodes[1].withColumnsRenamed({"archive": "_archive", "node": "_node"})
        differ = (nodes[0].join(right, F.col("archive").eqNullSafe(F.col("_archive")) & F.col("node").eqNullSafe(F.col("_node")), "full")
                  .filter(~F.col("digest").eqNullSafe(F.col("other_digest")))
                  .withColumns({"archive": F.coalesce("archive", "_archive"), "node": F.coalesce("node", "_node")}))
        if level == 0:
            state = (F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed"))
            return differ.select("archive", F.col("node").alias("start"), "length", "other_length", state.alias("state"))
        suspects = written(differ.select(F.col("archive").alias("_archive"), F.col("node").alias("_node")), "suspects")
        level -= 1
