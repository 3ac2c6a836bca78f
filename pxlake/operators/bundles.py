"""Ordered positions, fixed-size chunks and FHIR Bundles.

Global positions are computed without a single-partition window: the input
is range-sorted, each row takes its index inside its partition, and the
small table of per-partition counts gives each partition its offset.  The
sorted, indexed rows are written once so that later steps see stable
positions even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.hashing import uuid_from
from pxlake.sources.files import read_whole_files, write_named_files

DEPENDENCY_RANK = {"CodeSystem": 0, "ValueSet": 1, "Questionnaire": 2}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def global_positions(df: DataFrame, order: list[Column], work_path: str,
                     name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily)."""
    indexed = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    m = materialize(indexed, work_path)
    counts = m.groupBy("_pid").agg(F.count("*").alias("_c"), F.min("_mid").alias("_m0"))
    # One row per partition: the running sum over it is a small single-task window.
    w = Window.partitionBy(F.lit(1)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
    out = m.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_c", "_m0", "_off")


def chunk_assign(df: DataFrame, order: list[Column], size: int, work_path: str) -> DataFrame:
    """Add position, chunk (from 1) and entry_pos for consecutive chunks of ``size`` rows."""
    if not isinstance(size, int) or size < 1:
        raise ValueError(f"chunk size must be a positive integer, got {size!r}")
    p = global_positions(df, order, work_path)
    chunk = F.floor((F.col("position") - 1) / F.lit(size)).cast("long") + 1
    return (p.withColumn("chunk", chunk)
            .withColumn("entry_pos", (F.col("position") - (F.col("chunk") - 1) * size).cast("int")))


def bundle_name(prefix: str, chunk: Column) -> Column:
    """``{prefix}_batch_bundle_{chunk:03d}.json``; numbers past 999 keep all their digits."""
    return F.concat(F.lit(prefix + "_batch_bundle_"), F.format_string("%03d", chunk),
                    F.lit(".json"))


def entry_json(full_url: Column, resource_json: Column, method: Column, url: Column) -> Column:
    """JSON text of one Bundle entry; the resource JSON text is spliced in unchanged."""
    head = F.to_json(F.struct(full_url.alias("fullUrl")))
    request = F.to_json(F.struct(method.alias("method"), url.alias("url")))
    return F.concat(head.substr(F.lit(1), F.length(head) - 1),
                    F.lit(',"resource":'), resource_json, F.lit(',"request":'), request, F.lit("}"))


def batch_bundles(entries: DataFrame) -> DataFrame:
    """One row per chunk: (file_name, content) of a batch Bundle, entries in entry_pos order.

    ``entries`` has bundle_name, entry_pos and entry (JSON text); a chunk holds
    at most the chunk size, so each group is bounded.
    """
    grouped = entries.groupBy("bundle_name").agg(
        F.array_sort(F.collect_list(F.struct("entry_pos", "entry"))).alias("_e"))
    content = F.concat(F.lit('{"resourceType":"Bundle","type":"batch","entry":['),
                       F.array_join(F.transform(F.col("_e"), lambda x: x["entry"]), ","),
                       F.lit("]}"))
    return grouped.select(F.col("bundle_name").alias("file_name"), content.alias("content"))


def batch_bundle_sink(resources: DataFrame, prefix: str, size: int, work_path: str,
                      seed: int = 0) -> DataFrame:
    """Chunk current resources ordered by res_id into batch Bundles of ``size`` entries.

    ``resources`` has res_id, res_type and res_jsonb.  Returns one row per
    resource with its chunk, entry position, bundle name and request.
    """
    c = chunk_assign(resources, [F.col("res_id").asc()], size, work_path)
    return c.select(
        "res_id", "chunk", "entry_pos", bundle_name(prefix, F.col("chunk")).alias("bundle_name"),
        F.lit("POST").alias("method"), F.col("res_type").alias("request_url"),
        F.concat(F.lit("urn:uuid:"), uuid_from(seed, F.col("res_id").cast("string"), "entry"))
        .alias("full_url"), "res_jsonb")


def write_batch_bundles(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the bundles of :func:`batch_bundle_sink` rows (or any with the same columns).

    A body that is not JSON would spoil its whole bundle and is left out; see :func:`broken_bodies`.  Returns
    the files.
    """
    entries = rows.filter(J.parse(F.col("res_jsonb")).isNotNull()).select("bundle_name", "entry_pos", entry_json(
        F.col("full_url"), F.col("res_jsonb"), F.col("method"), F.col("request_url")).alias("entry"))
    return write_named_files(batch_bundles(entries), out_dir)


def broken_bodies(rows: DataFrame) -> DataFrame:
    """Rows whose body is not JSON, with the bundle that lacks them."""
    return (rows.filter(J.parse(F.col("res_jsonb")).isNull())
            .select("res_id", "bundle_name", F.lit("body is not parseable JSON").alias("reason"),
                    F.col("res_jsonb").alias("body")))


# ---------------------------------------------------------------- definitions


def resource_dir_scan(spark: SparkSession, paths: str | list[str],
                      keep_types: tuple[str, ...] = ("CodeSystem", "ValueSet", "Questionnaire")):
    """(resources, problems) of a folder with one JSON resource per file.

    Invalid JSON and JSON that is not a resource are reported; other
    resource types are dropped silently.
    """
    files = read_whole_files(spark, paths)
    files = files.select("*", J.parsed_once(F.col("text")).alias("v"))
    rt = J.get_str(F.col("v"), "$.resourceType")
    problem = (F.when(F.col("v").isNull(), "invalid JSON")
               .when(~F.coalesce(J.is_object_value(F.col("v")) & rt.isNotNull(), F.lit(False)),
                     "not a FHIR resource"))
    classified = files.withColumn("problem", problem).withColumn("res_type", rt)
    problems = classified.filter(F.col("problem").isNotNull()).select("file_name", "problem")
    resources = (classified.filter(F.col("problem").isNull() & F.col("res_type").isin(list(keep_types)))
                 .select("file_name", "res_type", J.get_str(F.col("v"), "$.id").alias("logical_id"),
                         J.get_str(F.col("v"), "$.url").alias("url"), "text"))
    return resources, problems


def request_method(mode: str, logical_id: Column) -> Column:
    if mode == "put":
        return F.lit("PUT")
    if mode == "post":
        return F.lit("POST")
    if mode == "auto":
        return F.when(logical_id.isNotNull(), "PUT").otherwise("POST")
    raise ValueError(f"mode must be put, post or auto, got {mode!r}")


def definition_entries(resources: DataFrame, mode: str, work_path: str,
                       seed: int = 0) -> DataFrame:
    """Dependency-ordered transaction entries: CodeSystems, ValueSets, Questionnaires."""
    if resources.limit(1).count() == 0:
        raise ValueError("no definitions to bundle")
    rank = F.coalesce(*[F.when(F.col("res_type") == t, F.lit(r)) for t, r in DEPENDENCY_RANK.items()],
                      F.lit(99))
    p = global_positions(resources.withColumn("_rank", rank),
                         [F.col("_rank"), F.coalesce(F.col("logical_id"), F.lit("")),
                          F.col("file_name")], work_path, name="entry_pos")
    req_url = F.when(F.col("logical_id").isNotNull(),
                     F.concat(F.col("res_type"), F.lit("/"), F.col("logical_id"))
                     ).otherwise(F.col("res_type"))
    return p.select("entry_pos", "res_type", "url", "logical_id",
                    request_method(mode, F.col("logical_id")).alias("method"),
                    req_url.alias("request_url"),
                    F.concat(F.lit("urn:uuid:"), uuid_from(seed, F.col("file_name"), "entry"))
                    .alias("full_url"), "text")


def write_transaction_bundles(entries: DataFrame, out_dir: str) -> DataFrame:
    """Write one transaction Bundle per ``file_name``, with its entries in entry_pos order from 1.

    ``entries`` has file_name, entry_pos, full_url, text, method and request_url.  A bundle's entries are
    written one after the other, so its size does not matter.
    """
    body = entry_json(F.col("full_url"), F.col("text"), F.col("method"), F.col("request_url"))
    line = F.concat(F.when(F.col("entry_pos") == 1, "").otherwise(","), body)
    ends = entries.groupBy("file_name").agg(F.max("entry_pos").alias("n"))
    frame = F.array(F.struct(F.lit(0).cast("long").alias("entry_pos"), F.lit('{"resourceType":"Bundle","type":"transaction","entry":[').alias("content")),
                    F.struct((F.col("n") + 1).cast("long").alias("entry_pos"), F.lit("]}").alias("content")))
    pieces = entries.select("file_name", F.col("entry_pos").cast("long").alias("entry_pos"), line.alias("content")).unionByName(
        ends.select("file_name", F.inline(frame)))
    return write_named_files(pieces, out_dir, "entry_pos")


# -------------------------------------------------------------------- ingest


def bundle_ingest(spark: SparkSession, paths: str | list[str]):
    """(entries, rejects) of every entry of every batch or transaction Bundle file."""
    files = read_whole_files(spark, paths)
    files = files.select("*", J.parsed_once(F.col("text")).alias("v"))
    v = F.col("v")
    ok = (J.is_object_value(v)
          & (J.get_str(v, "$.resourceType") == "Bundle")
          & J.get_str(v, "$.type").isin("batch", "transaction")
          & J.get_arr(v, "$.entry").isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    rejects = (files.filter(~ok)
               .select(F.col("file_name").alias("bundle_file"),
                       F.when(v.isNull(), "invalid JSON").otherwise("not a batch or transaction Bundle")
                       .alias("reason")))
    e = (files.filter(ok).select(F.col("file_name").alias("bundle_file"),
                                 F.posexplode(J.get_arr(v, "$.entry")).alias("_p", "e")))
    res = J.get_var(F.col("e"), "$.resource")
    entries = e.select(
        "bundle_file", (F.col("_p") + 1).cast("long").alias("entry_pos"),
        J.get_str(res, "$.resourceType").alias("res_type"),
        J.get_str(res, "$.id").alias("logical_id"),
        J.get_str(F.col("e"), "$.request.method").alias("method"),
        J.get_str(F.col("e"), "$.request.url").alias("request_url"),
        F.to_json(res).alias("body"))
    return entries, rejects
