"""Bulk NDJSON export lines to typed resources keyed by type and logical id.

Input is one row per line: (file_name, line_no, line), either read from a
table or from files with :func:`read_ndjson_files`.  A line is valid when it
is a JSON object with a string ``resourceType`` and a string ``id``; other
non-blank lines are rejected with a reason.  When the same (type, id) occurs
on several lines the greatest (file_name, line_no) wins, found with a
partial max aggregate so that a frequently repeated resource is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.hashing import stable_id64


def read_ndjson_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) of NDJSON files, line numbers from 1.

    Each file is read whole and split on newlines, which keeps exact line
    numbers; bulk exports split their output into files of bounded size.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    lines = raw.select("file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("_p", "line"))
    # A final newline leaves one empty trailing element, which is not a line;
    # split with a limit keeps positions, so drop only an empty last element.
    sizes = raw.select("file_name", F.size(F.split(F.col("value"), "\n")).alias("_n"))
    with_no = lines.select("file_name", (F.col("_p") + 1).cast("int").alias("line_no"), "line")
    return (with_no.join(sizes, "file_name")
            .filter(~((F.col("line") == "") & (F.col("line_no") == F.col("_n"))))
            .drop("_n"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with cleaned text, parsed body, type, id and reject reason (NULL if valid)."""
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\s+$", "")
    df = lines.select("file_name", "line_no", clean.alias("text"))
    df = df.filter(F.col("text").rlike(r"\S"))
    df = df.select("*", J.parsed_once(F.col("text")).alias("v"))
    rt_type = J.json_type(F.col("v"), "$.resourceType")
    id_type = J.json_type(F.col("v"), "$.id")
    reason = (F.when(F.col("v").isNull(), "not JSON")
              .when(~J.is_object_value(F.col("v")), "not an object")
              .when(~F.coalesce(J.is_string(rt_type) & J.is_string(id_type), F.lit(False)),
                    "no resourceType or id"))
    return (df.withColumn("reason", reason)
            .withColumn("res_type", J.get_str(F.col("v"), "$.resourceType"))
            .withColumn("logical_id", J.get_str(F.col("v"), "$.id")))


# Rows are selected below without a filter on ``reason``: such a filter is
# pushed under the projection and would parse every line once per use of
# the parsed value inside the predicate.

def ndjson_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with file_name, line_no and reason."""
    bad = F.when(F.col("reason").isNotNull(),
                 F.array(F.struct("reason", F.col("text").alias("line"))))
    return (classify_lines(lines).select("file_name", "line_no", F.explode(bad).alias("r"))
            .select("file_name", "line_no", "r.reason", "r.line"))


def ndjson_resources(lines: DataFrame) -> DataFrame:
    """One row per distinct (res_type, logical_id) among valid lines; latest line wins."""
    valid_line = F.when(F.col("reason").isNull(), F.struct("file_name", "line_no", "text"))
    winners = (classify_lines(lines).groupBy("res_type", "logical_id")
               .agg(F.max(valid_line).alias("w"))
               .filter(F.col("w").isNotNull()))
    return winners.select(
        "res_type", "logical_id",
        stable_id64(F.col("res_type"), F.col("logical_id")).alias("res_id"),
        F.col("w.file_name").alias("source_file"), F.col("w.line_no").alias("source_line"),
        F.col("w.text").alias("body"))


def resource_type_counts(resources: DataFrame) -> DataFrame:
    """Rows per resource type of an import."""
    return resources.groupBy("res_type").agg(F.count("*").alias("n"))
