"""Intermediate tables in the cluster's shared folder, and running totals over an order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pxlake.session import workspace


def scratch_path(df: DataFrame, name: str) -> str:
    """A new folder in the shared workspace."""
    return f"{workspace(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared table and read back.

    This cuts the lineage: later jobs, and tasks run again after an executor is lost, read
    the table and see the same rows in the same files.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it; case does not tell columns apart."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def totals_before(parts: DataFrame, order: str, value: str) -> DataFrame:
    """(order, before): the sum of ``value`` over all smaller ``order``.

    ``parts`` holds one row per partition of a table, so one task can sum them.
    """
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(order, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long").alias("before"))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
