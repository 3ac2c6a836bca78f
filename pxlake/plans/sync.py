"""Incremental extraction of changed resources and publication into zones."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.operators.current import CURRENT_COLUMNS
from pxlake.operators.joins import restrict_to_keys
from pxlake.sources.buckets import BucketTable
from pxlake.sources.store import Store

SYNCED_COLUMNS = ["res_id", "res_type", "res_ver", "res_updated", "fhir_id", "res_text_vc"]


def incremental_extract(store: Store, cursor: dt.datetime | None = None) -> DataFrame:
    """Registry rows changed at or after ``cursor`` with their highest stored version.

    Deleted resources are included (``deleted`` true).  The highest version
    is found with a partial max aggregate per resource, over the versions of
    the changed resources only, so a run reads and shuffles bodies in
    proportion to the change, not to the store.
    """
    reg = store.resource
    versions = store.res_ver
    if cursor is not None:
        reg = reg.filter(F.col("res_updated") >= F.lit(cursor))
        versions = restrict_to_keys(versions, reg.select("res_id").distinct(), "res_id")
    top = (versions.groupBy("res_id")
           .agg(F.max(F.struct("res_ver", "res_text_vc")).alias("_top")))
    return (reg.join(top, "res_id", "left")
            .select("res_id", "res_type", F.col("_top.res_ver").alias("res_ver"), "res_updated",
                    F.col("res_deleted_at").isNotNull().alias("deleted"), "fhir_id",
                    F.col("_top.res_text_vc").alias("res_text_vc")))


def incremental_sync(store: Store, state_dir: str) -> DataFrame:
    """One sync run: extract since the committed cursor and merge it into the current table.

    The table (:func:`synced_table`) is kept in buckets, of which a run rewrites those with changed resources.
    The cursor is committed together with the merge, so a run cut off before is redone from the old cursor and
    the old table.  Returns the extract of this run.
    """
    table = BucketTable(store.spark, f"{state_dir}/current")
    number, note = table.last_update()
    cursor = dt.datetime.fromisoformat(note) if note else None
    path = f"{state_dir}/extract_{number + 1}"
    incremental_extract(store, cursor).write.mode("overwrite").parquet(path)
    extract = store.spark.read.parquet(path)
    latest = extract.agg(F.max("res_updated")).first()[0] or cursor
    table.update(extract, SYNCED_COLUMNS, latest.isoformat() if latest else None)
    return extract


def synced_table(spark: SparkSession, state_dir: str, types: list[str] | None = None) -> DataFrame | None:
    """Live resources as of the last sync, at their highest stored version; None when there are none."""
    return BucketTable(spark, f"{state_dir}/current").read(types)


def refresh_current(store: Store, path: str) -> Store:
    """``store`` with its current bodies in a table split by type under ``path``, brought up to date.

    Reading the resources of one type then opens the bodies of that type alone, where the version table has no
    type and would be shuffled whole.  The first run writes all current bodies; later ones take the registry rows
    updated since, and the buckets these fall into.
    """
    table = BucketTable(store.spark, path)
    number, note = table.last_update()
    registry = store.resource
    versions = store.res_ver.filter((F.col("res_encoding") == "JSON") & F.col("res_text_vc").isNotNull())
    if note:
        registry = registry.filter(F.col("res_updated") >= F.lit(dt.datetime.fromisoformat(note)))
        versions = restrict_to_keys(versions, registry.select("res_id").distinct(), "res_id")
    bodies = versions.select("res_id", "res_ver", "res_encoding", F.col("res_text_vc").alias("res_jsonb"))
    # A resource that was deleted, or whose pointer has no usable body, is no longer current.
    gone = F.col("res_deleted_at").isNotNull() | F.col("res_jsonb").isNull()
    changed = (registry.join(bodies, ["res_id", "res_ver"], "left").withColumnRenamed("fhir_id", "logical_id")
               .withColumn("deleted", gone).select(*CURRENT_COLUMNS, "deleted"))
    changes = f"{path}/changes_{number + 1}"
    changed.write.mode("overwrite").parquet(changes)
    changed = store.spark.read.parquet(changes)
    latest = changed.agg(F.max("res_updated")).first()[0]
    if latest is not None:
        table.update(changed, CURRENT_COLUMNS, latest.isoformat())
    return replace(store, current=table.read)


def with_current(store: Store, current: DataFrame) -> Store:
    """``store`` reading its current resources, of all types or some, from the table ``current``."""
    def read(types: list[str] | None) -> DataFrame:
        return current if types is None else current.filter(F.col("res_type").isin(types))

    return replace(store, current=read)


def zone_publish(tables: dict[str, dict[str, DataFrame]], root: str,
                 partitions: dict[str, str] | None = None) -> DataFrame:
    """Write tables into zone folders and report their row counts.

    ``tables`` maps zone -> table name -> DataFrame.  Tables listed in
    ``partitions`` are written partitioned by that column with dynamic
    partition overwrite, so a rerun replaces only partitions that receive
    rows; other tables are replaced whole.  Counts are read back from the
    written tables.
    """
    spark = next(iter(next(iter(tables.values())).values())).sparkSession
    partitions = partitions or {}
    rows = []
    for zone, named in tables.items():
        for name, df in named.items():
            path = f"{root}/{zone}/{name}"
            writer = df.write.mode("overwrite")
            part = partitions.get(name)
            if part:
                writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(part)
            writer.parquet(path)
            rows.append((zone, name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "zone string, table_name string, row_count bigint")
