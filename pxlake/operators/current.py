"""Current resources: the version each live registry row points at.

A registry row is live while ``res_deleted_at`` is NULL.  Its current body is
the version named by the registry's ``res_ver`` (not the highest stored),
with encoding ``JSON`` and a non-NULL body.  Filters on type and deletion are
applied to the registry before the join so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.operators.joins import MAX_BROADCAST_ROWS, is_broadcastable
from pxlake.sources.store import Store

CURRENT_COLUMNS = ["res_id", "res_type", "res_ver", "res_updated", "res_published",
                   "res_deleted_at", "logical_id", "res_encoding", "res_jsonb"]

DEFINITION_TYPES = ("Questionnaire", "CodeSystem", "ValueSet")

# Registry rows a ``few=True`` read may broadcast; more fall back to a shuffle join.
MAX_FEW_ROWS = MAX_BROADCAST_ROWS


def live_registry(store: Store, types: Iterable[str] | None = None) -> DataFrame:
    reg = store.resource.filter(F.col("res_deleted_at").isNull())
    if types is not None:
        reg = reg.filter(F.col("res_type").isin(list(types)))
    return reg


def current_resources(store: Store, types: Iterable[str] | None = None,
                      few: bool = False) -> DataFrame:
    """One row per live resource with the body its registry row points at.

    ``few=True`` says the selected registry rows are expected to be few (the
    survey definitions): after a size check they are broadcast, and their
    id range is pushed into the scan of the version table, so that large
    table is neither shuffled nor read in full to find their bodies.

    A store that keeps its current resources by type reads those of ``types`` and joins nothing.
    """
    if store.current is not None:
        own = store.current(None if types is None else list(types))
        if own is not None:
            return own.select(*CURRENT_COLUMNS)
    reg = live_registry(store, types)
    ver = (store.res_ver
           .filter((F.col("res_encoding") == "JSON") & F.col("res_text_vc").isNotNull())
           .select("res_id", "res_ver", "res_encoding", "res_text_vc"))
    if few:
        reg = reg.select("res_id", "res_type", "res_ver", "res_updated", "res_published",
                         "res_deleted_at", "fhir_id")
        # One small job proves the size bound and finds the id range.
        n, lo, hi = reg.agg(F.count("*"), F.min("res_id"), F.max("res_id")).first()
        if n <= MAX_FEW_ROWS:
            # The id range reaches the Parquet scan of the version table, whose
            # row-group statistics then skip the bodies of other resources.
            ver = ver.filter(F.col("res_id").between(lo, hi) if n else F.lit(False))
            reg = F.broadcast(reg)
    elif not is_broadcastable(reg):
        # Hash the narrow registry rows of each partition: a merge join would sort the bodies of all types,
        # which spills them to disk.
        reg = reg.hint("shuffle_hash")
    current = reg.join(ver, ["res_id", "res_ver"], "inner")
    if not few:
        # Spread the selected bodies for the CPU-heavy JSON work.  A shuffle
        # join already leaves them partitioned like this, and Spark then drops
        # the repartition; where the registry side is small enough to
        # broadcast, only the bodies of the wanted types are shuffled.
        current = current.repartition("res_id", "res_ver")
    return current.select("res_id", "res_type", "res_ver", "res_updated", "res_published", "res_deleted_at",
                          F.col("fhir_id").alias("logical_id"), "res_encoding",
                          F.col("res_text_vc").alias("res_jsonb"))


def current_parsed(store: Store, types: Iterable[str] | None = None,
                   few: bool = False, require_parseable: bool = True) -> DataFrame:
    """Current resources with the body as VARIANT ``v``.

    With ``require_parseable`` rows whose body is not valid JSON are dropped;
    otherwise they keep a NULL ``v``.  The parse is guarded by a registry
    column so that the optimizer cannot push it below the join, where it
    would parse the bodies of every resource type.

    ``v`` leaves through an explode (of a one-element array, or of nothing
    for a dropped row).  Predicates on ``v`` or on anything read from it,
    including filters the optimizer infers from later joins, then stay above
    the parse: pushed below it they would land in the join condition and
    parse each body once per predicate before the projection parses it
    again.
    """
    v = F.when(F.col("res_type").isNotNull(), J.parse(F.col("res_jsonb")))
    out = current_resources(store, types, few).withColumn("v", v)
    keep = [c for c in out.columns if c != "v"]
    wrapped = (F.when(F.col("v").isNotNull(), F.array("v")) if require_parseable
               else F.array("v"))
    return out.select(*keep, F.explode(wrapped).alias("v"))


def readable_resources(store: Store) -> DataFrame:
    """(res_id, res_type, logical_id) of the current resources whose body is JSON, without moving the bodies."""
    readable = (store.res_ver.filter((F.col("res_encoding") == "JSON") & J.parse(F.col("res_text_vc")).isNotNull())
                .select("res_id", "res_ver"))
    return (live_registry(store).join(readable, ["res_id", "res_ver"])
            .select("res_id", "res_type", F.col("fhir_id").alias("logical_id")))


def newest_per_url(defs: DataFrame) -> DataFrame:
    """Keep, per (res_type, url), the resource with the greatest (res_updated, res_id).

    ``defs`` needs res_type, url, res_updated and res_id.  The winner is found
    with a partial max aggregate, so a URL loaded many times is reduced on
    the map side before the shuffle.
    """
    winners = (defs.filter(F.col("url").isNotNull())
               .groupBy("res_type", "url")
               .agg(F.max(F.struct("res_updated", "res_id")).alias("_w"))
               .select(F.col("_w.res_id").alias("res_id")))
    return defs.join(winners, "res_id", "left_semi")


def current_definitions(store: Store, types: Iterable[str] = DEFINITION_TYPES,
                        newest_only: bool = True) -> DataFrame:
    """Parsed current definitions with their ``url``; newest per URL by default."""
    defs = (current_parsed(store, types, few=True)
            .withColumn("url", J.get_str(F.col("v"), "$.url")))
    return newest_per_url(defs) if newest_only else defs


def resource_counts(store: Store) -> DataFrame:
    """Registry rows per resource type, deleted rows included."""
    return store.resource.groupBy("res_type").agg(F.count("res_id").alias("n"))


def stale_version_audit(store: Store) -> DataFrame:
    """Live resources whose pointer is behind, missing or unreadable.

    problem is the first that applies of missing, encoding, null_body,
    unparseable, behind; max_ver is the highest stored version.
    """
    reg = live_registry(store).select("res_id", "res_type", "res_ver")
    ver = store.res_ver
    max_ver = ver.groupBy("res_id").agg(F.max("res_ver").alias("max_ver"))
    # Each body becomes what is asked of it before the join, which then moves no bodies.
    body = (F.when(F.col("res_encoding") != "JSON", "encoding").when(F.col("res_text_vc").isNull(), "null_body")
            .when(J.parse(F.col("res_text_vc")).isNull(), "unparseable").otherwise("readable"))
    pointed = ver.select("res_id", "res_ver", body.alias("_body"))
    joined = (reg.join(pointed, ["res_id", "res_ver"], "left")
              .join(max_ver, "res_id", "left"))
    problem = (F.when(F.col("_body").isNull(), "missing").when(F.col("_body") != "readable", F.col("_body"))
               .when(F.col("max_ver") > F.col("res_ver"), "behind"))
    return (joined.withColumn("problem", problem)
            .filter(F.col("problem").isNotNull())
            .select("res_id", "res_type", "res_ver", "max_ver", "problem"))


def canonical_lookup(store: Store, res_type: str, url: str) -> DataFrame:
    """At most one row: the newest current resource of a type with that URL."""
    defs = (current_parsed(store, [res_type], few=res_type in DEFINITION_TYPES)
            .withColumn("url", J.get_str(F.col("v"), "$.url"))
            .filter(F.col("url") == url))
    return (defs.orderBy(F.col("res_updated").desc(), F.col("res_id").desc())
            .limit(1)
            .select("res_id", "res_type", "url", "res_updated"))


def duplicate_definitions(store: Store) -> DataFrame:
    """Definitions loaded more than once under the same canonical URL."""
    defs = current_definitions(store, newest_only=False)
    return (defs.filter(F.col("url").isNotNull()).groupBy("res_type", "url")
            .agg(F.count("*").alias("copies"),
                 F.array_sort(F.collect_list("res_id")).alias("res_ids"),
                 F.max(F.struct("res_updated", "res_id")).alias("_w"))
            .filter(F.col("copies") > 1)
            .select("res_type", "url", "copies", "res_ids",
                    F.col("_w.res_id").alias("kept_res_id")))
