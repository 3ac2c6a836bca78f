"""Scores at every level of a location hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.operators.bundles import materialize
from pxlake.operators.joins import broadcast_if_small


def ancestors(parents: DataFrame, node: str, parent: str, work_path: str) -> DataFrame:
    """(node, above): every node that can be reached upward from each node, itself excluded.

    Each round doubles the distance that is covered: what lies above the node 2**k steps up lies above the
    node as well.  A hierarchy of depth d takes about log2(d) rounds.  On a cycle no round brings anything new
    once it has gone full circle, so the rounds end there too.  Nodes may be missing from the table, and may
    have several parents.
    """
    edges = parents.select(F.col(node).alias("node"), F.col(parent).alias("to")).dropna().distinct()
    step = materialize(edges, f"{work_path}/step_0")
    reach, known, k = step.withColumnRenamed("to", "above"), -1, 0
    while True:
        k += 1
        further = step.join(reach.withColumnRenamed("node", "to"), "to").select("node", "above")
        reach = materialize(reach.unionByName(further).filter("node != above").distinct(), f"{work_path}/reach_{k}")
        now = reach.count()
        if now == known:
            return reach.select(F.col("node").alias(node), "above")
        known = now
        next_step = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = materialize(step.join(next_step, "to").select("node", F.col("next").alias("to")).distinct(),
                           f"{work_path}/step_{k}")


def location_rollup_scores(scored: DataFrame, wards: DataFrame, locations: DataFrame,
                           work_path: str) -> DataFrame:
    """Domain scores of each ward and of every location above it.

    ``wards`` is (encounter_ref, ward_ref), ``locations`` (location_ref, part_of, level).  Answers are summed
    per encounter and per ward before they climb, so a location's mean is that of its answers, and a busy
    ward is one row per domain by then.  A response belongs to one encounter, hence its distinct count adds up.
    """
    keys = ["questionnaire_url", "domain_code"]
    by_encounter = scored.groupBy("encounter_ref", *keys).agg(
        F.sum("numeric_value").alias("_sum"), F.count("*").alias("_n"), F.count_distinct("res_id").alias("_responses"))
    sums = [F.sum(c).alias(c) for c in ("_sum", "_n", "_responses")]
    by_ward = (by_encounter.join(wards.filter(F.col("ward_ref").isNotNull()), "encounter_ref")
               .groupBy(F.col("ward_ref").alias("location_ref"), *keys).agg(*sums))
    by_ward = materialize(by_ward, f"{work_path}/wards")
    above = broadcast_if_small(ancestors(locations, "location_ref", "part_of", f"{work_path}/hierarchy"))
    raised = by_ward.join(above, "location_ref").drop("location_ref").withColumnRenamed("above", "location_ref")
    levels = broadcast_if_small(locations.select("location_ref", "level"))
    return (by_ward.unionByName(raised).groupBy("location_ref", *keys).agg(*sums)
            .join(levels, "location_ref", "left")
            .select("location_ref", *keys, "level", (F.col("_sum") / F.col("_n")).cast("double").alias("score"),
                    F.col("_n").alias("n"), F.col("_responses").alias("responses")))
