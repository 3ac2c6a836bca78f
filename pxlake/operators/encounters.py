"""Encounters, their patients, practitioners and periods, and the response header.

The reference index (``hfj_res_link``) and date index (``hfj_spidx_date``)
are joined to the registry by id.  One practitioner is the target of a large
share of all participant edges, so the practitioner lookup is either a
checked broadcast or a salted join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.arrays import keep_rows
from pxlake.functions.refs import split_reference
from pxlake.functions.times import parse_fhir_datetime
from pxlake.operators.bundles import materialize
from pxlake.operators.current import current_parsed, live_registry, readable_resources
from pxlake.operators.joins import lookup_join
from pxlake.sources.store import Store

PATIENT_PATHS = ["Encounter.subject", "Encounter.patient"]
PARTICIPANT_PATH = "Encounter.participant.individual"


def public_ids(store: Store) -> DataFrame:
    """Public id of each live Encounter, Patient and Practitioner.

    The client-assigned (forced) id, else the numeric id as text.
    """
    reg = live_registry(store, ["Encounter", "Patient", "Practitioner"]).select("res_id", "res_type")
    forced = store.forced_id.select(F.col("resource_pid").alias("res_id"), "forced_id")
    return (reg.join(forced, "res_id", "left")
            .select("res_id", "res_type",
                    F.coalesce(F.col("forced_id"), F.col("res_id").cast("string"))
                    .alias("public_id")))


def encounter_patients(store: Store) -> DataFrame:
    """Encounter-to-patient edges on either patient path, live on both ends, with repeats."""
    links = store.res_link.filter(F.col("src_path").isin(PATIENT_PATHS))
    enc = live_registry(store, ["Encounter"]).select(F.col("res_id").alias("src_resource_id"))
    pat = live_registry(store, ["Patient"]).select(F.col("res_id").alias("target_resource_id"))
    return (links.join(enc, "src_resource_id", "left_semi")
            .join(pat, "target_resource_id", "left_semi")
            .select(F.col("src_resource_id").alias("encounter_res_id"),
                    F.col("target_resource_id").alias("patient_res_id"), "src_path"))


def first_practitioner(store: Store) -> DataFrame:
    """Lowest participating practitioner id per encounter, deleted or not.

    A partial min aggregate per encounter; the hot practitioner is a value,
    not a grouping key, so it causes no skew here.
    """
    return (store.res_link.filter(F.col("src_path") == PARTICIPANT_PATH)
            .groupBy(F.col("src_resource_id").alias("encounter_res_id"))
            .agg(F.min("target_resource_id").alias("practitioner_res_id")))


def encounter_periods(store: Store) -> DataFrame:
    """Start and end of each registered encounter (deleted or not) from the date index."""
    enc = store.resource.filter(F.col("res_type") == "Encounter").select("res_id")
    dates = store.spidx_date.filter(F.col("sp_name") == "date")
    return (dates.join(enc, "res_id", "left_semi")
            .select("res_id", F.col("sp_value_low").alias("start_ts"),
                    F.col("sp_value_high").alias("end_ts")))


def encounter_header(store: Store, as_of: dt.datetime | None = None) -> DataFrame:
    """One header row per encounter-patient edge and encounter date row.

    authored is the period end, else its start, else ``as_of`` (default: now).
    The practitioner is chosen among all participants first and only then
    checked for liveness, so a deleted first choice gives NULL.
    """
    as_of_col: Column = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    ids = public_ids(store)
    enc_ids = ids.filter(F.col("res_type") == "Encounter").select(
        F.col("res_id").alias("encounter_res_id"), F.col("public_id").alias("enc_public"))
    pat_ids = ids.filter(F.col("res_type") == "Patient").select(
        F.col("res_id").alias("patient_res_id"), F.col("public_id").alias("pat_public"))
    pract_ids = ids.filter(F.col("res_type") == "Practitioner").select(
        F.col("res_id").alias("pr_res_id"), F.col("public_id").alias("pr_public"))
    dates = (store.spidx_date.filter(F.col("sp_name") == "date")
             .select(F.col("res_id").alias("encounter_res_id"), "sp_value_low", "sp_value_high"))
    # The edge, id, date and practitioner joins share the encounter key and
    # therefore one hash partitioning.
    edges = (encounter_patients(store)
             .join(enc_ids, "encounter_res_id", "inner")
             .join(dates, "encounter_res_id", "left")
             .join(first_practitioner(store), "encounter_res_id", "left")
             .join(pat_ids, "patient_res_id", "inner"))
    with_pr = lookup_join(edges, pract_ids, "practitioner_res_id", "pr_res_id", "left")
    patientid = F.concat(F.lit("Patient/"), F.col("pat_public"))
    return with_pr.select(
        patientid.alias("patientid"),
        F.concat(F.lit("Encounter/"), F.col("enc_public")).alias("encounterid"),
        F.when(F.col("pr_public").isNotNull(),
               F.concat(F.lit("Practitioner/"), F.col("pr_public"))).alias("practitionerid"),
        F.coalesce(F.col("sp_value_high"), F.col("sp_value_low"), as_of_col).alias("authored"),
        patientid.alias("src"))


# Reference fields read from bodies: (resource type, path label, JSON path of
# a single reference or of an array, field inside array elements).
REFERENCE_FIELDS = [
    ("Encounter", "Encounter.subject", "$.subject.reference", None),
    ("Encounter", "Encounter.participant.individual", "$.participant", "$.individual.reference"),
    ("Encounter", "Encounter.location.location", "$.location", "$.location.reference"),
    ("QuestionnaireResponse", "QuestionnaireResponse.subject", "$.subject.reference", None),
    ("QuestionnaireResponse", "QuestionnaireResponse.encounter", "$.encounter.reference", None),
    ("QuestionnaireResponse", "QuestionnaireResponse.author", "$.author.reference", None),
    ("Condition", "Condition.subject", "$.subject.reference", None),
]


def _ref_struct(label: str, inner: str):
    return lambda e: F.struct(F.lit(label).alias("src_path"), J.get_str(e, inner).alias("ref"))


def reference_occurrences(store: Store) -> DataFrame:
    """Every reference text at the indexed paths of current bodies."""
    src = current_parsed(store, ["Encounter", "QuestionnaireResponse", "Condition"])
    v = F.col("v")
    refs = []
    for rtype, label, path, inner in REFERENCE_FIELDS:
        if inner is None:
            arr = F.array(F.struct(F.lit(label).alias("src_path"), J.get_str(v, path).alias("ref")))
        else:
            arr = F.transform(F.coalesce(J.get_arr(v, path), F.try_variant_get(
                F.parse_json(F.lit("[]")), "$", "array<variant>")), _ref_struct(label, inner))
        refs.append(F.when(F.col("res_type") == rtype, arr))
    all_refs = F.flatten(F.filter(F.array(*refs), lambda a: a.isNotNull()))
    return (src.select(F.col("res_id").alias("src_resource_id"),
                       F.explode(all_refs).alias("r"))
            .select("src_resource_id", "r.src_path", "r.ref")
            .filter(F.col("ref").isNotNull()))


def resolve_references(store: Store, work_path: str) -> DataFrame:
    """Every reference occurrence with its target id, NULL when it does not resolve.

    A 'Type/id' reference resolves to the current resource of that type whose
    logical id is ``id``.  References of other forms resolve to nothing and
    take no part in the join.  A target of very many references skews it;
    adaptive execution splits such partitions.
    """
    occ = reference_occurrences(store)
    rtype, rid = split_reference(F.col("ref"))
    occ = occ.withColumn("_t", rtype).withColumn("_i", rid)
    occ = materialize(occ, f"{work_path}/references")
    known = F.col("_t").isNotNull() & F.col("_i").isNotNull()
    targets = readable_resources(store).select(
        F.col("res_type").alias("_t"), F.col("logical_id").alias("_i"),
        F.col("res_id").alias("target_resource_id"))
    return occ.filter(known).join(targets, ["_t", "_i"], "left").unionByName(
        occ.filter(~known).withColumn("target_resource_id", F.lit(None).cast("long")))


def resource_links(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, rejects): references resolved to current resources, and the rest.

    ``resolved`` is the stored output of :func:`resolve_references`, so that
    both results come from one pass over the bodies.
    """
    edges = (resolved.filter(F.col("target_resource_id").isNotNull())
             .select("src_resource_id", "src_path", "target_resource_id",
                     F.col("_t").alias("target_resource_type")))
    rejects = (resolved.filter(F.col("target_resource_id").isNull())
               .select("src_resource_id", "src_path", F.col("ref").alias("reference_text"),
                       F.when(F.col("_t").isNull(), "unsupported reference form")
                       .otherwise("no current resource with that type and id").alias("reason")))
    return edges, rejects


def encounter_wards(store: Store) -> DataFrame:
    """('Encounter/' + logical id, first location reference) of current encounters."""
    enc = current_parsed(store, ["Encounter"])
    return enc.select(
        F.concat(F.lit("Encounter/"), F.col("logical_id")).alias("encounter_ref"),
        J.get_str(F.get(J.get_arr(F.col("v"), "$.location"), 0), "$.location.reference")
        .alias("ward_ref"))


def finished_stays(store: Store) -> DataFrame:
    """(encounter_ref, ward_ref, ended_at) of current encounters whose period has an end that is a time."""
    enc = current_parsed(store, ["Encounter"]).select(
        F.concat(F.lit("Encounter/"), F.col("logical_id")).alias("encounter_ref"),
        J.get_str(F.get(J.get_arr(F.col("v"), "$.location"), 0), "$.location.reference").alias("ward_ref"),
        parse_fhir_datetime(J.get_str(F.col("v"), "$.period.end")).alias("ended_at"))
    return keep_rows(enc, F.col("ended_at").isNotNull())
