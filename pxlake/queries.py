"""Named queries over a folder of store tables: ``query(spark, root) -> DataFrame``.

Each function reads the tables it needs from ``root`` (one Parquet table per
name), runs the library's operators with their default parameters and
returns the result.  Jobs that write tables or files write them under the
session's workspace (see :func:`pxlake.session.workspace`) and return what
they wrote.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pxlake.operators import bundles as B
from pxlake.operators import comments as C
from pxlake.operators import current as CU
from pxlake.operators import definitions as D
from pxlake.operators import drivers as DR
from pxlake.operators import encounters as E
from pxlake.operators import hierarchy as HI
from pxlake.operators import metrics as M
from pxlake.operators import patient_groups as PG
from pxlake.operators import reports as RP
from pxlake.operators import responses as R
from pxlake.operators import validation as V
from pxlake.plans import exports as EX
from pxlake.plans import model as MA
from pxlake.plans import sync as S
from pxlake.session import apply_runtime_conf, output_path
from pxlake.sources import ndjson as N
from pxlake.sources.store import STORE_TABLES, load_store, read_table

DEFAULT_SEED = 42


def _store(spark: SparkSession, root: str):
    apply_runtime_conf(spark)
    return load_store(spark, root)


def _out(spark: SparkSession, root: str, name: str) -> str:
    return output_path(spark, root, name)


def _run_dir(spark: SparkSession, root: str, name: str) -> str:
    """A fresh folder for one run of a stateful job."""
    return _out(spark, root, f"{name}/{uuid.uuid4().hex}")


# ------------------------------------------------------------ store and dims

def current_resources(spark, root):
    return CU.current_resources(_store(spark, root))


def resource_counts(spark, root):
    return CU.resource_counts(_store(spark, root))


def stale_version_audit(spark, root):
    return CU.stale_version_audit(_store(spark, root))


def canonical_lookup(spark, root):
    return CU.canonical_lookup(_store(spark, root), "Questionnaire", D.NREQ_URL)


def duplicate_definitions(spark, root):
    return CU.duplicate_definitions(_store(spark, root))


def questionnaire_dim(spark, root):
    return D.questionnaire_dim(_store(spark, root))


def questionnaire_items(spark, root):
    return D.questionnaire_items(_store(spark, root))


def answerable_items(spark, root):
    return D.answerable_items(_store(spark, root))


def natural_item_order(spark, root):
    return D.natural_item_order(_store(spark, root))


def valueset_systems(spark, root):
    return D.valueset_systems(_store(spark, root))


def item_codesystem_link(spark, root):
    return D.item_codesystem_link(_store(spark, root))


def item_dim(spark, root):
    return D.item_dim(_store(spark, root))


def concept_dim(spark, root):
    return D.concept_dim(_store(spark, root))


def likert_dim(spark, root):
    return D.likert_dim(_store(spark, root))


# ---------------------------------------------------------------- responses

def response_context(spark, root):
    return R.response_context(_store(spark, root))


def item_tree(spark, root):
    return R.item_tree(_store(spark, root))


def answer_ordinal(spark, root):
    return R.answer_ordinal(_store(spark, root))


def answer_fact(spark, root):
    """The scored answer fact, not written."""
    return R.answer_fact(_store(spark, root))


def bad_answer_values(spark, root):
    return R.bad_answer_values(_store(spark, root))


def answer_kind_mix(spark, root):
    return R.answer_kind_mix(R.answer_fact(_store(spark, root)))


def unmatched_codes(spark, root):
    return R.unmatched_codes(_store(spark, root))


def _completeness(store):
    return R.response_completeness(store, D.required_items(store),
                                   D.current_questionnaire_urls(store))


def missing_answers(spark, root):
    store = _store(spark, root)
    return R.missing_answers(store, D.required_items(store), D.current_questionnaire_urls(store))


def response_narrative(spark, root):
    return R.response_narrative(_store(spark, root))


# -------------------------------------------------------------- encounters

def public_ids(spark, root):
    return E.public_ids(_store(spark, root))


def encounter_patients(spark, root):
    return E.encounter_patients(_store(spark, root))


def first_practitioner(spark, root):
    return E.first_practitioner(_store(spark, root))


def encounter_periods(spark, root):
    return E.encounter_periods(_store(spark, root))


def resource_links(spark, root):
    store = _store(spark, root)
    # Resolve once; edges and rejects are both cut from the stored result.
    resolved = B.materialize(E.resolve_references(store, _run_dir(spark, root, "references")),
                             _out(spark, root, "stg/resource_link_resolution"))
    edges, rejects = E.resource_links(resolved)
    rejects.write.mode("overwrite").parquet(_out(spark, root, "stg/resource_link_rejects"))
    return edges


# ----------------------------------------------------------------- metrics

def _scored(spark, root):
    store = _store(spark, root)
    return store, M.scored_from_store(store, R.answer_fact(store))


def domain_trend(spark, root):
    return M.domain_trend(_scored(spark, root)[1])


def domain_scorecard(spark, root):
    return M.domain_scorecard(M.domain_trend(_scored(spark, root)[1]))


def nps_score(spark, root):
    return M.nps_score(R.answer_fact(_store(spark, root), link_id=M.NPS_LINK_ID))


def theme_scores(spark, root):
    return M.theme_scores(_scored(spark, root)[1], read_table(spark, root, "item_themes"))


def practitioner_scores(spark, root):
    return M.practitioner_scores(_scored(spark, root)[1])


def ward_scores(spark, root):
    store, scored = _scored(spark, root)
    return M.ward_scores(scored, E.encounter_wards(store))


def location_rollup_scores(spark, root):
    """Domain scores of wards, departments and sites."""
    store, scored = _scored(spark, root)
    return HI.location_rollup_scores(scored, E.encounter_wards(store), read_table(spark, root, "location_parts"),
                                     _run_dir(spark, root, "location_rollup"))


def experience_drivers(spark, root):
    return DR.experience_drivers(_scored(spark, root)[1], _run_dir(spark, root, "drivers"))


def ordered_export(spark, root):
    """The answer fact and the encounter header in the order in which loaders expect them."""
    store, run = _store(spark, root), _run_dir(spark, root, "ordered_export")
    now = dt.datetime.now(dt.timezone.utc)
    return EX.ordered_export(R.answer_fact(store), E.encounter_header(store, now), f"{run}/files", f"{run}/work")


def patient_response_history(spark, root):
    store, scored = _scored(spark, root)
    return M.patient_response_history(scored, _run_dir(spark, root, "patient_history"))


def domain_score_quantiles(spark, root):
    return M.domain_score_quantiles(_scored(spark, root)[1])


def respondent_count_approx(spark, root):
    return M.respondent_count_approx(R.response_context(_store(spark, root)))


def response_completion_rate(spark, root):
    return M.response_completion_rate(_completeness(_store(spark, root)))


def survey_response_rate(spark, root):
    store = _store(spark, root)
    return M.survey_response_rate(E.finished_stays(store), R.response_context(store))


# ---------------------------------------------------------------- comments

def _fact(spark, root):
    return R.answer_fact(_store(spark, root))


def keyword_counts(spark, root):
    return C.keyword_counts(_fact(spark, root), read_table(spark, root, "stop_words"))


def detractor_terms(spark, root):
    return C.detractor_terms(_fact(spark, root), read_table(spark, root, "stop_words"), _run_dir(spark, root, "detractor_terms"))


def comment_tags(spark, root):
    return C.comment_tags(_fact(spark, root), read_table(spark, root, "lexicon_terms"))


def sentiment_mix(spark, root):
    return C.sentiment_mix(comment_tags(spark, root))


def comment_filter(spark, root):
    return C.comment_filter(comment_tags(spark, root))


# ------------------------------------------------------------ header files

def _lines(spark, root):
    return read_table(spark, root, "header_csv_lines")


# -------------------------------------------------------------- generation


def batch_bundle_sink(spark, root):
    store = _store(spark, root)
    run = _run_dir(spark, root, "bundles/responses")
    cur = CU.current_resources(store, ["QuestionnaireResponse"])
    rows = B.materialize(B.batch_bundle_sink(cur, "qr", 250, f"{run}/positions"), f"{run}/rows")
    B.write_batch_bundles(rows, f"{run}/bundles")
    B.broken_bodies(rows).write.parquet(f"{run}/rejects")
    return rows.select("res_id", "chunk", "entry_pos", "bundle_name", "method", "request_url")


# -------------------------------------------------------------- model replies

def _replies(spark, root):
    return read_table(spark, root, "model_replies")


def model_reply_validation(spark, root):
    replies = _replies(spark, root)
    out = _out(spark, root, "stg/model_replies")
    # Validate once; the three outputs are cut from the written result.
    checked = B.materialize(V.validate_replies(replies), f"{out}/checked")
    checked.drop("kept").write.mode("overwrite").parquet(f"{out}/validated")
    V.accepted_answers(checked).write.mode("overwrite").parquet(f"{out}/accepted_answers")
    V.rejected_replies(checked, replies).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/validated")


def first_answer_per_link(spark, root):
    return V.first_answer_per_link(_replies(spark, root))


def clamp_nps(spark, root):
    return V.clamp_nps(V.validate_replies(_replies(spark, root)))


# ------------------------------------------------------------ load reports

def _log(spark, root):
    return read_table(spark, root, "upload_log")


def outcome_issues(spark, root):
    return RP.outcome_issues(_log(spark, root))


def load_status(spark, root):
    return RP.load_status(_log(spark, root))


def upload_report(spark, root):
    return RP.upload_report(_log(spark, root))


def upload_timing(spark, root):
    return RP.upload_timing(_log(spark, root))


# --------------------------------------------------------- imports, cohorts


# ------------------------------------------------------------ sync, zones

def incremental_sync(spark, root):
    return S.incremental_sync(_store(spark, root), _run_dir(spark, root, "sync"))


# ---------------------------------------------------------------- streaming
