"""Laws of the jobs: chunking, repeatable draws, round trips, sync and streaming."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pxlake import queries as Q
from pxlake.operators import bundles as B
from pxlake.operators import metrics as M
from pxlake.operators import responses as R
from pxlake.plans import sync as S
from pxlake.session import workspace
from pxlake.sources.buckets import BucketTable
from pxlake.sources.store import load_store
from tests.conftest import LIKERT, REGISTRY, T0, coding, response


def _fresh(spark, name):
    return f"{workspace(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_chunks_of_fixed_size(spark):
    df = spark.range(501).withColumnRenamed("id", "k").repartition(7)
    c = B.chunk_assign(df, [F.col("k")], 250, _fresh(spark, "chunks"))
    sizes = sorted((r.chunk, r.n) for r in c.groupBy("chunk").agg(F.count("*").alias("n")).collect())
    assert sizes == [(1, 250), (2, 250), (3, 1)]
    assert sorted(r.position for r in c.collect()) == list(range(1, 502))
    first = c.filter(F.col("k") == 0).collect()[0]
    assert (first.chunk, first.entry_pos) == (1, 1)
    with pytest.raises(ValueError):
        B.chunk_assign(df, [F.col("k")], 0, _fresh(spark, "chunks"))


def test_bundle_names_keep_every_digit(spark):
    df = spark.createDataFrame([(1,), (42,), (999,), (1000,), (123456,)], "chunk long")
    names = [r[0] for r in df.select(B.bundle_name("qr", F.col("chunk"))).collect()]
    assert names == ["qr_batch_bundle_001.json", "qr_batch_bundle_042.json",
                     "qr_batch_bundle_999.json", "qr_batch_bundle_1000.json",
                     "qr_batch_bundle_123456.json"]


def test_nps_example(spark):
    from decimal import Decimal
    rows = [(i, "ppnq-q9", 1, Decimal(v), dt.datetime(2024, 3, 10)) for i, v in enumerate([10, 9, 8, 6])]
    fact = spark.createDataFrame(rows, "res_id long, item_linkid string, answer_ordinal long, "
                                       "numeric_value decimal(38,10), authored_ts timestamp")
    r = M.nps_score(fact).collect()[0]
    assert (r.n, r.promoters, r.detractors, r.nps, r.change) == (4, 2, 1, 25.0, None)


def _header_lines(spark, n):
    # Made-up header rows for the test.
    rows = [("h.csv", 1, "patient,encounter,authored")]
    rows += [("h.csv", i + 2, f"p{i},e{i},2024-0{1 + i % 9}-1{i % 10}") for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


NREQ_Q = {"resourceType": "Questionnaire", "url": "http://example.org/fhir/Questionnaire/NREQ",
          "item": [{"linkId": f"nreq-q{i}", "type": "choice", "required": True} for i in range(1, 18)]}


def test_incremental_extracts_equal_full_load(spark, sf_small, tmp_path):
    store = load_store(spark, sf_small)
    cut = store.resource.agg(F.percentile_approx("res_updated", 0.5)).collect()[0][0]
    full = S.incremental_extract(store, None)
    target = BucketTable(spark, str(tmp_path), buckets=8)
    target.update(full.filter(F.col("res_updated") < cut), S.SYNCED_COLUMNS)
    target.update(S.incremental_extract(store, cut), S.SYNCED_COLUMNS)
    key = lambda df: sorted(tuple(r) for r in df.select("res_id", "res_ver").collect())
    want = key(full.filter("not deleted"))
    assert key(target.read()) == want
    target.update(S.incremental_extract(store, cut), S.SYNCED_COLUMNS)
    assert key(target.read()) == want


def test_sync_commits_cursor_and_resumes(spark, sf_small):
    state = _fresh(spark, "sync")
    store = load_store(spark, sf_small)
    n_first = S.incremental_sync(store, state).count()
    assert n_first == store.resource.count()
    second = S.incremental_sync(store, state)
    latest = store.resource.agg(F.max("res_updated")).collect()[0][0]
    assert {r.res_updated for r in second.collect()} == {latest}


def test_stream_handles_late_registry_and_moved_pointer(spark, tmp_path):
    """Versions first, registry later; then the pointer moves and a response is deleted."""
    from pxlake.streaming.maintain import REGISTRY_SCHEMA, VERSION_SCHEMA, maintained_fact, start_maintenance
    import json
    reg_dir, ver_dir = str(tmp_path / "reg"), str(tmp_path / "ver")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    r1 = response([{"linkId": "q", "answer": [coding("agree")]}])
    r2 = response([{"linkId": "q", "answer": [coding("disagree")]}])
    t = dt.datetime(2024, 1, 1)

    def run():
        q = start_maintenance(spark, reg_dir, ver_dir, state, ckpt)
        q.awaitTermination()
        return sorted((r.res_id, r.value_code) for r in maintained_fact(spark, state).collect())

    spark.createDataFrame([(5, 1, "JSON", json.dumps(LIKERT)), (7, 1, "JSON", json.dumps(r1)),
                           (8, 1, "JSON", json.dumps(r1))], VERSION_SCHEMA) \
        .write.mode("append").parquet(ver_dir)
    spark.createDataFrame([(5, "CodeSystem", 1, t, t, None, "5")], REGISTRY_SCHEMA) \
        .write.mode("append").parquet(reg_dir)
    assert run() == []
    spark.createDataFrame([(7, "QuestionnaireResponse", 1, t, t, None, "7"),
                           (8, "QuestionnaireResponse", 1, t, t, None, "8")], REGISTRY_SCHEMA) \
        .write.mode("append").parquet(reg_dir)
    assert run() == [(7, "agree"), (8, "agree")]
    t2 = dt.datetime(2024, 2, 1)
    spark.createDataFrame([(7, 2, "JSON", json.dumps(r2))], VERSION_SCHEMA).write.mode("append").parquet(ver_dir)
    spark.createDataFrame([(7, "QuestionnaireResponse", 2, t2, t, None, "7"),
                           (8, "QuestionnaireResponse", 1, t2, t, t2, "8")], REGISTRY_SCHEMA) \
        .write.mode("append").parquet(reg_dir)
    assert run() == [(7, "disagree")]


def test_stream_definitions_after_responses(spark, sf_small, tmp_path):
    """Responses stream in before the survey definitions; the end state equals the batch."""
    from pxlake.operators.current import DEFINITION_TYPES
    from pxlake.streaming.maintain import maintained_fact, maintained_trend, start_maintenance
    reg_dir, ver_dir = str(tmp_path / "reg"), str(tmp_path / "ver")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    store = load_store(spark, sf_small)
    is_def = F.col("res_type").isin(list(DEFINITION_TYPES))
    store.res_ver.coalesce(1).write.parquet(ver_dir)
    store.resource.filter(~is_def).coalesce(1).write.mode("append").parquet(reg_dir)
    store.resource.filter(is_def).coalesce(1).write.mode("append").parquet(reg_dir)

    def run():
        q = start_maintenance(spark, reg_dir, ver_dir, state, ckpt, with_trend=True, max_files=1)
        q.awaitTermination()

    run()
    cols = ["res_id", "item_linkid", "answer_ordinal", "value_code", "value_display",
            "answer_kind", "numeric_value"]
    batch = sorted(tuple(r) for r in R.answer_fact(store).select(*cols).collect())
    assert sorted(tuple(r) for r in maintained_fact(spark, state).select(*cols).collect()) == batch
    trend_b = sorted((r.questionnaire_url, r.month, r.domain_code, r.n, round(r.score, 6))
                     for r in Q.domain_trend(spark, sf_small).collect())
    trend_s = sorted((r.questionnaire_url, r.month, r.domain_code, r.n, round(r.score, 6))
                     for r in maintained_trend(spark, state).collect())
    assert trend_s == trend_b
    # A restart with no new input changes nothing.
    run()
    assert maintained_fact(spark, state).count() == len(batch)


def test_restrict_to_keys_paths_agree(spark):
    from pxlake.operators.joins import restrict_to_keys
    big = spark.range(1000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    keys = spark.createDataFrame([(3,), (50,), (96,), (500,)], "k long")
    small = sorted(tuple(r) for r in restrict_to_keys(big, keys, "k").collect())
    large = sorted(tuple(r) for r in restrict_to_keys(big, keys, "k", max_rows=0).collect())
    assert small == large
    assert len(small) == sum(1 for i in range(1000) if i % 97 in (3, 50, 96))
    assert {r[0] for r in small} == {3, 50, 96}
    empty = restrict_to_keys(big, keys.filter(F.lit(False)), "k")
    assert empty.count() == 0


def test_patient_history_with_a_busy_patient(spark):
    """One made-up patient holds most responses; the position join equals a per-patient lag."""
    from decimal import Decimal
    from pyspark.sql import Window
    rows = []
    for i in range(600):
        patient = "Patient/busy" if i % 5 else f"Patient/p{i}"
        domain = "access" if i % 2 else None
        rows.append((i, patient, "http://example.org/q", domain, "x",
                     Decimal(i % 7 * 10), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 50)))
    scored = spark.createDataFrame(
        rows, "res_id long, patient_ref string, questionnaire_url string, domain_code string, "
              "item_linkid string, numeric_value decimal(38,10), authored_ts timestamp").repartition(9)
    got = M.patient_response_history(scored, _fresh(spark, "history"))
    keys = ["patient_ref", "questionnaire_url", "domain_code"]
    w = Window.partitionBy(*keys).orderBy("authored_ts", "res_id")
    per = (scored.groupBy(*keys, "res_id")
           .agg(F.max("authored_ts").alias("authored_ts"),
                F.avg("numeric_value").cast("double").alias("score")))
    want = per.withColumn("previous_score", F.lag("score").over(w))
    key = lambda df: sorted((r.res_id, r.score, r.previous_score) for r in
                            df.select("res_id", "score", "previous_score").collect())
    assert key(got) == key(want)
    assert got.count() == 600



def test_an_image_gives_its_answers_once_and_without_a_join(spark):
    """A registry row may be updated without a new version; each of its images then has the same body."""
    from pxlake.streaming.maintain import _stored_answers
    body = json.dumps(response([{"linkId": "q1", "answer": [coding("agree"), coding("neutral")]}]))
    images = spark.createDataFrame(
        [(1, "QuestionnaireResponse", 1, T0 + dt.timedelta(days=d), T0, None, "1", "JSON", body) for d in (0, 1)],
        f"{REGISTRY}, res_encoding string, res_text_vc string")
    stored = _stored_answers(images)
    rows = sorted((r.res_updated.day, r.value_code, r.answer_ordinal) for r in stored.collect())
    assert rows == [(1, "agree", 1), (1, "neutral", 2), (2, "agree", 1), (2, "neutral", 2)]
    assert "Join" not in stored._jdf.queryExecution().executedPlan().toString()
