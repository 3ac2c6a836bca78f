"""Scores, completeness, imports and model answers, with fixed expected rows from small made-up inputs."""

import datetime as dt
import json
import uuid
from decimal import Decimal

import pandas as pd
from pxlake.operators import comments as C
from pxlake.operators import definitions as D
from pxlake.operators import metrics as M
from pxlake.operators import responses as R
from pxlake.streaming.maintain import (REGISTRY_SCHEMA, VERSION_SCHEMA, maintained_fact,
                                       maintained_trend, start_maintenance)
from pxlake.sources.buckets import BucketTable
from tests.conftest import LIKERT, T0, coding, make_store, response

SCORED = ("res_id long, questionnaire_url string, domain_code string, item_linkid string, month string, "
          "authored_ts timestamp, numeric_value decimal(38,10), patient_ref string, encounter_ref string, "
          "clinician_ref string")


def scored(spark):
    rows = [(1, "s", "info", "a", 1, 100, "Patient/p1", "Encounter/e1", "Practitioner/x"),
            (1, "s", "info", "b", 1, 50, "Patient/p1", "Encounter/e1", "Practitioner/x"),
            (2, "s", "info", "a", 2, 0, "Patient/p2", "Encounter/e2", None),
            (3, "t", "care", "q", 2, 8, "Patient/p1", "Encounter/e9", "Practitioner/x")]
    return spark.createDataFrame(
        [(i, q, d, a, f"2024-0{m}", dt.datetime(2024, m, 10), Decimal(v), p, e, c)
         for i, q, d, a, m, v, p, e, c in rows], SCORED)


def wards(spark):
    return spark.createDataFrame([("Encounter/e1", "Location/w1"), ("Encounter/e2", "Location/w2")],
                                 "encounter_ref string, ward_ref string")


def test_scores_are_cut_by_month_ward_therapist_and_condition(spark):
    conditions = spark.createDataFrame([("Patient/p1", "c1"), ("Patient/p1", "c2"), ("Patient/p2", "c1")],
                                       "patient_ref string, condition_code string")
    out = M.sliced_scores(scored(spark), wards(spark), conditions).collect()
    surveys = {(r.slice_by, r.slice_value, r.questionnaire_url): (r.score, r.n) for r in out if r.level == "survey"}
    assert surveys == {
        ("all", None, "s"): (50.0, 3), ("all", None, "t"): (8.0, 1),
        ("month", "2024-01", "s"): (75.0, 2), ("month", "2024-02", "s"): (0.0, 1), ("month", "2024-02", "t"): (8.0, 1),
        ("ward", "Location/w1", "s"): (75.0, 2), ("ward", "Location/w2", "s"): (0.0, 1), ("ward", None, "t"): (8.0, 1),
        ("therapist", "Practitioner/x", "s"): (75.0, 2), ("therapist", None, "s"): (0.0, 1),
        ("therapist", "Practitioner/x", "t"): (8.0, 1),
        ("condition", "c1", "s"): (50.0, 3), ("condition", "c2", "s"): (75.0, 2),
        ("condition", "c1", "t"): (8.0, 1), ("condition", "c2", "t"): (8.0, 1)}
    items = {(r.item_linkid, r.n) for r in out if r.level == "item" and r.slice_by == "all"}
    assert items == {("a", 2), ("b", 1), ("q", 1)}

    def chosen(**choice):
        rows = M.sliced_scores(scored(spark), wards(spark), conditions, **choice).collect()
        return {(r.questionnaire_url, r.n) for r in rows if r.slice_by == "all" and r.level == "survey"}

    assert chosen(ward_ref="Location/w2") == {("s", 1)}
    assert chosen(condition_code="c2") == {("s", 2), ("t", 1)}
    assert chosen(start=dt.date(2024, 2, 1), practitioner_ref="Practitioner/x") == {("t", 1)}


def test_slices_compute_each_answer_once(spark, tmp_path):
    folder = str(tmp_path)

    def seen(batches):
        for batch in batches:
            with open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as f:
                f.write(str(batch.num_rows))
            yield batch

    conditions = spark.createDataFrame([("Patient/p1", "c1")], "patient_ref string, condition_code string")
    # An encounter that is stored twice counts twice in all slices but those by condition.
    twice = wards(spark).union(wards(spark).filter("encounter_ref = 'Encounter/e1'"))
    out = M.sliced_scores(scored(spark).mapInArrow(seen, SCORED), twice, conditions).collect()
    n = {(r.slice_by, r.slice_value): r.n for r in out if r.level == "survey" and r.questionnaire_url == "s"}
    assert (n["all", None], n["ward", "Location/w1"], n["condition", "c1"]) == (5, 4, 2)
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 4


def test_ward_age_and_quantile_scores(spark):
    by_ward = {(r.ward_ref, r.questionnaire_url): (r.score, r.n) for r in M.ward_scores(scored(spark), wards(spark)).collect()}
    assert by_ward == {("Location/w1", "s"): (75.0, 2), ("Location/w2", "s"): (0.0, 1), (None, "t"): (8.0, 1)}
    # The first patient turns 40 on the day of the first response.
    patients = spark.createDataFrame([("p1", "1984-01-10"), ("p2", None)], "patient_id string, birth_date string")
    bands = {(r.questionnaire_url, r.band, r.n) for r in M.age_band_scores(scored(spark), patients).collect()}
    assert bands == {("s", "40_plus", 2), ("s", "unknown", 1), ("t", "40_plus", 1)}
    q = {r.questionnaire_url: (r.p50, r.p90, r.n) for r in M.domain_score_quantiles(scored(spark)).collect()}
    assert q == {"s": (50.0, 100.0, 3), "t": (8.0, 8.0, 1)}


def test_scorecard_compares_the_last_two_months_with_data(spark):
    trend = spark.createDataFrame([("s", "2024-01", "d", 10.0), ("s", "2024-03", "d", 50.0), ("s", "2024-06", "d", 49.0),
                                   ("s", "2024-06", "e", 5.0)],
                                  "questionnaire_url string, month string, domain_code string, score double")
    got = {r.domain_code: (r.latest_month, r.score, r.previous_score, r.change, r.label) for r in M.domain_scorecard(trend).collect()}
    assert got == {"d": ("2024-06", 49.0, 50.0, -1.0, "down"), "e": ("2024-06", 5.0, None, None, "stable")}


def test_comments_by_sentiment_tag_and_month(spark):
    tags = spark.createDataFrame(
        [(1, "q", "2024-01", "x", "Positive", ["staff"]), (2, "q", "2024-01", "y", "Negative", []),
         (3, "q", "2024-01", "z", "Neutral", ["staff", "time"]), (4, "q", "2024-01", "z", "Positive", ["time"]),
         (5, "q", "2024-02", "z", "Negative", ["staff"])],
        "res_id long, link_id string, month string, text string, sentiment string, tags array<string>")
    assert {tuple(r) for r in C.sentiment_mix(tags).collect()} == {("2024-01", 4, 50.0, 25.0, 25.0), ("2024-02", 1, 0.0, 0.0, 100.0)}
    assert {r.res_id for r in C.comment_filter(tags, "staff").collect()} == {1, 3, 5}
    assert {r.res_id for r in C.comment_filter(tags, "staff", "2024-01").collect()} == {1, 3}


def test_required_items_left_open(spark):
    survey = {"resourceType": "Questionnaire", "url": "http://example.org/fhir/Questionnaire/NREQ",
              "item": [{"linkId": "a", "type": "choice", "required": True}, {"linkId": "b", "type": "choice", "required": True},
                       {"linkId": "c", "type": "choice"}]}
    a, b = ({"linkId": k, "answer": [coding("agree")]} for k in "ab")
    store = make_store(spark, [(1, "Questionnaire", survey), (2, "QuestionnaireResponse", response([a, b])),
                               (3, "QuestionnaireResponse", response([b, {"linkId": "a"}])),
                               (4, "QuestionnaireResponse", response([]))])
    required, urls = D.required_items(store), D.current_questionnaire_urls(store)
    assert {r.res_id: (r.missing, r.n_missing) for r in R.missing_answers(store, required, urls).collect()} == {3: (["a"], 1), 4: (["a", "b"], 2)}
    rate = M.response_completion_rate(R.response_completeness(store, required, urls)).first()
    assert (rate.month, rate.responses, rate.complete, round(rate.rate, 2)) == ("2024-03", 3, 1, 33.33)


def test_a_run_without_a_finished_cursor_starts_from_the_last_one(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), buckets=2)
    rows = lambda *ids: spark.createDataFrame([(i, "T", False) for i in ids], "res_id long, res_type string, deleted boolean")
    assert table.last_update() == (0, None) and table.read() is None
    table.update(rows(1, 2), ["res_id", "res_type"])
    table.update(rows(3), ["res_id", "res_type"], "second")
    # What a run leaves behind that was cut off before its entry was written.
    (tmp_path / "updates" / "_temporary").mkdir()
    rows(7).write.parquet(f"{tmp_path}/data/generation=3/res_type=T/bucket=0")
    assert table.last_update() == (2, "second") and sorted(r.res_id for r in table.read().collect()) == [1, 2, 3]
    table.update(rows(4), ["res_id", "res_type"])
    assert sorted(r.res_id for r in table.read().collect()) == [1, 2, 3, 4]


def test_stream_drops_scores_of_a_deleted_survey(spark, tmp_path):
    survey = {"resourceType": "Questionnaire", "url": "http://example.org/fhir/Questionnaire/NREQ",
              "item": [{"linkId": "a", "type": "choice"}]}
    untyped = response([{"linkId": "a", "answer": [coding("agree")]}])
    del untyped["resourceType"]
    bodies = [(1, "Questionnaire", survey), (2, "CodeSystem", LIKERT), (3, "QuestionnaireResponse", untyped)]

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run():
        start_maintenance(spark, f"{tmp_path}/reg", f"{tmp_path}/ver", f"{tmp_path}/state", f"{tmp_path}/ckpt",
                          with_trend=True).awaitTermination()
        return [(r.score, r.n) for r in maintained_trend(spark, f"{tmp_path}/state").collect()]

    add("ver", [(i, 1, "JSON", json.dumps(b)) for i, _, b in bodies], VERSION_SCHEMA)
    add("reg", [(i, t, 1, T0, T0, None, str(i)) for i, t, _ in bodies], REGISTRY_SCHEMA)
    assert run() == [(100.0, 1)]
    later = T0 + dt.timedelta(days=1)
    add("reg", [(1, "Questionnaire", 1, later, T0, later, "1")], REGISTRY_SCHEMA)
    assert run() == []
    assert maintained_fact(spark, f"{tmp_path}/state").count() == 1
