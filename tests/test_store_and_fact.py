"""Current versions, dimensions and the scored answer fact on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pxlake.operators import current as CU
from pxlake.operators import definitions as D
from pxlake.operators import responses as R
from tests.conftest import LIKERT, coding, make_store, response


def test_pointer_decides_not_highest_version(spark):
    versions = [(1, v, "JSON", f'{{"resourceType":"Patient","gender":"g{v}"}}') for v in (1, 2, 3)]
    store = make_store(spark, [(1, "Patient", None, 2)], versions=versions)
    rows = CU.current_resources(store).collect()
    assert [r.res_ver for r in rows] == [2]
    assert '"g2"' in rows[0].res_jsonb


def test_deleted_non_json_and_null_bodies_absent_but_counted(spark):
    versions = [(1, 1, "JSON", "{}"), (2, 1, "JSONC", None), (3, 1, "JSON", None)]
    store = make_store(spark, [(1, "Patient", None, 1, dt.datetime(2024, 2, 1)),
                               (2, "Patient", None), (3, "Patient", None)], versions=versions)
    assert CU.current_resources(store).count() == 0
    assert CU.resource_counts(store).collect()[0].n == 3


def test_item_count_null_without_items_zero_when_empty(spark):
    store = make_store(spark, [
        (1, "Questionnaire", {"resourceType": "Questionnaire", "url": "u1"}),
        (2, "Questionnaire", {"resourceType": "Questionnaire", "url": "u2", "item": []})])
    got = {r.url: r.item_count for r in D.questionnaire_dim(store).collect()}
    assert got == {"u1": None, "u2": 0}


def test_ordinal_property_wins_over_extension(spark):
    ext = "http://hl7.org/fhir/StructureDefinition/ordinalValue"
    cs = {"resourceType": "CodeSystem", "url": "s", "concept": [
        {"code": "a", "property": [{"code": "ordinalValue", "valueDecimal": 50}],
         "extension": [{"url": ext, "valueDecimal": 7}]},
        {"code": "b", "extension": [{"url": ext, "valueDecimal": 7}]},
        {"code": "c"}]}
    store = make_store(spark, [(1, "CodeSystem", cs)])
    got = {r.code: r.ordinal for r in D.concept_dim(store).collect()}
    assert got == {"a": Decimal(50), "b": Decimal(7), "c": None}


def test_likert_dim_of_extension_scale_has_null_ordinals(spark):
    ext = "http://hl7.org/fhir/StructureDefinition/ordinalValue"
    nps = {"resourceType": "CodeSystem", "url": "nps", "concept": [
        {"code": str(i), "extension": [{"url": ext, "valueDecimal": i}]} for i in range(11)]}
    store = make_store(spark, [(1, "CodeSystem", nps)])
    rows = D.likert_dim(store, "nps").collect()
    assert len(rows) == 11 and all(r.ordinal_value is None for r in rows)


def test_answers_numbered_across_repeated_items_and_nesting(spark):
    items = [{"linkId": "q", "answer": [coding("agree"), coding("neutral")]},
             {"linkId": "q", "answer": [coding("disagree"), coding("agree")]},
             {"linkId": "g1", "item": [{"linkId": "g2", "item": [
                 {"linkId": "deep", "answer": [coding("agree")]}]}]},
             {"linkId": "host", "answer": [{"valueString": "x", "item": [
                 {"linkId": "under-answer", "answer": [coding("agree")]}]}]}]
    store = make_store(spark, [(1, "CodeSystem", LIKERT),
                               (2, "QuestionnaireResponse", response(items))])
    fact = R.answer_fact(store).collect()
    q = sorted((r.answer_ordinal, r.value_code) for r in fact if r.item_linkid == "q")
    assert q == [(1, "agree"), (2, "neutral"), (3, "disagree"), (4, "agree")]
    links = {r.item_linkid for r in fact}
    assert "deep" in links and "under-answer" not in links
    flat_links = {r.question_id for r in R.flat_answer_fact(store).collect()}
    assert "deep" not in flat_links and "q" in flat_links
    tree = {r.link_id: (r.depth, r.path) for r in R.item_tree(store).collect()}
    assert tree["deep"] == (3, "g1/g2/deep")


def test_kinds_scores_and_lookup(spark):
    items = [{"linkId": "dt", "answer": [{"valueDateTime": "2024-01-01T10:00:00Z"}]},
             {"linkId": "tm", "answer": [{"valueTime": "10:00:00"}]},
             {"linkId": "bt", "answer": [{"valueBoolean": True}]},
             {"linkId": "bf", "answer": [{"valueBoolean": False}]},
             {"linkId": "bn", "answer": [{"valueBoolean": None}]},
             {"linkId": "up", "answer": [coding("AGREE")]},
             {"linkId": "ok", "answer": [coding("agree")]},
             {"linkId": "in", "answer": [{"valueInteger": 4}]},
             {"linkId": "bad", "answer": [{"valueInteger": "12"}]}]
    store = make_store(spark, [(1, "CodeSystem", LIKERT),
                               (2, "QuestionnaireResponse", response(items))])
    f = {r.item_linkid: r for r in R.answer_fact(store).collect()}
    assert f["dt"].answer_kind == "other" and f["dt"].value_datetime == "2024-01-01T10:00:00Z"
    assert f["tm"].answer_kind == "time"
    assert [f[k].numeric_value for k in ("bt", "bf", "bn")] == [1, 0, 0]
    assert f["up"].numeric_value is None and f["up"].answer_kind == "coding"
    assert f["ok"].numeric_value == 100 and f["ok"].value_display == "Agree"
    assert f["in"].numeric_value == 4 and f["in"].value_integer == 4
    assert f["bad"].value_integer is None
    bad = R.bad_answer_values(store).collect()
    assert [(r.item_linkid, r.value_key, r.raw_value) for r in bad] == [("bad", "valueInteger", '"12"')]
    unmatched = R.unmatched_codes(store).collect()
    assert [(r.value_code, r.n) for r in unmatched] == [("AGREE", 1)]


def test_definition_loaded_twice_does_not_multiply(spark):
    store = make_store(spark, [(1, "CodeSystem", LIKERT), (2, "CodeSystem", LIKERT),
                               (3, "QuestionnaireResponse", response(
                                   [{"linkId": "q", "answer": [coding("agree")]}]))])
    assert R.answer_fact(store).count() == 1
    assert R.answer_fact(store, newest_concepts=False).count() == 2


def test_natural_item_order(spark):
    q = {"resourceType": "Questionnaire", "url": "u", "item": [
        {"linkId": x, "type": "string"} for x in ["q10", "q3b", "intro", "q2", "q3a"]]}
    store = make_store(spark, [(1, "Questionnaire", q)])
    rows = sorted(D.natural_item_order(store).collect(), key=lambda r: r.item_rank)
    assert [r.link_id for r in rows] == ["q2", "q3a", "q3b", "q10", "intro"]


def test_unparseable_body_is_quarantined(spark):
    store = make_store(spark, [(1, "QuestionnaireResponse", '{"resourceType": "Questionn')])
    assert R.answer_fact(store).count() == 0
    assert [r.res_id for r in R.unparseable_responses(store).collect()] == [1]


def test_narrative_is_escaped_after_truncation(spark):
    text = "<" + "b" * 99
    store = make_store(spark, [(2, "QuestionnaireResponse", response(
        [{"linkId": "t", "answer": [{"valueString": text}]}]))])
    div = R.response_narrative(store).collect()[0].div
    assert div.endswith("t: &lt;" + "b" * 79 + "</div>")
    assert div.startswith('<div xmlns="http://www.w3.org/1999/xhtml">NREQ QR<br/>')
