"""Definition sets, survey versions, response rates and detractor words on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from pxlake.operators import comments as C
from pxlake.operators import metrics as M
from pxlake.operators.validation import clamp_code


def resource(kind, name, **more):
    return json.dumps({"resourceType": kind, "id": name, **more})


def files(spark, rows):
    return spark.createDataFrame(rows, "set_name string, file_name string, content string")


def survey(version, *items, url="u"):
    return resource("Questionnaire", f"q{version}", url=url, version=version, item=list(items))


def item(link, text="t", **more):
    return {"linkId": link, "text": text, "type": "choice", **more}


def test_response_rate_counts_stays_once(spark):
    t = lambda day, hour=12, month=5: dt.datetime(2024, month, day, hour)
    stays = spark.createDataFrame([("e1", "w", t(1)), ("e2", "w", t(2)), ("e3", "w", t(3)), ("e4", None, t(4)), ("e5", "w", t(31, 23)), ("e6", "w", t(5))],
                                  "encounter_ref string, ward_ref string, ended_at timestamp")
    context = spark.createDataFrame([("e1", t(3)), ("e1", t(2)), ("e2", t(1)), ("e6", None), ("gone", t(1)), (None, t(1))], "encounter_ref string, authored_ts timestamp")
    assert {tuple(r) for r in M.survey_response_rate(stays, context).collect()} == {
        ("2024-05", "w", 4, 3, 75.0, 0.0), ("2024-05", None, 1, 0, 0.0, None), ("2024-06", "w", 1, 0, 0.0, None)}


def test_detractor_terms_count_responses(spark, tmp_path):
    rows = []
    for res_id, (score, *comments) in enumerate([(2, "Cold cold FOOD", "food the"), (6, "ＣＯＬＤ"), (9, "kind"), (10,), (8, "ignored"), (None, "ignored")]):
        rows += [(res_id, "c", i + 1, "string", c, None) for i, c in enumerate(comments)]
        rows += [(res_id, "ppnq-q9", 1, "coding", None, score), (res_id, "ppnq-q9", 2, "coding", None, 10)]
    fact = spark.createDataFrame(rows, "res_id long, item_linkid string, answer_ordinal long, answer_kind string, value_string string, numeric_value int")
    stop = spark.createDataFrame([("The",)], "word string")
    got = {r.term: (r.detractors, r.promoters, round(r.log_odds, 9)) for r in C.detractor_terms(fact, stop, str(tmp_path)).collect()}
    odds = lambda n, total: math.log((n + 0.5) / (total - n + 0.5))
    assert got == {"cold": (2, 0, round(odds(2, 2) - odds(0, 2), 9)), "food": (1, 0, round(odds(1, 2) - odds(0, 2), 9)), "kind": (0, 1, round(odds(0, 2) - odds(1, 2), 9))}
    assert C.detractor_terms(fact.limit(0), stop, str(tmp_path)).count() == 0


def test_scores_of_any_length_are_clamped(spark):
    codes = {"9" * 45: "10", "-" + "9" * 45: "0", " +007 ": "7", "0" * 50: "0", "-0": "0", "10": "10", "8.5": "7", "x": "7", "": "7"}
    rows = spark.createDataFrame(list(codes.items()), "raw string, want string")
    assert rows.filter(clamp_code(rows.raw) != rows.want).count() == 0
