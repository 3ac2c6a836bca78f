"""Location hierarchy, drivers of experience, case mix, release and ordered export on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import numpy as np
import pytest

from pxlake.operators.drivers import OUTCOME_DOMAIN, experience_drivers
from pxlake.operators.hierarchy import ancestors, location_rollup_scores
from pxlake.operators.patient_groups import case_mix_scores, deidentified_answers
from pxlake.plans.exports import ranked_export

SCORED = ("res_id long, encounter_ref string, patient_ref string, questionnaire_url string, domain_code string, "
          "numeric_value decimal(38,10), authored_ts timestamp")
DAY = dt.datetime(2024, 5, 1, 12)


def scored(spark, rows):
    """Rows of (response, encounter, patient, survey, domain, value)."""
    return spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(str(r[5])), DAY) for r in rows], SCORED)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def test_ancestors_of_a_deep_chain_and_of_cycles(spark, work):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(21)]
    cycle = [("a", "b"), ("b", "c"), ("c", "a"), ("x", "a"), ("self", "self"), ("alone", None), ("a", "b")]
    rows = spark.createDataFrame(chain + cycle, "id string, part_of string")
    got = {}
    for node, above in ancestors(rows, "id", "part_of", work).collect():
        got.setdefault(node, set()).add(above)
    assert {n: got[n] for n in ("a", "b", "c", "x")} == {"a": {"b", "c"}, "b": {"a", "c"}, "c": {"a", "b"}, "x": {"a", "b", "c"}}
    assert all(got[f"n{i}"] == {f"n{j}" for j in range(i + 1, 22)} for i in range(21))
    assert "self" not in got and "alone" not in got and "n21" not in got


def test_rollup_counts_are_those_below_plus_own(spark, work):
    rows = scored(spark, [(1, "e1", "p", "s", "d", 100), (1, "e1", "p", "s", "d", 0), (2, "e2", "p", "s", "d", 50), (3, "e3", "p", "s", "d", 10),
                          (4, "e4", "p", "s", None, 7), (5, "e5", "p", "s", "d", 9), (6, "none", "p", "s", "d", 9)])
    wards = spark.createDataFrame([("e1", "w1"), ("e2", "w2"), ("e3", "dept"), ("e4", "lost"), ("e5", None)], "encounter_ref string, ward_ref string")
    locations = spark.createDataFrame([("w1", "dept", "ward"), ("w2", "dept", "ward"), ("dept", "site", "department"), ("empty", "site", "ward")],
                                      "location_ref string, part_of string, level string")
    got = {(r.location_ref, r.domain_code): (r.level, r.score, r.n, r.responses)
           for r in location_rollup_scores(rows, wards, locations, work).collect()}
    assert got == {("w1", "d"): ("ward", 50.0, 2, 1), ("w2", "d"): ("ward", 50.0, 1, 1), ("dept", "d"): ("department", 40.0, 4, 3),
                   ("site", "d"): (None, 40.0, 4, 3), ("lost", None): (None, 7.0, 1, 1)}


def drivers(spark, work, surveys):
    """``surveys``: name -> (domain codes, matrix of one row per response)."""
    rows = [(100_000 * k + i, "e", "p", name, d, x) for k, (name, (domains, m)) in enumerate(surveys.items())
            for i, scores in enumerate(m) for d, x in zip(domains, scores) if x is not None]
    return {(r.questionnaire_url, r.domain_code): tuple(r)[2:] for r in experience_drivers(scored(spark, rows), work).collect()}


def test_driver_weights_equal_a_direct_fit(spark, work):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 101, (60, 3)).astype(float)
    y = np.round(0.5 * x[:, 0] - 0.2 * x[:, 1] + draw.normal(0, 5, 60) + 30, 2)
    domains = ["care", "food", "noise", OUTCOME_DOMAIN]
    incomplete = [[1, 2, None, 3], [1, 2, 3, None]]
    got = drivers(spark, work, {"s": (domains, [*np.column_stack([x, y]).tolist(), *incomplete])})
    fit = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0]
    for i, d in enumerate(domains[:3]):
        assert got["s", d] == pytest.approx((60, x[:, i].mean(), np.corrcoef(x[:, i], y)[0, 1], fit[i + 1]))


def test_driver_weights_are_null_when_not_unique(spark, work):
    both = ["a", "b", OUTCOME_DOMAIN]
    got = drivers(spark, work, {
        "follows": (both, [[1, 2, 5], [2, 4, 1], [3, 6, 4], [9, 18, 2]]),
        "constant": (both, [[1, 7, 5], [2, 7, 1], [3, 7, 4], [9, 7, 2]]),
        "few": (both, [[1, 5, 5], [2, 4, 1]]),
        "flat outcome": (["a", OUTCOME_DOMAIN], [[1, 5], [2, 5], [4, 5]]),
        "no drivers": ([OUTCOME_DOMAIN], [[1], [2]]), "no outcome": (["a"], [[1], [2]])})
    assert {s for s, _ in got} == {"follows", "constant", "few", "flat outcome"}
    assert all(got[s, d][3] is None for s in ("follows", "constant", "few") for d in "ab")
    assert got["constant", "b"][:3] == (4, 7.0, None) and got["constant", "a"][2] is not None
    assert got["flat outcome", "a"] == (3, pytest.approx(7 / 3), None, pytest.approx(0))


PATIENTS = "patient_id string, gender string, birth_date string"


def test_case_mix_adjusts_for_patients(spark, work):
    rows = scored(spark, [(1, "e1", "Patient/young", "s", "d", 90), (2, "e1", "Patient/old", "s", "d", 50), (3, "e2", "Patient/old", "s", "d", 30),
                          (4, "e2", "Patient/gone", "s", "d", 20), (5, "lost", "Patient/old", "s", "d", 0), (6, "e1", "Patient/young", "t", "d", 5)])
    wards = spark.createDataFrame([("e1", "w1"), ("e2", "w2")], "encounter_ref string, ward_ref string")
    patients = spark.createDataFrame([("young", "female", "1995"), ("old", "female", "1950-05-02")], PATIENTS)
    got = {(r.ward_ref, r.questionnaire_url): r for r in case_mix_scores(rows, wards, patients, work).collect()}
    assert {k: (r.n, r.score, r.expected, r.adjusted) for k, r in got.items()} == {
        ("w1", "s"): (2, 70.0, 65.0, 52.5), ("w2", "s"): (2, 25.0, 30.0, 42.5), ("w1", "t"): (1, 5.0, 5.0, 5.0)}
    assert sum(r.n * (r.score - r.expected) for r in got.values() if r.questionnaire_url == "s") == pytest.approx(0)


def release(spark, work, secret="made up for the test", k=2):
    fact = spark.createDataFrame(
        [(i, f"Patient/{p}", "s|1.0", "q1", n, 50, t) for i, p, n, t in [
            (1, "a", 1, DAY), (1, "a", 2, DAY), (2, "b", 1, DAY), (3, "a", 1, DAY), (4, "c", 1, DAY), (5, "c", 1, DAY), (6, "d", 1, None),
            (7, "e", 1, dt.datetime(2023, 12, 31, 23, 30)), (8, "nobody", 1, DAY), (9, "other", 1, DAY)]],
        "res_id long, patient_ref string, questionnaire_ref string, item_linkid string, answer_ordinal long, numeric_value int, authored_ts timestamp")
    patients = spark.createDataFrame([("a", "female", "1980"), ("b", "female", "1975-01-01"), ("c", "male", "1930-06"), ("d", "female", "1980"), ("e", "female", "1980")], PATIENTS)
    return deidentified_answers(fact, patients, secret, work, k).collect()


def test_release_withholds_small_groups_and_ids(spark, work):
    rows = release(spark, work)
    # c alone answered twice and is withheld; e's answer is in 2024 in Zurich and joins a and b.
    groups = {(r.year, r.gender, r.age_band) for r in rows}
    assert groups == {(2024, "female", "40-49"), (2024, "unknown", "unknown")}
    assert len(rows) == 7 and len({r.response_key for r in rows}) == 6
    assert set(rows[0].asDict()) == {"response_key", "questionnaire_url", "item_linkid", "answer_ordinal", "year", "gender", "age_band", "numeric_value"}
    assert not {r.response_key for r in rows} & {r.response_key for r in release(spark, work + "2", "another secret")}
    assert {r.age_band for r in release(spark, work + "3", k=1)} == {"40-49", "90+", "unknown"}
    with pytest.raises(ValueError):
        release(spark, work, secret="")


def test_files_by_name_hold_the_rows_in_rank_order(spark, work):
    values = ["nreq-q10", "nreq-q2", "Nreq", "é", "z", None, ""]
    rows = spark.createDataFrame([(v, i % 9, i) for i in range(400) for v in values], "a string, b int, c int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_export(rows, ["a", "b"], f"{work}/out", f"{work}/tmp")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = sorted(n for n in os.listdir(f"{work}/out") if re.match(r"part-.*parquet$", n))
    assert len(names) > 1
    got = [tuple(r) for n in names for r in spark.read.parquet(f"{work}/out/{n}").collect()]
    expected = sorted(((v, i % 9, i) for i in range(400) for v in values), key=lambda r: (r[0] is None, (r[0] or "").encode(), *r[1:]))
    assert got == [(i + 1, *r) for i, r in enumerate(expected)]
