"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table sets (and the small ``odd`` set with nulls and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pxlake.session import build_session
from pxlake.sources.store import store_from_frames


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("pxlake")
    session = build_session("local[4]", app_name="pxlake-tests", shuffle_partitions=8,
                            extra={"pxlake.workspace": str(work / "workspace")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


T0 = dt.datetime(2024, 1, 1)

REGISTRY = ("res_id bigint, res_type string, res_ver bigint, res_updated timestamp, "
            "res_published timestamp, res_deleted_at timestamp, fhir_id string")
VERSIONS = "res_id bigint, res_ver bigint, res_encoding string, res_text_vc string"


def make_store(spark, resources, versions=None, links=None, forced=None, dates=None):
    """Store from small lists.

    ``resources``: (res_id, res_type, body dict|str|None) or with extra
    fields (res_ver, deleted, fhir_id, updated).  Each gets one JSON version
    unless ``versions`` is given.
    """
    reg_rows, ver_rows = [], []
    for r in resources:
        res_id, res_type, body = r[0], r[1], r[2]
        res_ver = r[3] if len(r) > 3 else 1
        deleted = r[4] if len(r) > 4 else None
        fhir_id = r[5] if len(r) > 5 else str(res_id)
        updated = r[6] if len(r) > 6 else T0
        reg_rows.append((res_id, res_type, res_ver, updated, T0, deleted, fhir_id))
        if versions is None and body is not None:
            text = body if isinstance(body, str) else json.dumps(body)
            ver_rows.append((res_id, res_ver, "JSON", text))
    if versions is not None:
        ver_rows = versions
    frames = {
        "hfj_resource": spark.createDataFrame(reg_rows, REGISTRY),
        "hfj_res_ver": spark.createDataFrame(ver_rows, VERSIONS),
        "hfj_res_link": spark.createDataFrame(
            links or [], "src_resource_id bigint, src_path string, target_resource_id bigint, "
                         "target_resource_type string"),
        "hfj_forced_id": spark.createDataFrame(forced or [], "resource_pid bigint, forced_id string"),
        "hfj_spidx_date": spark.createDataFrame(
            dates or [], "res_id bigint, sp_name string, sp_value_low timestamp, "
                         "sp_value_high timestamp"),
    }
    return store_from_frames(spark, **frames)


LIKERT = {
    "resourceType": "CodeSystem", "url": "http://example.org/fhir/CodeSystem/nreq-likert-3",
    "concept": [
        {"code": "agree", "display": "Agree", "property": [{"code": "ordinalValue", "valueDecimal": 100}]},
        {"code": "neutral", "display": "Unsure", "property": [{"code": "ordinalValue", "valueDecimal": 50}]},
        {"code": "disagree", "display": "Disagree", "property": [{"code": "ordinalValue", "valueDecimal": 0}]},
    ],
}


def coding(code, display=None, system="http://example.org/fhir/CodeSystem/nreq-likert-3"):
    c = {"system": system, "code": code}
    if display is not None:
        c["display"] = display
    return {"valueCoding": c}


def response(items, questionnaire="http://example.org/fhir/Questionnaire/NREQ",
             authored="2024-03-05T10:00:00+01:00", patient="Patient/p1"):
    return {"resourceType": "QuestionnaireResponse", "status": "completed",
            "questionnaire": questionnaire, "subject": {"reference": patient},
            "encounter": {"reference": "Encounter/e1"}, "authored": authored, "item": items}
