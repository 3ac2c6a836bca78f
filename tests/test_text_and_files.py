"""Header CSV parsing, reference and time normalisation, validation, reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pxlake.operators import reports as RP

LINES = "file_name string, line_no int, line string"


def _replies(spark, contents):
    rows = [(i + 1, "Encounter/e", 1, dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(
        rows, "reply_id bigint, encounter_ref string, attempt int, replied_at timestamp, content string")


def test_load_status_and_job_ids(spark):
    rows = [(1, "bundle_upload", 200, 0, None, None), (2, "bundle_upload", 0, 28, None, None),
            (3, "import_poll", 200, 0, None, '{"status" :  "failed"}'),
            (4, "import_poll", 200, 0, "content-location: http://h/$export-poll-status?_jobId=ab-12", "{}"),
            (5, "import_submit", 202, 0, None, "Job ID: 9f-0")]
    df = spark.createDataFrame(rows, "log_id bigint, kind string, http_code int, exit_code int, "
                                     "headers string, body string")
    got = {r.log_id: (r.status, r.job_id) for r in RP.load_status(df).collect()}
    assert got == {1: ("success", None), 2: ("timeout", None), 3: ("failed", None),
                   4: ("done", "ab-12"), 5: ("running", "9f-0")}
