"""Load reports over the upload and import request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.times import utc_date

JOB_ID_HEADER = r"(?m)^(?i:content-location):[^\r\n]*?_jobId=([0-9A-Fa-f-]+)"
JOB_ID_PHRASE = r"ID: ([0-9A-Fa-f-]+)"
JOB_ID_FIELD = r'"jobId"\s*:\s*"([^"]*)"'


def _issues(v: Column) -> Column:
    """Issue array of a parsed reply body that is an OperationOutcome, else NULL."""
    is_oo = J.is_object_value(v) & (J.get_str(v, "$.resourceType") == "OperationOutcome")
    return F.when(F.coalesce(is_oo, F.lit(False)),
                  F.coalesce(J.get_arr(v, "$.issue"),
                             F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>")))


def outcome_issues(log: DataFrame) -> DataFrame:
    """One row per OperationOutcome issue in reply bodies, with defaults."""
    parsed = log.select("log_id", J.parsed_once(F.col("body")).alias("_v"))
    df = parsed.select("log_id", F.posexplode(_issues(F.col("_v"))).alias("_p", "i"))
    i = F.col("i")
    return df.select(
        "log_id", (F.col("_p") + 1).cast("int").alias("issue_pos"),
        F.coalesce(J.get_str(i, "$.severity"), F.lit("?")).alias("severity"),
        F.coalesce(J.get_str(i, "$.code"), F.lit("?")).alias("code"),
        F.coalesce(J.get_str(i, "$.diagnostics"), J.get_str(i, "$.details.text"), F.lit(""))
        .alias("message"))


def _extract(text: Column, pattern: str) -> Column:
    got = F.regexp_extract(text, pattern, 1)
    return F.when(got != "", got)


def load_status_col(kind: Column, http: Column, exit_code: Column, body: Column) -> Column:
    failed = (F.coalesce(body.rlike(r'(?i)"status"\s*:\s*"FAILED"'), F.lit(False))
              | F.coalesce(F.lower(body).contains("job is in failed state"), F.lit(False)))
    upload = (F.when((exit_code == 0) & http.between(200, 299), "success")
              .when(exit_code == 28, "timeout").otherwise("error"))
    submit = F.when(http == 202, "running").otherwise("error")
    poll = (F.when(http == 202, "running")
            .when(http == 200, F.when(failed, "failed").otherwise("done"))
            .otherwise("error"))
    return (F.when(kind.isin("bundle_upload", "definition_upload"), upload)
            .when(kind == "import_submit", submit)
            .when(kind == "import_poll", poll)
            .otherwise("error"))


def load_status(log: DataFrame) -> DataFrame:
    """Status per request and the import job id found in headers or body."""
    job = F.coalesce(_extract(F.col("headers"), JOB_ID_HEADER),
                     _extract(F.col("body"), JOB_ID_PHRASE),
                     _extract(F.col("body"), JOB_ID_FIELD))
    return log.select("log_id", "kind",
                      load_status_col(F.col("kind"), F.col("http_code"), F.col("exit_code"),
                                      F.col("body")).alias("status"),
                      job.alias("job_id"))


def upload_report(log: DataFrame) -> DataFrame:
    """Per (kind, file): attempts, final status, reported issues, total seconds."""
    sev = lambda i: F.coalesce(J.get_str(i, "$.severity"), F.lit("?"))
    # Each body is parsed once; the issue array is then read twice.
    parsed = log.select("kind", "file_name", "started_at", "log_id", "time_total", "http_code",
                        "exit_code", "body", J.parsed_once(F.col("body")).alias("_v"))
    with_issues = parsed.withColumn("_i", _issues(F.col("_v")))
    issues = F.col("_i")
    df = with_issues.select(
        "kind", "file_name", "started_at", "log_id", "time_total",
        load_status_col(F.col("kind"), F.col("http_code"), F.col("exit_code"), F.col("body"))
        .alias("status"),
        F.coalesce(F.size(issues), F.lit(0)).alias("_issues"),
        F.coalesce(F.size(F.filter(issues, lambda i: sev(i).isin("error", "fatal"))), F.lit(0))
        .alias("_errors"))
    df = df.withColumn("_issues", F.greatest(F.col("_issues"), F.lit(0))) \
           .withColumn("_errors", F.greatest(F.col("_errors"), F.lit(0)))
    return (df.groupBy("kind", "file_name")
            .agg(F.count("*").alias("attempts"),
                 F.max_by(F.col("status"), F.struct("started_at", "log_id")).alias("final_status"),
                 F.sum("_issues").cast("long").alias("issue_count"),
                 F.sum("_errors").cast("long").alias("error_issues"),
                 F.sum("time_total").alias("total_seconds")))


def upload_timing(log: DataFrame) -> DataFrame:
    """Request counts and transfer time statistics per load kind and UTC day."""
    return (log.groupBy("kind", utc_date(F.col("started_at")).alias("day"))
            .agg(F.count("*").alias("requests"),
                 F.count_if(F.col("exit_code") == 28).alias("timeouts"),
                 F.avg("time_total").alias("mean_seconds"),
                 F.max("time_total").alias("max_seconds"),
                 F.sum("size_upload").cast("long").alias("bytes_up")))
