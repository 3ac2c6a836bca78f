"""Open-question answers from a caller-supplied text model, with validation and retries.

The model is any picklable callable taking a pandas DataFrame of prompts
(columns file_name, line_no, encounter_ref, prompt, attempt) and returning a pandas Series
of reply texts.  It runs on the executors through ``mapInPandas`` (Arrow
batches).  After each round the replies are stored and validated; only the
rejected prompts are sent again, up to ``max_attempts`` rounds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.operators import validation as V
from pxlake.operators.header import PPNQ_LINK_IDS

REPLY_SCHEMA = "file_name string, line_no int, encounter_ref string, attempt int, content string"


def _call_model(model: Callable[[pd.DataFrame], pd.Series]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            try:
                replies = model(pdf)
                content = pd.Series(replies, index=pdf.index).astype("object")
            except Exception as exc:  # a failed call is a rejected reply, not a failed job
                content = pd.Series([f"model error: {exc}"] * len(pdf), index=pdf.index)
            yield pd.DataFrame({"file_name": pdf["file_name"], "line_no": pdf["line_no"],
                                "encounter_ref": pdf["encounter_ref"], "attempt": pdf["attempt"], "content": content})
    return run


def run_model_answers(prompts: DataFrame, model: Callable[[pd.DataFrame], pd.Series],
                      work_dir: str, max_attempts: int = 3) -> DataFrame:
    """One row per prompt: final attempt, acceptance, reason, answer count and ppnq-q9 code."""
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    spark = prompts.sparkSession
    pending = prompts.select("file_name", "line_no", "encounter_ref", "prompt")
    rounds = []
    for attempt in range(1, max_attempts + 1):
        ask = pending.withColumn("attempt", F.lit(attempt).cast("int"))
        replies = ask.select("file_name", "line_no", "encounter_ref", "prompt",
                             "attempt").mapInPandas(_call_model(model), REPLY_SCHEMA)
        path = f"{work_dir}/round_{attempt}"
        replies.write.mode("overwrite").parquet(path)
        # The reply's id holds its header row and text, so both pass through the
        # check and need no join afterwards.
        stored = spark.read.parquet(path).withColumn(
            "reply_id", F.struct("file_name", "line_no", "content"))
        result = V.validate_replies(stored).select("reply_id.*", "*").drop("reply_id", "kept")
        vpath = f"{work_dir}/validated_{attempt}"
        result.write.mode("overwrite").parquet(vpath)
        result = spark.read.parquet(vpath)
        rounds.append(result)
        rejected = result.filter(~F.col("accepted")).select("file_name", "line_no")
        if rejected.limit(1).count() == 0:
            break
        pending = pending.join(rejected, ["file_name", "line_no"], "left_semi")
    allr = rounds[0]
    for r in rounds[1:]:
        allr = allr.unionByName(r)
    last = (allr.groupBy("file_name", "line_no")
            .agg(F.max_by(F.struct("encounter_ref", "attempt", "accepted", "reason",
                                   "answer_count", "q9_code", "content"), F.col("attempt")).alias("r")))
    return last.select("file_name", "line_no", "r.encounter_ref", F.col("r.attempt").alias("attempts"),
                       F.col("r.accepted").alias("accepted"), F.col("r.reason").alias("reason"),
                       F.col("r.answer_count").alias("answer_count"),
                       F.col("r.q9_code").alias("q9_code"), F.col("r.content").alias("content"))


def accepted_model_answers(results: DataFrame) -> DataFrame:
    """One row per answer of the accepted replies of :func:`run_model_answers`."""
    replies = results.select(F.struct("file_name", "line_no").alias("reply_id"), "encounter_ref",
                             F.col("attempts").alias("attempt"), "content")
    return V.accepted_answers(V.validate_replies(replies)).select("reply_id.*", "*").drop("reply_id")


class template_model:
    """Offline stand-in for a text model: answers every prompt from templates.

    Useful for dry runs; the score is a hash of the prompt and seed.
    """

    def __init__(self, seed: int = 42):
        self.seed = seed

    def __call__(self, pdf: pd.DataFrame) -> pd.Series:
        import hashlib
        out = []
        for prompt in pdf["prompt"]:
            h = int(hashlib.md5(f"{self.seed}|{prompt}".encode("utf-8")).hexdigest()[:8], 16)
            answers = []
            for link in PPNQ_LINK_IDS:
                if link == "ppnq-q9":
                    answers.append({"linkId": link, "valueCoding": {
                        "system": V.NPS_SYSTEM, "code": str(h % 11), "display": str(h % 11)}})
                else:
                    answers.append({"linkId": link, "valueString": f"Answer to {link}."})
            out.append(json.dumps({"answers": answers}))
        return pd.Series(out)
