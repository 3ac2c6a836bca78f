"""Validation of text-model replies for the open-question survey.

Each reply is checked inside its own row with array functions: a model reply
is bounded by the model's output length, so the per-entry work (first entry
per linkId, kept entries, missing ids) needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.arrays import explode_input
from pxlake.operators.header import PPNQ_LINK_IDS

NPS_SYSTEM = "http://example.org/fhir/CodeSystem/nps-scale"
NPS_LINK_ID = "ppnq-q9"


def _entries(content: Column) -> Column:
    """Entries as structs (pos, link_id, e, is_obj) of an answers object, else NULL."""
    v = J.parse(content)
    is_obj = J.is_object_value(v)
    arr = F.when(is_obj, J.get_arr(v, "$.answers"))
    return F.transform(arr, lambda e, i: F.struct(
        (i + 1).cast("int").alias("pos"), J.get_str(e, "$.linkId").alias("link_id"),
        e.alias("e"), J.is_object_value(e).alias("is_obj")))


def _first_per_link(entries: Column) -> Column:
    cand = F.filter(entries, lambda x: x["is_obj"] & x["link_id"].isNotNull())
    cand = F.transform(cand, lambda x, j: F.struct(x["pos"].alias("pos"),
                                                   x["link_id"].alias("link_id"),
                                                   x["e"].alias("e"), (j + 1).alias("j")))
    ids = F.transform(cand, lambda x: x["link_id"])
    return F.filter(cand, lambda x: F.array_position(ids, x["link_id"]) == x["j"])


def _kind(e: Column) -> Column:
    return (F.when(J.is_string(J.json_type(e, "$.valueString")), "string")
            .when(J.is_object_value(e, "$.valueCoding"), "coding")
            .otherwise("none"))


def clamp_code(raw: Column) -> Column:
    """Integer text of any length (white space and sign allowed) clamped to 0..10, else '7'."""
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    digits = F.regexp_replace(s, r"^[+-]?0*", "")
    return (F.when(~F.coalesce(s.rlike(r"^[+-]?[0-9]+$"), F.lit(False)), "7")
            .when(s.startswith("-") | (digits == ""), "0")
            .when(F.length(digits) > 1, "10").otherwise(digits))


def reply_entries(replies: DataFrame) -> DataFrame:
    """Replies with ``entries`` (NULL when not an answers object) and first/kept entries."""
    df = replies.withColumn("entries", _entries(F.col("content")))
    df = df.withColumn("first", _first_per_link(F.col("entries")))
    return df.withColumn("kept", F.filter(F.col("first"), lambda x: _kind(x["e"]) != "none"))


def first_answer_per_link(replies: DataFrame) -> DataFrame:
    """The first entry per linkId of each answers reply, and what value it holds."""
    # Replies that are not answers objects have NULL ``first`` and give no rows.
    return (reply_entries(replies)
            .select("reply_id", F.explode(explode_input(F.col("first"))).alias("x"))
            .select("reply_id", F.col("x.link_id").alias("link_id"),
                    F.col("x.pos").alias("entry_pos"), _kind(F.col("x.e")).alias("kind")))


def validate_replies(replies: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One row per reply: accepted or rejected with a reason, answer count, ppnq-q9 code."""
    required = required or PPNQ_LINK_IDS
    df = reply_entries(replies)
    kept_ids = F.transform(F.col("kept"), lambda x: x["link_id"])
    missing = F.array_sort(F.array_except(F.array(*[F.lit(x) for x in required]), kept_ids))
    q9 = F.get(F.filter(F.col("kept"), lambda x: x["link_id"] == F.lit(NPS_LINK_ID)), 0)
    q9_kind = _kind(q9["e"])
    q9_code = (F.when(q9_kind == "string", J.get_str(q9["e"], "$.valueString"))
               .when(q9_kind == "coding", clamp_code(J.get_str(q9["e"], "$.valueCoding.code"))))
    reason = (F.when(F.col("entries").isNull(), "not an answers object")
              .when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", "))))
    return df.select(
        "reply_id", "encounter_ref", "attempt", reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.size("kept"), F.lit(0)).cast("int").alias("answer_count"),
        F.when(reason.isNull(), q9_code).alias("q9_code"), "kept")


def model_reply_validation(replies: DataFrame) -> DataFrame:
    return validate_replies(replies).drop("kept")


def accepted_answers(validated: DataFrame) -> DataFrame:
    """One row per kept entry of accepted replies; coding system defaults to nps-scale.

    Rows are chosen by exploding NULL for rejected replies rather than by a
    filter: a filter on ``accepted`` would be pushed below the projection
    and evaluate the whole validation inside the predicate again.
    """
    a = validated.select("reply_id", "encounter_ref",
                         F.explode(F.when(F.col("accepted"), F.col("kept"))).alias("x"))
    e = F.col("x.e")
    kind = _kind(e)
    is_q9 = F.col("x.link_id") == NPS_LINK_ID
    code = J.get_str(e, "$.valueCoding.code")
    code = F.when(is_q9 & (kind == "coding"), clamp_code(code)).otherwise(code)
    display = F.when(is_q9 & (kind == "coding"), code).otherwise(
        F.coalesce(J.get_str(e, "$.valueCoding.display"), code))
    system = F.when(is_q9 & (kind == "coding"), F.lit(NPS_SYSTEM)).otherwise(
        F.coalesce(J.get_str(e, "$.valueCoding.system"), F.lit(NPS_SYSTEM)))
    return a.select(
        "reply_id", "encounter_ref", F.col("x.link_id").alias("link_id"), kind.alias("kind"),
        F.when(kind == "string", J.get_str(e, "$.valueString")).alias("value_string"),
        F.when(kind == "coding", system).alias("value_system"),
        F.when(kind == "coding", code).alias("value_code"),
        F.when(kind == "coding", display).alias("value_display"))


def rejected_replies(validated: DataFrame, replies: DataFrame) -> DataFrame:
    """Rejected replies with their reason and raw content, for quarantine."""
    rej = validated.select("reply_id", F.explode(F.when(~F.col("accepted"), F.array("reason")))
                           .alias("reason"))
    return rej.join(replies.select("reply_id", "encounter_ref", "attempt", "content"), "reply_id")


def clamp_nps(validated: DataFrame) -> DataFrame:
    """Coded ppnq-q9 entries of accepted replies, forced into the 0-10 scale."""
    # kept holds at most one entry per linkId, so this yields at most one row per reply.
    coded_q9 = F.filter(F.col("kept"), lambda x: (x["link_id"] == F.lit(NPS_LINK_ID))
                        & (_kind(x["e"]) == "coding"))
    a = validated.select("reply_id", F.explode(F.when(F.col("accepted"), coded_q9)).alias("x"))
    raw = J.get_str(F.col("x.e"), "$.valueCoding.code")
    code = clamp_code(raw)
    return a.select("reply_id", raw.alias("raw_code"), code.alias("code"),
                    code.alias("display"), F.lit(NPS_SYSTEM).alias("system"))
