"""Questionnaire responses: context, item tree and the scored answer fact.

Response items nest (``item[].item[]``) to any depth.  A StructType cannot
recurse, and a recursive query would add one shuffle-free pass per level
anyway, so the tree is unrolled inside each row: level k is the flattened
``item`` arrays of level k-1, the levels are concatenated (breadth-first
order) and exploded once.  Every per-response step therefore stays within
the row that holds the response and needs no shuffle.  Items nested under an
answer (``answer[].item``) are not part of the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.arrays import explode_input, keep_rows
from pxlake.functions.text import xml_escape
from pxlake.functions.times import parse_fhir_datetime
from pxlake.operators.current import current_parsed, current_resources, live_registry
from pxlake.operators.definitions import concept_dim
from pxlake.operators.joins import broadcast_if_small, keys_repeat
from pxlake.sources.store import Store

# Each level of nested items has an "item" key of its own, in plain letters or with escapes.
ITEM_KEY = r'"item"|\\u00'

CONTEXT_COLUMNS = ["res_id", "res_ver", "qr_id", "res_updated", "authored_ts",
                   "questionnaire_ref", "patient_ref", "encounter_ref", "clinician_ref"]


def _empty_variant_array() -> Column:
    return F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>")


def _children(node: Column) -> Column:
    return F.coalesce(J.get_arr(node, "$.item"), _empty_variant_array())


def responses(store: Store, require_parseable: bool = True) -> DataFrame:
    """Current QuestionnaireResponses with parsed context columns and body ``v``.

    ``levels`` bounds from above how deep the items of the body nest.

    ``require_parseable=False`` keeps unparseable bodies with a NULL ``v``;
    they have no items, so answer-level results are the same without the
    extra filter.
    """
    qr = current_parsed(store, ["QuestionnaireResponse"], require_parseable=require_parseable)
    v = F.col("v")
    return qr.select(
        "res_id", "res_ver", F.col("logical_id").alias("qr_id"), "res_updated", "v",
        F.regexp_count("res_jsonb", F.lit(ITEM_KEY)).alias("levels"),
        J.get_str(v, "$.status").alias("status"),
        J.get_str(v, "$.authored").alias("authored_text"),
        parse_fhir_datetime(J.get_str(v, "$.authored")).alias("authored_ts"),
        J.get_str(v, "$.questionnaire").alias("questionnaire_ref"),
        J.get_str(v, "$.subject.reference").alias("patient_ref"),
        J.get_str(v, "$.encounter.reference").alias("encounter_ref"),
        J.get_str(v, "$.author.reference").alias("clinician_ref"))


def response_context(store: Store) -> DataFrame:
    """One row per current response with authored time and references."""
    return responses(store).select(
        "res_id", "qr_id", "status", "authored_ts", "authored_text", "questionnaire_ref",
        "patient_ref", "encounter_ref", "clinician_ref",
        F.array_size(J.get_arr(F.col("v"), "$.item")).cast("int").alias("item_count"))


def _node_struct(x, path, depth):
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.struct(x.alias("node"), J.get_str(x, "$.linkId").alias("link_id"),
                    path.alias("path"), depth.cast("int").alias("depth"))


def _expand(depth):
    """Lambda mapping a parent node to its children's node structs at ``depth``."""
    def children(p):
        return F.transform(_children(p["node"]), lambda x: _node_struct(
            x, F.concat(p["path"], F.lit("/"), F.coalesce(J.get_str(x, "$.linkId"), F.lit(""))),
            depth))
    return children


def with_item_nodes(df: DataFrame, body: str = "v", levels: str = "levels") -> DataFrame:
    """Add ``nodes``: array<struct<node, link_id, path, depth>> in breadth-first order.

    One ``aggregate`` walks the levels: its state holds every node so far
    and the current frontier; each step replaces the frontier by the
    flattened children of its nodes.  ``levels`` is each row's own bound on
    the number of levels, so items are found at any depth.
    """
    top = F.coalesce(J.get_arr(F.col(body), "$.item"), _empty_variant_array())
    level1 = F.transform(
        top, lambda x: _node_struct(x, F.coalesce(J.get_str(x, "$.linkId"), F.lit("")), 1))
    init = F.struct(level1.alias("all"), level1.alias("frontier"))

    def step(acc, depth):
        # Once a row's tree is exhausted the state passes through unchanged,
        # so the remaining levels cost a size check instead of an array copy.
        nxt = F.flatten(F.transform(acc["frontier"], _expand(depth)))
        grown = F.struct(F.concat(acc["all"], nxt).alias("all"), nxt.alias("frontier"))
        return F.when(F.size(acc["frontier"]) == 0, acc).otherwise(grown)

    walked = F.aggregate(F.sequence(F.lit(2), F.greatest(F.lit(2), F.col(levels))), init, step)
    return df.withColumn("nodes", walked["all"])


def item_tree(store: Store) -> DataFrame:
    """One row per item node of every current response, breadth-first numbered."""
    nodes = with_item_nodes(responses(store, False).select("res_id", "v", "levels"))
    return (nodes.select("res_id", F.posexplode(explode_input(F.col("nodes"))).alias("_pos", "n"))
            .select("res_id", (F.col("_pos") + 1).cast("long").alias("node_pos"),
                    F.col("n.depth").cast("int").alias("depth"),
                    F.col("n.link_id").alias("link_id"), F.col("n.path").alias("path"),
                    F.coalesce(F.array_size(J.get_arr(F.col("n.node"), "$.answer")), F.lit(0))
                    .cast("int").alias("answer_count")))


def _earlier_answers(nodes: Column) -> Column:
    """Per node, the answers of earlier nodes with the same linkId; NULL where no linkId repeats."""
    def count(n: Column) -> Column:
        return F.coalesce(F.array_size(J.get_arr(n["node"], "$.answer")), F.lit(0))

    def earlier(n: Column, i: Column) -> Column:
        return F.aggregate(F.slice(nodes, F.lit(1), i), F.lit(0), lambda total, m: total + F.when(
            m["link_id"].eqNullSafe(n["link_id"]), count(m)).otherwise(0))

    distinct = F.array_distinct(F.transform(nodes, lambda n: n["link_id"]))
    return F.when(F.size(distinct) < F.size(nodes), F.transform(nodes, earlier))


def responses_repeat(store: Store) -> bool:
    """Whether the store may hold a current response more than once, as copies of a registry or version row."""
    own = store.current and store.current(["QuestionnaireResponse"])
    if own is not None:
        return keys_repeat(own.select("res_id", "res_ver"))
    named = [df.select(F.lit(name).alias("table"), "res_id", "res_ver") for name, df in
             [("registry", live_registry(store, ["QuestionnaireResponse"])), ("versions", store.res_ver)]]
    return keys_repeat(named[0].unionByName(named[1]))


def response_answers(resp: DataFrame, link_id: str | None = None) -> DataFrame:
    """One row per answer at any depth of the :func:`responses`, with context, node and answer positions.

    ``answer_ordinal`` numbers the answers of a (response, linkId) by node, then answer position.  It is counted
    within the row that holds the response, so answers are neither shuffled nor sorted for it.

    ``link_id`` keeps the answers of one item; the others are dropped before they become rows.
    """
    resp = with_item_nodes(resp)
    if link_id is not None:
        resp = resp.withColumn("nodes", F.filter("nodes", lambda n: n["link_id"] == link_id))
    resp = resp.withColumn("_earlier", _earlier_answers(F.col("nodes")))
    nodes = resp.select(*CONTEXT_COLUMNS, "_earlier",
                        F.posexplode(explode_input(F.col("nodes"))).alias("_npos", "n"))
    earlier = F.coalesce(F.get("_earlier", F.col("_npos")), F.lit(0))
    return (nodes.select(*CONTEXT_COLUMNS, (F.col("_npos") + 1).cast("long").alias("node_pos"),
                         F.col("n.link_id").alias("item_linkid"), earlier.alias("_before"),
                         F.posexplode(J.get_arr(F.col("n.node"), "$.answer"))
                         .alias("_apos", "ans"))
            .withColumn("answer_pos", (F.col("_apos") + 1).cast("int"))
            .withColumn("answer_ordinal", (F.col("_before") + F.col("answer_pos")).cast("long"))
            .drop("_apos", "_before"))


def answers(store: Store, link_id: str | None = None) -> DataFrame:
    """The numbered answers of every current response, see :func:`response_answers`.

    Where a store holds copies of a response, their answers are numbered together, which takes a window.
    """
    out = response_answers(responses(store, False), link_id)
    if responses_repeat(store):
        w = Window.partitionBy("res_id", "res_ver", "item_linkid").orderBy("node_pos", "answer_pos")
        out = out.withColumn("answer_ordinal", F.row_number().over(w).cast("long"))
    return out


def answer_ordinal(store: Store) -> DataFrame:
    """Answers numbered within (response, linkId) by node, then answer position."""
    return answers(store).select("res_id", F.col("item_linkid").alias("link_id"), "node_pos", "answer_pos",
                                 "answer_ordinal")


def typed_values(a: Column) -> dict[str, Column]:
    """value_* columns holding a value only when its JSON type fits."""
    t_str = J.json_type(a, "$.valueString")
    t_int = J.json_type(a, "$.valueInteger")
    t_dec = J.json_type(a, "$.valueDecimal")
    t_bool = J.json_type(a, "$.valueBoolean")
    t_dt = J.json_type(a, "$.valueDateTime")
    t_date = J.json_type(a, "$.valueDate")

    def text(path: str) -> Column:
        return F.when(J.is_string(J.json_type(a, path)), J.get_str(a, path))

    return {
        "value_string": F.when(J.is_string(t_str), J.get_str(a, "$.valueString")),
        "value_integer": F.when(J.is_integer(t_int),
                                F.try_variant_get(a, "$.valueInteger", "int")),
        "value_decimal": F.when(J.is_number(t_dec),
                                F.try_variant_get(a, "$.valueDecimal", "decimal(38,10)")),
        "value_boolean": F.when(J.is_boolean(t_bool),
                                F.try_variant_get(a, "$.valueBoolean", "boolean")),
        "value_datetime": F.when(J.is_string(t_dt), J.get_str(a, "$.valueDateTime")),
        "value_date": F.when(J.is_string(t_date), J.get_str(a, "$.valueDate")),
        "value_coding_system": text("$.valueCoding.system"),
        "value_code": text("$.valueCoding.code"),
        "own_display": J.get_str(a, "$.valueCoding.display"),
    }


def answer_kind(a: Column) -> Column:
    """First value key present (JSON null counts): coding, string, ... time, else other."""
    kind = F.lit("other")
    for key, label in reversed([("valueCoding", "coding"), ("valueString", "string"),
                                ("valueInteger", "integer"), ("valueDecimal", "decimal"),
                                ("valueBoolean", "boolean"), ("valueDate", "date"),
                                ("valueTime", "time")]):
        kind = F.when(J.has_key(a, f"$.{key}"), F.lit(label)).otherwise(kind)
    return kind


def score_keys(a: Column) -> dict[str, Column]:
    """Which of the keys the score falls back on are present (JSON null counts)."""
    return {"has_integer": J.has_key(a, "$.valueInteger"),
            "has_decimal": J.has_key(a, "$.valueDecimal"),
            "has_boolean": J.has_key(a, "$.valueBoolean")}


def score_from_keys(ordinal: Column, value_integer: Column, value_decimal: Column,
                    value_boolean: Column, has_integer: Column, has_decimal: Column,
                    has_boolean: Column) -> Column:
    """Concept ordinal, else integer, else decimal, else boolean as 1/0 (null gives 0)."""
    dec = "decimal(38,10)"
    return (F.when(ordinal.isNotNull(), ordinal.cast(dec))
            .when(has_integer, value_integer.cast(dec))
            .when(has_decimal, value_decimal.cast(dec))
            .when(has_boolean, F.when(value_boolean, F.lit(1)).otherwise(F.lit(0)).cast(dec)))


def numeric_value(a: Column, ordinal: Column, value_integer: Column, value_decimal: Column,
                  value_boolean: Column) -> Column:
    """Concept ordinal, else integer, else decimal, else boolean as 1/0 (null gives 0)."""
    keys = score_keys(a)
    return score_from_keys(ordinal, value_integer, value_decimal, value_boolean,
                           keys["has_integer"], keys["has_decimal"], keys["has_boolean"])


FACT_COLUMNS = ["res_id", "qr_id", "res_updated", "authored_ts", "questionnaire_ref",
                "patient_ref", "encounter_ref", "clinician_ref", "item_linkid", "answer_ordinal",
                "value_string", "value_integer", "value_decimal", "value_boolean",
                "value_datetime", "value_date", "value_coding_system", "value_code",
                "value_display", "answer_kind", "numeric_value", "answer_json"]


def concept_lookup(store: Store, newest_only: bool = True) -> DataFrame:
    """(system, code) -> display and ordinal, broadcast when provably small."""
    cd = concept_dim(store, newest_only=newest_only).select(
        F.col("system").alias("_cs_system"), F.col("code").alias("_cs_code"),
        F.col("display").alias("_cs_display"), F.col("ordinal").alias("_cs_ordinal"))
    return broadcast_if_small(cd)


def score_answers(a: DataFrame, concepts: DataFrame) -> DataFrame:
    """Typed values, kind, concept lookup and score for exploded answers ``ans``."""
    ans = F.col("ans")
    typed = typed_values(ans)
    scored = a.select("*", *[c.alias(n) for n, c in typed.items()],
                      answer_kind(ans).alias("answer_kind"))
    joined = scored.join(concepts, (scored["value_coding_system"] == concepts["_cs_system"])
                         & (scored["value_code"] == concepts["_cs_code"]), "left")
    return (joined
            .withColumn("value_display", F.coalesce(F.col("own_display"), F.col("_cs_display")))
            .withColumn("numeric_value", numeric_value(
                ans, F.col("_cs_ordinal"), F.col("value_integer"), F.col("value_decimal"),
                F.col("value_boolean")))
            .withColumn("answer_json", F.to_json(ans)))


def answer_fact(store: Store, newest_concepts: bool = True,
                keep_internal: bool = False, link_id: str | None = None) -> DataFrame:
    """The scored answer fact: one row per answer of every current response."""
    fact = score_answers(answers(store, link_id), concept_lookup(store, newest_concepts))
    if keep_internal:
        return fact
    return fact.select(*FACT_COLUMNS)


def flat_answer_fact(store: Store) -> DataFrame:
    """Answers of top-level items only, with the raw concept ordinal; no numbering."""
    resp = responses(store, False)
    top = resp.select("res_id", "qr_id", "authored_ts", "patient_ref", "encounter_ref",
                      "clinician_ref", "questionnaire_ref",
                      F.explode(J.get_arr(F.col("v"), "$.item")).alias("item"))
    a = top.select("*", F.explode(J.get_arr(F.col("item"), "$.answer")).alias("ans"))
    scored = score_answers(a, concept_lookup(store))
    return scored.select(
        F.col("qr_id").alias("response_id"), "authored_ts", "patient_ref", "encounter_ref",
        "clinician_ref", "questionnaire_ref",
        J.get_str(F.col("item"), "$.linkId").alias("question_id"),
        F.col("value_coding_system").alias("answer_system"),
        F.col("value_code").alias("answer_code"),
        F.col("value_display").alias("answer_display"),
        F.col("_cs_ordinal").alias("ordinal_value"),
        F.col("value_string").alias("answer_text"), "answer_kind", "numeric_value")


def bad_answer_values(store: Store) -> DataFrame:
    """Answers whose value does not fit its declared type, one row per bad key."""
    a = answer_fact(store, keep_internal=True)
    ans = F.col("ans")

    def check(key: str, ok) -> Column:
        t = J.json_type(ans, f"$.{key}")
        bad = t.isNotNull() & ~F.coalesce(ok(t), F.lit(False))
        return F.when(bad, F.struct(F.lit(key).alias("value_key"),
                                    F.to_json(J.get_var(ans, f"$.{key}")).alias("raw_value")))

    int_ok = lambda t: J.is_integer(t) & F.try_variant_get(ans, "$.valueInteger", "int").isNotNull()
    checks = F.array(check("valueInteger", int_ok),
                     check("valueDecimal", J.is_number),
                     check("valueBoolean", lambda t: J.is_boolean(t) | (t == F.lit("VOID"))),
                     check("valueCoding", J.is_object))
    return (a.select("res_id", "item_linkid", "answer_ordinal",
                     F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("b"))
            .select("res_id", "item_linkid", "answer_ordinal", "b.value_key", "b.raw_value"))


def answer_kind_mix(fact: DataFrame) -> DataFrame:
    """Answers per survey, item and answer kind, with responses and scored answers.

    Shows where an item receives values of another kind than its design
    expects (a Likert item answered with text, a score given as a string)
    before those answers drop out of the scores.  Partial aggregation keeps
    a busy item from loading one task.
    """
    return (fact.groupBy("questionnaire_ref", "item_linkid", "answer_kind")
            .agg(F.count("*").alias("n"), F.count_distinct("res_id").alias("responses"),
                 F.count("numeric_value").alias("scored")))


def unmatched_codes(store: Store) -> DataFrame:
    """Coded answers whose (system, code) match no concept, counted per pair."""
    fact = answer_fact(store, keep_internal=True).filter(F.col("answer_kind") == "coding")
    concepts = broadcast_if_small(concept_dim(store).select(
        F.col("system").alias("_cs_system"), F.col("code").alias("_cs_code")).distinct())
    unmatched = fact.join(concepts, (fact["value_coding_system"] == concepts["_cs_system"])
                          & (fact["value_code"] == concepts["_cs_code"]), "left_anti")
    return (unmatched.groupBy("value_coding_system", "value_code")
            .agg(F.count("*").alias("n"), F.count_distinct("res_id").alias("responses")))


def response_completeness(store: Store, required: DataFrame,
                          questionnaire_urls: DataFrame) -> DataFrame:
    """Per current response of a current questionnaire: missing required linkIds.

    ``required`` is (questionnaire_url, link_id) and ``questionnaire_urls``
    (questionnaire_url); both are small and broadcast after a size check.
    Present linkIds (items with at least one answer, any depth) are read
    inside each response row, so the response side is never shuffled.
    """
    from pxlake.functions.refs import canonical_url
    req = required.groupBy("questionnaire_url").agg(
        F.array_sort(F.collect_set("link_id")).alias("required"))
    urls = questionnaire_urls.select("questionnaire_url").distinct().join(
        req, "questionnaire_url", "left")
    resp = with_item_nodes(responses(store).select("res_id", "authored_ts",
                                                   "questionnaire_ref", "v", "levels"))
    present = F.transform(
        F.filter(F.col("nodes"), lambda n: F.coalesce(
            F.array_size(J.get_arr(n["node"], "$.answer")), F.lit(0)) > 0),
        lambda n: n["link_id"])
    resp = resp.select("res_id", "authored_ts",
                       canonical_url(F.col("questionnaire_ref")).alias("questionnaire_url"),
                       present.alias("present"))
    joined = resp.join(broadcast_if_small(urls), "questionnaire_url", "inner")
    missing = F.array_sort(F.array_except(
        F.coalesce(F.col("required"), F.array().cast("array<string>")), F.col("present")))
    return (joined.select("res_id", "questionnaire_url", "authored_ts", missing.alias("missing"))
            .withColumn("n_missing", F.size("missing").cast("int")))


def missing_answers(store: Store, required: DataFrame, questionnaire_urls: DataFrame) -> DataFrame:
    """Responses with required items left unanswered, the missing linkIds sorted."""
    return (response_completeness(store, required, questionnaire_urls)
            .filter(F.col("n_missing") > 0)
            .select("res_id", "questionnaire_url", "missing", "n_missing"))


def response_narrative(store: Store, mode: str = "NREQ") -> DataFrame:
    """XHTML summary per response: 'linkId: value' lines in answer order."""
    resp = with_item_nodes(responses(store, False).select("res_id", "v", "levels"))

    def line(n, a):
        kind = answer_kind(a)
        display = J.get_str(a, "$.valueCoding.display")
        code = J.get_str(a, "$.valueCoding.code")
        text = F.when(J.is_string(J.json_type(a, "$.valueString")),
                      J.get_str(a, "$.valueString"))
        value = (F.when(kind == "coding", F.coalesce(display, code, F.lit("")))
                 .when(kind == "string", F.substring(F.coalesce(text, F.lit("")), 1, 80)))
        return F.when(value.isNotNull(), xml_escape(
            F.concat(F.coalesce(n["link_id"], F.lit("")), F.lit(": "), value)))

    all_answers = F.flatten(F.transform(F.col("nodes"), lambda n: F.transform(
        F.coalesce(J.get_arr(n["node"], "$.answer"), _empty_variant_array()),
        lambda a: F.struct(line(n, a).alias("line")))))
    out = keep_rows(resp.select("res_id", all_answers.alias("_a")), F.size("_a") > 0)
    lines = F.filter(F.transform(F.col("_a"), lambda s: s["line"]), lambda x: x.isNotNull())
    head = F.lit('<div xmlns="http://www.w3.org/1999/xhtml">' + mode.upper() + " QR<br/>")
    return out.select("res_id", F.concat(head, F.array_join(lines, "<br/>"),
                                         F.lit("</div>")).alias("div"))


def unparseable_responses(store: Store) -> DataFrame:
    """Current response bodies that are not valid JSON, for quarantine."""
    cur = current_resources(store, ["QuestionnaireResponse"])
    return (cur.filter(J.parse(F.col("res_jsonb")).isNull())
            .select("res_id", F.lit("body is not parseable JSON").alias("reason"),
                    F.col("res_jsonb").alias("body")))
