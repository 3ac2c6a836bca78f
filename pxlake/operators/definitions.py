"""Survey definitions: Questionnaires, CodeSystems and ValueSets as dimensions.

All of them come from current resources.  Lookups that must pick one
definition per canonical URL keep the newest live one (greatest
(res_updated, res_id)), so a definition uploaded twice does not multiply
the answers joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.operators.current import current_definitions, current_parsed
from pxlake.sources.store import Store

NREQ_URL = "http://example.org/fhir/Questionnaire/NREQ"
NREQ_ITEMS_SYSTEM = "http://example.org/fhir/CodeSystem/nreq-items"
DOMAIN_SYSTEM = "http://example.org/fhir/CodeSystem/prem-paris-domain"
LIKERT_URL = "http://example.org/fhir/CodeSystem/nreq-likert-3"
ORDINAL_EXTENSION = "http://hl7.org/fhir/StructureDefinition/ordinalValue"

# Item types that take an answer (display and group items do not).
ANSWERABLE_TYPES = ["choice", "string", "text", "integer", "boolean", "decimal",
                    "date", "dateTime", "time"]


def link_number(link_id):
    """Integer formed by all digits of a linkId; NULL when it has none."""
    digits = F.regexp_replace(link_id, r"\D", "")
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def questionnaire_dim(store: Store) -> DataFrame:
    """One metadata row per current Questionnaire with a parseable body."""
    q = current_parsed(store, ["Questionnaire"], few=True)
    v = F.col("v")
    return q.select(
        "res_id", "logical_id", "res_updated", "res_published", "res_ver",
        J.get_str(v, "$.url").alias("url"),
        J.get_str(v, "$.version").alias("version"),
        J.get_str(v, "$.name").alias("name"),
        J.get_str(v, "$.title").alias("title"),
        J.get_str(v, "$.status").alias("status"),
        J.get_str(v, "$.date").alias("authored_date"),
        J.get_str(v, "$.publisher").alias("publisher"),
        F.array_size(J.get_arr(v, "$.item")).cast("int").alias("item_count"),
        F.col("res_jsonb").alias("resource"))


def _items_of(q: DataFrame) -> DataFrame:
    v = F.col("v")
    return (q.select(
        "res_id", "res_updated",
        J.get_str(v, "$.url").alias("questionnaire_url"),
        J.get_str(v, "$.version").alias("questionnaire_version"),
        J.get_str(F.get(J.get_arr(v, "$.identifier"), 0), "$.value")
        .alias("questionnaire_identifier"),
        F.posexplode(J.get_arr(v, "$.item")).alias("_pos", "item"))
        .select(
            "res_id", "res_updated", "questionnaire_url", "questionnaire_version",
            "questionnaire_identifier",
            (F.col("_pos") + 1).cast("int").alias("item_pos"),
            J.get_str(F.col("item"), "$.linkId").alias("link_id"),
            J.get_str(F.col("item"), "$.text").alias("questionnaire_text"),
            J.get_str(F.col("item"), "$.type").alias("item_type"),
            F.try_variant_get(F.col("item"), "$.required", "boolean").alias("required"),
            J.get_str(F.col("item"), "$.answerValueSet").alias("answer_valueset"),
            J.get_arr(F.col("item"), "$.code").alias("codes")))


ITEM_COLUMNS = ["res_id", "questionnaire_url", "questionnaire_version",
                "questionnaire_identifier", "item_pos", "link_id", "questionnaire_text",
                "item_type", "required", "answer_valueset"]


def questionnaire_items_full(store: Store, newest_only: bool = False) -> DataFrame:
    """Top-level items with their code arrays, for every current Questionnaire."""
    q = current_definitions(store, ["Questionnaire"], newest_only=newest_only)
    return _items_of(q)


def questionnaire_items(store: Store) -> DataFrame:
    """Top-level items of every current Questionnaire."""
    return questionnaire_items_full(store).select(*ITEM_COLUMNS)


def answerable_items(store: Store) -> DataFrame:
    """Items whose type takes an answer (exact, case-sensitive type names)."""
    return (questionnaire_items(store)
            .filter(F.col("item_type").isin(ANSWERABLE_TYPES))
            .select("res_id", "item_pos", "link_id", "item_type"))


def natural_item_order(store: Store) -> DataFrame:
    """Items ranked per Questionnaire by the number in their linkId, then linkId."""
    items = questionnaire_items(store)
    w = Window.partitionBy("res_id").orderBy(
        link_number(F.col("link_id")).asc_nulls_last(), F.col("link_id").asc_nulls_last(),
        F.col("item_pos"))
    return items.select("res_id", "link_id", "item_pos",
                        F.row_number().over(w).cast("int").alias("item_rank"))


def valueset_systems(store: Store) -> DataFrame:
    """One row per compose.include element of each current ValueSet."""
    vs = current_parsed(store, ["ValueSet"], few=True)
    return (vs.select(J.get_str(F.col("v"), "$.url").alias("valueset_url"),
                      F.explode(J.get_arr(F.col("v"), "$.compose.include")).alias("inc"))
            .select("valueset_url", J.get_str(F.col("inc"), "$.system").alias("system_url")))


def item_codesystem_link(store: Store) -> DataFrame:
    """Each item's answer value set resolved to the code systems it includes."""
    items = questionnaire_items(store)
    vs = valueset_systems(store)
    return (items.join(vs, items["answer_valueset"] == vs["valueset_url"], "left")
            .select("questionnaire_url", "link_id", "answer_valueset",
                    F.col("system_url").alias("codesystem_fk")))


def _max_code(codes, system: str):
    picked = F.transform(F.filter(codes, lambda c: J.get_str(c, "$.system") == F.lit(system)),
                         lambda c: J.get_str(c, "$.code"))
    return F.array_max(picked)


def item_dim(store: Store, url: str = NREQ_URL,
             items_system: str = NREQ_ITEMS_SYSTEM) -> DataFrame:
    """Answerable items of one Questionnaire with item code, domain and answer system."""
    q = (current_definitions(store, ["Questionnaire"])
         .filter(F.col("url") == url))
    items = (_items_of(q)
             .filter(F.col("item_type").isin(ANSWERABLE_TYPES))
             .withColumn("item_code", _max_code(F.col("codes"), items_system))
             .withColumn("domain_code", _max_code(F.col("codes"), DOMAIN_SYSTEM)))
    vs = valueset_systems(store).distinct()
    joined = (items.join(vs, items["answer_valueset"] == vs["valueset_url"], "left")
              .withColumn("codesystem_fk", F.col("system_url"))
              .dropDuplicates(["link_id", "codesystem_fk", "item_pos"]))
    w = Window.partitionBy("questionnaire_url").orderBy(
        link_number(F.col("link_id")).asc_nulls_last(), F.col("link_id").asc_nulls_last(),
        F.col("codesystem_fk").asc_nulls_first())
    return joined.select(
        "questionnaire_url", "questionnaire_version", "questionnaire_identifier", "link_id",
        "questionnaire_text", "item_type", "answer_valueset", "item_code", "domain_code",
        "codesystem_fk", F.row_number().over(w).cast("int").alias("rank"))


def item_domains(store: Store) -> DataFrame:
    """One row per (questionnaire_url, link_id) of every current Questionnaire URL
    (newest definition per URL) with its care-domain code."""
    items = (questionnaire_items_full(store, newest_only=True)
             .filter(F.col("item_type").isin(ANSWERABLE_TYPES))
             .withColumn("domain_code", _max_code(F.col("codes"), DOMAIN_SYSTEM)))
    return (items.groupBy("questionnaire_url", "link_id")
            .agg(F.max("domain_code").alias("domain_code")))


def required_items(store: Store) -> DataFrame:
    """Required linkIds of the newest Questionnaire per URL."""
    return (questionnaire_items_full(store, newest_only=True)
            .filter(F.col("required") == F.lit(True))
            .select("questionnaire_url", "link_id").distinct())


def current_questionnaire_urls(store: Store) -> DataFrame:
    """Distinct canonical URLs of current Questionnaires."""
    return (current_definitions(store, ["Questionnaire"])
            .select(F.col("url").alias("questionnaire_url")).distinct())


def concept_dim(store: Store, newest_only: bool = True) -> DataFrame:
    """One row per top-level concept of each CodeSystem with its ordinal.

    The ordinal is valueDecimal of the first property coded 'ordinalValue',
    else of the first ordinalValue extension.  ``newest_only=False`` keeps
    every loaded copy of a CodeSystem, as a store without deduplication does.
    """
    cs = current_definitions(store, ["CodeSystem"], newest_only=newest_only)
    c = F.col("concept")
    prop = J.first_match(J.get_arr(c, "$.property"),
                         lambda p: J.get_str(p, "$.code") == F.lit("ordinalValue"))
    ext = J.first_match(J.get_arr(c, "$.extension"),
                        lambda e: J.get_str(e, "$.url") == F.lit(ORDINAL_EXTENSION))
    ordinal = F.coalesce(F.try_variant_get(prop, "$.valueDecimal", "decimal(38,10)"),
                         F.try_variant_get(ext, "$.valueDecimal", "decimal(38,10)"))
    return (cs.select(F.col("url").alias("system"),
                      F.explode(J.get_arr(F.col("v"), "$.concept")).alias("concept"))
            .select("system", J.get_str(c, "$.code").alias("code"),
                    J.get_str(c, "$.display").alias("display"), ordinal.alias("ordinal")))


def likert_dim(store: Store, url: str = LIKERT_URL) -> DataFrame:
    """The answer scale of one CodeSystem: code, label, integer ordinal, highest first."""
    cs = current_definitions(store, ["CodeSystem"]).filter(F.col("url") == url)
    c = F.col("concept")
    rows = (cs.select("url", F.explode(J.get_arr(F.col("v"), "$.concept")).alias("concept"))
            .select("url", J.get_str(c, "$.code").alias("likert_code"),
                    J.get_str(c, "$.display").alias("likert_label"),
                    F.explode_outer(F.filter(J.get_arr(c, "$.property"),
                                             lambda p: J.get_str(p, "$.code")
                                             == F.lit("ordinalValue"))).alias("p"))
            .withColumn("ordinal_value",
                        F.round(F.try_variant_get(F.col("p"), "$.valueDecimal",
                                                  "decimal(38,10)")).try_cast("int")))
    w = Window.partitionBy("url").orderBy(F.col("ordinal_value").desc_nulls_first(),
                                          F.col("likert_code").asc_nulls_last())
    return rows.select("url", "likert_code", "likert_label", "ordinal_value",
                       F.row_number().over(w).cast("int").alias("rank"))
