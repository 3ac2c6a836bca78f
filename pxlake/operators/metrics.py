"""Experience metrics over the scored answer fact.

Scores are means of ``numeric_value`` and are always kept per survey, so the
0-100 Likert scale and the 0-10 recommendation scale never mix.  A month is
the year and month of the authored time in a reporting zone (default
Europe/Zurich).  Joins of the answer fact to large tables (encounters,
patients) are made after a first aggregation to the join key, so the large
side shuffled is the pre-aggregated one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pxlake.functions.refs import canonical_url
from pxlake.functions.times import month_in_zone, partial_date_start, utc_date, whole_years
from pxlake.operators.definitions import item_domains
from pxlake.operators.joins import broadcast_if_small
from pxlake.sources.store import Store

REPORTING_ZONE = "Europe/Zurich"
NPS_LINK_ID = "ppnq-q9"


def scored_answers(fact: DataFrame, domains: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Fact rows with a score and a time, joined to their item's domain.

    ``domains`` is (questionnaire_url, link_id, domain_code), one row per
    item; answers of unknown items drop.
    """
    d = broadcast_if_small(domains.select(
        F.col("questionnaire_url"), F.col("link_id").alias("item_linkid"), "domain_code"))
    base = (fact.filter(F.col("numeric_value").isNotNull() & F.col("authored_ts").isNotNull())
            .withColumn("questionnaire_url", canonical_url(F.col("questionnaire_ref"))))
    return (base.join(d, ["questionnaire_url", "item_linkid"], "inner")
            .withColumn("month", month_in_zone(F.col("authored_ts"), zone)))


def scored_from_store(store: Store, fact: DataFrame) -> DataFrame:
    return scored_answers(fact, item_domains(store))


def _mean(col: str = "numeric_value"):
    return F.avg(F.col(col)).cast("double")


def domain_trend(scored: DataFrame) -> DataFrame:
    """Mean score and answer count per survey, month and domain."""
    return (scored.groupBy("questionnaire_url", "month", "domain_code")
            .agg(_mean().alias("score"), F.count("*").alias("n")))


def domain_scorecard(trend: DataFrame) -> DataFrame:
    """Latest month per survey and domain against the previous month with data."""
    w = Window.partitionBy("questionnaire_url", "domain_code").orderBy(F.col("month").desc())
    ranked = trend.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    agg = ranked.groupBy("questionnaire_url", "domain_code").agg(
        F.max(F.when(F.col("_r") == 1, F.col("month"))).alias("latest_month"),
        F.max(F.when(F.col("_r") == 1, F.col("score"))).alias("score"),
        F.max(F.when(F.col("_r") == 2, F.col("score"))).alias("previous_score"))
    change = F.col("score") - F.col("previous_score")
    return (agg.withColumn("change", change)
            .withColumn("label", F.when(F.col("change") >= 1, "up")
                        .when(F.col("change") <= -1, "down").otherwise("stable")))


def nps_score(fact: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Monthly Net Promoter Score: % scoring 9-10 minus % scoring 0-6."""
    s = (fact.filter((F.col("item_linkid") == NPS_LINK_ID) & (F.col("answer_ordinal") == 1)
                     & F.col("numeric_value").isNotNull() & F.col("authored_ts").isNotNull())
         .withColumn("month", month_in_zone(F.col("authored_ts"), zone)))
    monthly = s.groupBy("month").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("numeric_value").between(9, 10)).alias("promoters"),
        F.count_if(F.col("numeric_value").between(0, 6)).alias("detractors"))
    monthly = monthly.withColumn(
        "nps", (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("n")).cast("double"))
    # The monthly table has one row per month, so the unpartitioned window is small.
    w = Window.partitionBy(F.lit(1)).orderBy("month")
    return monthly.withColumn("change", F.col("nps") - F.lag("nps").over(w)) \
        .select("month", "n", "promoters", "detractors", "nps", "change")


def theme_scores(scored: DataFrame, themes: DataFrame) -> DataFrame:
    """Monthly scores per reporting theme through the item-to-theme table."""
    t = broadcast_if_small(themes.select("questionnaire_url", F.col("link_id").alias("item_linkid"),
                                         "theme").distinct())
    return (scored.join(t, ["questionnaire_url", "item_linkid"], "inner")
            .groupBy("questionnaire_url", "month", "theme")
            .agg(_mean().alias("score"), F.count("*").alias("n")))


def practitioner_scores(scored: DataFrame) -> DataFrame:
    """Domain scores per practitioner named as the response's author.

    Partial aggregation absorbs a practitioner who authors a large share of
    responses; the distinct response count is planned by Spark as a two-step
    aggregation keyed by (group, res_id), which spreads that practitioner too.
    """
    return (scored.filter(F.col("clinician_ref").isNotNull())
            .groupBy("clinician_ref", "questionnaire_url", "domain_code")
            .agg(_mean().alias("score"), F.count("*").alias("n"),
                 F.count_distinct("res_id").alias("responses")))


def _partial(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(F.sum("numeric_value").alias("_sum"),
                                     F.count("*").alias("_n"))


def _finish(partial: DataFrame, keys: list[str]) -> DataFrame:
    return (partial.groupBy(*keys)
            .agg((F.sum("_sum") / F.sum("_n")).cast("double").alias("score"),
                 F.sum("_n").cast("long").alias("n")))


def ward_scores(scored: DataFrame, wards: DataFrame) -> DataFrame:
    """Domain scores per ward of the response's encounter (NULL ward when unknown)."""
    keys = ["encounter_ref", "questionnaire_url", "domain_code"]
    part = _partial(scored, keys)
    joined = part.join(wards, "encounter_ref", "left")
    return _finish(joined, ["ward_ref", "questionnaire_url", "domain_code"])


def age_band_scores(scored: DataFrame, patients: DataFrame) -> DataFrame:
    """Domain scores of patients under 40 at response time against older ones."""
    s = scored.withColumn("_on", utc_date(F.col("authored_ts")))
    part = _partial(s, ["patient_ref", "_on", "questionnaire_url", "domain_code"])
    p = patients.select(F.concat(F.lit("Patient/"), F.col("patient_id")).alias("patient_ref"),
                        partial_date_start(F.col("birth_date")).alias("_born"))
    joined = part.join(p, "patient_ref", "left")
    age = whole_years(F.col("_born"), F.col("_on"))
    band = (F.when(F.col("_born").isNull(), "unknown")
            .when(age < 40, "under_40").otherwise("40_plus"))
    return _finish(joined.withColumn("band", band), ["questionnaire_url", "band", "domain_code"])


def domain_score_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per survey and domain (rank error <= n/accuracy)."""
    return (scored.groupBy("questionnaire_url", "domain_code")
            .agg(F.percentile_approx(F.col("numeric_value").cast("double"),
                                     [0.5, 0.9], accuracy).alias("_q"),
                 F.count("*").alias("n"))
            .select("questionnaire_url", "domain_code", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), "n"))


def respondent_count_approx(context: DataFrame, zone: str = REPORTING_ZONE,
                            lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct responding patients per survey and month.

    HyperLogLog sketches (relative error about 1%); small groups stay in the
    sketch's exact coupon mode, so counts below a few hundred are exact.
    """
    c = (context.filter(F.col("authored_ts").isNotNull() & F.col("patient_ref").isNotNull())
         .withColumn("questionnaire_url", canonical_url(F.col("questionnaire_ref")))
         .withColumn("month", month_in_zone(F.col("authored_ts"), zone)))
    return (c.groupBy("questionnaire_url", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("patient_ref"), lg_config_k))
                 .cast("long").alias("respondents"),
                 F.count("*").alias("responses")))


def response_completion_rate(completeness: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Share of responses per survey and month that answer every required item.

    ``completeness`` is one row per response of a current questionnaire with
    authored_ts and n_missing.
    """
    c = (completeness.filter(F.col("authored_ts").isNotNull())
         .withColumn("month", month_in_zone(F.col("authored_ts"), zone)))
    return (c.groupBy("questionnaire_url", "month")
            .agg(F.count("*").alias("responses"),
                 F.count_if(F.col("n_missing") == 0).alias("complete"))
            .withColumn("rate", (F.lit(100.0) * F.col("complete") / F.col("responses"))
                        .cast("double")))


def survey_response_rate(stays: DataFrame, context: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Share of finished stays with a response, and the usual delay in days, per month of the end and ward.

    ``stays`` is (encounter_ref, ward_ref, ended_at).  A stay counts once however many responses it has; its
    delay runs to the earliest and is left out of the mean when no response has a time.
    """
    first = (context.filter(F.col("encounter_ref").isNotNull()).groupBy("encounter_ref")
             .agg(F.min("authored_ts").alias("_first"), F.lit(True).alias("_answered")))
    days = (F.unix_micros("_first") - F.unix_micros("ended_at")) / F.lit(86_400_000_000.0)
    return (stays.join(first, "encounter_ref", "left").withColumn("month", month_in_zone(F.col("ended_at"), zone))
            .groupBy("month", "ward_ref")
            .agg(F.count("*").alias("stays"), F.count("_answered").alias("responded"), F.avg(days).alias("mean_delay_days"))
            .select("month", "ward_ref", "stays", "responded",
                    (F.lit(100.0) * F.col("responded") / F.col("stays")).alias("rate"), "mean_delay_days"))


def sliced_scores(scored: DataFrame, wards: DataFrame, conditions: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None,
                  ward_ref: str | None = None, practitioner_ref: str | None = None,
                  condition_code: str | None = None) -> DataFrame:
    """Scores of a selection of answers, cut by month, ward, therapist and condition.

    The arguments choose the answers.  ``slice_by`` names the cut (``all`` for
    none) and ``slice_value`` the month, ward, practitioner or condition code;
    a null value means unknown.  Each slice drills down from survey to domain
    to item; ``level`` names the depth.  Surveys have scales of their own, so
    no row mixes them.  A patient with several conditions counts once in each
    of them, and once in every other slice.

    ``wards`` is (encounter_ref, ward_ref), ``conditions`` distinct
    (patient_ref, condition_code).
    """
    s = scored
    if start is not None:
        s = s.filter(utc_date(F.col("authored_ts")) >= F.lit(start))
    if end is not None:
        s = s.filter(utc_date(F.col("authored_ts")) <= F.lit(end))
    if practitioner_ref is not None:
        s = s.filter(F.col("clinician_ref") == practitioner_ref)
    if condition_code is not None:
        s = s.join(conditions.filter(F.col("condition_code") == condition_code), "patient_ref",
                   "left_semi")
    if ward_ref is not None:
        s = s.join(wards.filter(F.col("ward_ref") == ward_ref), "encounter_ref", "left_semi")
    keys = ["questionnaire_url", "domain_code", "item_linkid"]
    # Wards and conditions come as lists, so that an answer stays one row until it is cut and is computed once.
    # The lists are hashed: a merge join would sort all answers, which spills them to disk.
    of_encounter = wards.groupBy("encounter_ref").agg(F.collect_list(F.struct("ward_ref")).alias("_wards"))
    of_patient = conditions.groupBy("patient_ref").agg(F.collect_list("condition_code").alias("_codes"))
    placed = (s.select("encounter_ref", "patient_ref", "clinician_ref", "month", *keys, "numeric_value")
              .join(of_encounter.hint("shuffle_hash"), "encounter_ref", "left")
              .join(of_patient.hint("shuffle_hash"), "patient_ref", "left"))

    def cut(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("slice_by"), value.cast("string").alias("slice_value"))

    unknown = F.array(F.struct(F.lit(None).cast("string").alias("ward_ref")))
    by_ward = F.flatten(F.transform(F.coalesce("_wards", unknown), lambda w: F.array(
        cut("all", F.lit(None)), cut("month", F.col("month")), cut("ward", w["ward_ref"]), cut("therapist", F.col("clinician_ref")))))
    by_condition = F.transform(F.coalesce("_codes", F.array().cast("array<string>")), lambda c: cut("condition", c))
    columns = ["slice_by", "slice_value", *keys]
    g = (placed.select(F.inline(F.concat(by_ward, by_condition)), *keys, "numeric_value")
         .groupingSets([columns[:3], columns[:4], columns], *columns)
         .agg((F.sum("numeric_value") / F.count("*")).cast("double").alias("score"),
              F.count("*").alias("n"), F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "item").when(F.col("_g") == 1, "domain").otherwise("survey")
    return g.select("slice_by", "slice_value", level.alias("level"), *keys, "score", "n")


def patient_response_history(scored: DataFrame, work_path: str) -> DataFrame:
    """Per patient, survey and domain: each response's score and the change since the previous one.

    One patient may hold a large share of all responses, so the time order is
    not a window per patient.  Responses get global positions in (patient,
    survey, domain, time, response) order - a range-partitioned sort, which
    splits a busy patient over many tasks - and each row meets its
    predecessor through an equi-join on position, a unique key.  The
    numbered rows are written under ``work_path`` so retried tasks see the
    same positions.
    """
    from pxlake.operators.bundles import global_positions
    keys = ["patient_ref", "questionnaire_url", "domain_code"]
    per_response = (scored.filter(F.col("patient_ref").isNotNull())
                    .groupBy(*keys, "res_id")
                    .agg(F.max("authored_ts").alias("authored_ts"), _mean().alias("score"),
                         F.count("*").alias("n")))
    order = [F.col(k).asc() for k in keys] + [F.col("authored_ts").asc(), F.col("res_id").asc()]
    numbered = global_positions(per_response, order, work_path)
    previous = numbered.select((F.col("position") + 1).alias("position"),
                               *[F.col(k).alias("_p_" + k) for k in keys],
                               F.col("score").alias("_p_score"))
    joined = numbered.join(previous, "position", "left")
    same_group = F.lit(True)
    for k in keys:
        same_group = same_group & F.col(k).eqNullSafe(F.col("_p_" + k))
    prev_score = F.when(same_group, F.col("_p_score"))
    return joined.select(*keys, "res_id", "authored_ts", "score", "n",
                         prev_score.alias("previous_score"),
                         (F.col("score") - prev_score).alias("change"))
