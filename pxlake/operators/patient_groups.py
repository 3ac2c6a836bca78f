"""Scores by the age and gender of patients: fair comparison of wards, and release without identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pxlake.functions.refs import canonical_url
from pxlake.functions.times import partial_date_start, utc_date, whole_years, zone_clock
from pxlake.operators.bundles import materialize
from pxlake.operators.joins import broadcast_if_small

REPORTING_ZONE = "Europe/Zurich"


def with_patient(rows: DataFrame, patients: DataFrame, on: Column) -> DataFrame:
    """``rows`` with ``gender`` and ``age`` (whole years at the date ``on``) of the patient in patient_ref.

    Both are null for an unknown patient, age also without a birth date.
    """
    p = patients.select(F.concat(F.lit("Patient/"), F.col("patient_id")).alias("patient_ref"), "gender",
                        partial_date_start(F.col("birth_date")).alias("_born"))
    return rows.join(p, "patient_ref", "left").withColumn("age", whole_years(F.col("_born"), on)).drop("_born")


def case_mix_scores(scored: DataFrame, wards: DataFrame, patients: DataFrame, work_path: str) -> DataFrame:
    """Mean score per ward and survey, with what its mix of patients leads to expect.

    A patient's expected score is the mean of all answers of the survey by patients of the same gender and
    decade of age.  ``adjusted`` is the survey's mean plus what the ward scores beyond its expected value.
    Answers without a ward are left out from the start.  ``wards`` is (encounter_ref, ward_ref).
    """
    per_stay = (scored.withColumn("_on", utc_date(F.col("authored_ts")))
                .groupBy("encounter_ref", "patient_ref", "_on", "questionnaire_url")
                .agg(F.sum("numeric_value").alias("_sum"), F.count("*").alias("_n"))
                .join(wards.filter(F.col("ward_ref").isNotNull()), "encounter_ref"))
    stratum = ["questionnaire_url", "gender", "decade"]
    sums = [F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")]
    # One row per ward and stratum from here on; the two means below come from these rows.
    cells = materialize(with_patient(per_stay, patients, F.col("_on")).withColumn("decade", F.floor(F.col("age") / 10))
                        .groupBy("ward_ref", *stratum).agg(*sums), f"{work_path}/strata")
    mean = (F.sum("_sum") / F.sum("_n")).cast("double")
    expected = broadcast_if_small(cells.groupBy(*[F.col(c).alias("_" + c) for c in stratum]).agg(mean.alias("_expected")))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in stratum]
    overall = broadcast_if_small(cells.groupBy("questionnaire_url").agg(mean.alias("_overall")))
    per_ward = cells.join(expected, same).groupBy("ward_ref", "questionnaire_url").agg(
        F.sum("_n").alias("n"), mean.alias("score"), (F.sum(F.col("_expected") * F.col("_n")) / F.sum("_n")).alias("expected"))
    adjusted = F.col("score") - F.col("expected") + F.col("_overall")
    return (per_ward.join(overall, "questionnaire_url")
            .select("ward_ref", "questionnaire_url", "n", "score", "expected", adjusted.alias("adjusted")))


def keyed_hash(secret: str, value: Column) -> Column:
    """Hash that cannot be computed, nor checked by trying values, without ``secret``."""
    inner = F.sha2(F.concat(F.lit(secret + ":"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(secret + "."), inner), 256)


def age_band(age: Column) -> Column:
    """'40-49' and so on, '90+' from 90, 'unknown' without an age."""
    low = F.floor(age / 10) * 10
    return (F.when(age >= 90, "90+").when(age >= 0, F.concat_ws("-", low.cast("string"), (low + 9).cast("string")))
            .otherwise("unknown"))


def deidentified_answers(fact: DataFrame, patients: DataFrame, secret: str, work_path: str, k: int = 5,
                         zone: str = REPORTING_ZONE) -> DataFrame:
    """Scored answers for research: no ids, dates or free text, and no group of fewer than ``k`` patients.

    A group shares survey, year, gender and age band.  ``response_key`` holds the answers of a response together
    and depends on ``secret``, which should be new for every release: two releases can then not be linked.
    It says nothing about the patient.  The release is written under ``work_path`` in order of that key, so
    the order of rows does not give away when a response was stored.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    if k < 1:
        raise ValueError(f"k must be 1 or more, got {k}")
    own = fact.filter(F.col("numeric_value").isNotNull() & F.col("authored_ts").isNotNull() & F.col("patient_ref").isNotNull())
    group = ["questionnaire_url", "year", "gender", "age_band"]
    rows = (with_patient(own, patients, utc_date(F.col("authored_ts"))).select(
        keyed_hash(secret, F.col("res_id")).alias("response_key"),
        canonical_url(F.col("questionnaire_ref")).alias("questionnaire_url"), "item_linkid", "answer_ordinal",
        F.year(zone_clock(F.col("authored_ts"), zone)).alias("year"), F.coalesce("gender", F.lit("unknown")).alias("gender"),
        age_band(F.col("age")).alias("age_band"), "numeric_value", "patient_ref"))
    # Patients are named by the same kind of hash while groups are counted; no patient id is written.
    rows = materialize(rows.withColumn("patient_ref", keyed_hash(secret, F.col("patient_ref"))), f"{work_path}/answers")
    large = broadcast_if_small(rows.groupBy(*[F.col(c).alias("_" + c) for c in group])
                               .agg(F.count_distinct("patient_ref").alias("_patients")).filter(F.col("_patients") >= k))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in group]
    released = rows.join(large, same, "left_semi").drop("patient_ref")
    return materialize(released.repartition("response_key").sortWithinPartitions("response_key", "item_linkid", "answer_ordinal"),
                       f"{work_path}/release")
