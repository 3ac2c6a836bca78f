"""Which care domains go along most with the overall experience.

The regression needs no response in one place.  Every response adds to the covariances of its scores, which
Spark merges like any other aggregate; what is left to solve is one small system of equations per survey.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pxlake.operators.bundles import materialize
from pxlake.operators.joins import broadcast_if_small

OUTCOME_DOMAIN = "overall-perceived-quality"
# Smallest eigenvalue of the drivers' correlations that still counts as information of its own.
LEAST_EIGENVALUE = 1e-9


def domain_vectors(scored: DataFrame, work_path: str, outcome: str = OUTCOME_DOMAIN) -> DataFrame:
    """(questionnaire_url, drivers, scores): a response's mean per domain, the outcome last.

    ``drivers`` are all other domains in which the survey has scores, in order of their codes.  Responses
    without a score in one of them, or in the outcome, are left out.
    """
    # Written once: the surveys' domains must be known before the responses can be put in order.
    per_domain = materialize(scored.filter(F.col("domain_code").isNotNull()).groupBy("questionnaire_url", "res_id", "domain_code")
                             .agg(F.avg("numeric_value").cast("double").alias("score")), f"{work_path}/domain_scores")
    domains = broadcast_if_small(per_domain.groupBy("questionnaire_url").agg(
        F.array_sort(F.array_remove(F.collect_set("domain_code"), outcome)).alias("drivers")))
    per_response = per_domain.groupBy("questionnaire_url", "res_id").agg(
        F.map_from_entries(F.collect_list(F.struct("domain_code", "score"))).alias("of"))
    in_order = F.transform(F.concat("drivers", F.array(F.lit(outcome))), lambda d: F.col("of")[d])
    return (per_response.join(domains, "questionnaire_url")
            .select("questionnaire_url", "drivers", in_order.alias("scores"))
            .filter((F.size("drivers") > 0) & F.forall("scores", lambda s: s.isNotNull())))


def _fit(surveys: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Correlations and least-squares weights of each survey, from the covariances of its scores."""
    for rows in surveys:
        out = []
        for survey in rows.itertuples():
            size = len(survey.drivers) + 1
            covariance, means = np.zeros((size, size)), np.zeros(size)
            for c in survey.cells:
                covariance[c["i"], c["j"]] = covariance[c["j"], c["i"]] = c["covariance"]
                means[c["i"]] = c["mean"]
            spread = np.sqrt(np.diag(covariance))
            varies = spread > 0
            # Correlations do not depend on the scales of the domains, so one tolerance fits all.
            correlation = covariance / np.where(varies, spread, 1) / np.where(varies, spread, 1)[:, None]
            among, outcome = correlation[:-1, :-1], correlation[:-1, -1]
            unique = varies[:-1].all() and np.linalg.eigvalsh(among)[0] > LEAST_EIGENVALUE
            weights = np.linalg.solve(among, outcome) * spread[-1] / spread[:-1] if unique else [None] * (size - 1)
            for i, domain in enumerate(survey.drivers):
                out.append((survey.questionnaire_url, domain, survey.n, means[i],
                            outcome[i] if varies[i] and varies[-1] else None, weights[i]))
        yield pd.DataFrame(out, columns=["questionnaire_url", "domain_code", "n", "mean_score", "correlation", "weight"])


def experience_drivers(scored: DataFrame, work_path: str, outcome: str = OUTCOME_DOMAIN) -> DataFrame:
    """Per survey and driver: n, mean_score, its correlation with the outcome and its weight in a linear fit.

    The fit explains the outcome by all drivers of the survey together, with an intercept.  Weights are null
    when it is not unique: a driver is constant or follows from others, or there are too few responses.
    """
    numbered = domain_vectors(scored, work_path, outcome).withColumn("i", F.sequence(F.lit(0), F.size("drivers")))
    # Each response gives a few pairs of scores, which are summed up before they leave the task.
    pairs = F.flatten(F.transform("i", lambda i: F.transform(
        F.sequence(i, F.size("drivers")), lambda j: F.struct(
            i.alias("i"), j.alias("j"), F.get("scores", i).alias("x"), F.get("scores", j).alias("y")))))
    cells = (numbered.select("questionnaire_url", "drivers", F.inline(pairs)).groupBy("questionnaire_url", "drivers", "i", "j")
             .agg(F.covar_pop("x", "y").alias("covariance"), F.avg("x").alias("mean"), F.count("*").alias("n")))
    surveys = cells.groupBy("questionnaire_url", "drivers").agg(
        F.max("n").alias("n"), F.collect_list(F.struct("i", "j", "covariance", "mean")).alias("cells"))
    return surveys.mapInPandas(_fit, "questionnaire_url string, domain_code string, n long, mean_score double, "
                                     "correlation double, weight double")
