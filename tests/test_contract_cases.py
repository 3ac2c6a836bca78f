"""Fixed expected rows for cases that are easy to get wrong."""

import csv

from pyspark.sql import functions as F

from pxlake.functions import json as J
from pxlake.functions.times import parse_fhir_datetime
from pxlake.operators.metrics import nps_score


def test_text_around_json_is_rejected(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} thanks', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"#end"', "", None, "[1,2]", '{"a":']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert sorted(r[0] for r in rows.filter(J.parse("t").isNotNull()).select("i").collect()) == [0, 1, 8]


def test_time_zone_and_fraction_need_their_time(spark):
    texts = ["2024-01-01", "2024-01-01T10:00", "2024-01-01T10:00:05.5+02:00", "2024-01-01+02:00", "2024-01-01T10:00.5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert sorted(r[0] for r in rows.filter(parse_fhir_datetime(F.col("t")).isNotNull()).collect()) == [0, 1, 2]


def test_scores_outside_the_scale_are_neither_promoters_nor_detractors(spark):
    rows = spark.createDataFrame([("ppnq-q9", 1, float(x)) for x in (10, 9, 7, 6, 0, 42, -1)],
                                 "item_linkid string, answer_ordinal int, numeric_value double")
    got = nps_score(rows.withColumn("authored_ts", F.lit("2024-05-05 12:00:00").cast("timestamp"))).first()
    assert (got["n"], got["promoters"], got["detractors"]) == (7, 2, 2)
