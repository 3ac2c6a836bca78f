"""Comment analytics, deep items, bundles and streams, with fixed expected rows from small made-up stores."""

import json
import unicodedata

from tests.conftest import T0, coding, make_store, response
from pxlake.operators import bundles as B
from pxlake.operators import comments as C
from pxlake.operators import encounters as E
from pxlake.operators.current import current_resources
from pxlake.operators import responses as R

FACT = "res_id long, item_linkid string, answer_ordinal long, answer_kind string, value_string string, authored_ts timestamp"


def comments_of(spark, *texts):
    return spark.createDataFrame([(i, None if i == 2 else "q", 1, "string", t, T0) for i, t in enumerate(texts)], FACT)


def test_words_and_phrases_skip_stop_words(spark):
    fact = comments_of(spark, "The nurse was kind", "kind NURSE, kind nurse!", " ", None)
    stop = spark.createDataFrame([("The",), ("was",), ("was",), (None,)], "word string")
    got = [tuple(r) for r in C.keyword_counts(fact, stop).collect()]
    assert got == [(1, "kind", 1, 3), (2, "nurse", 1, 3), (3, "kind nurse", 2, 2), (4, "nurse kind", 2, 1)]


def test_tags_sum_every_matching_word(spark):
    fact = comments_of(spark, "Kind, kind but late", "nothing here", "late", "!!")
    lexicon = spark.createDataFrame([("kind", 1.0, "staff"), ("KIND", 0.5, None), ("late", -1.0, "time")], "term string, weight double, tag string")
    got = {r.res_id: (r.score, r.sentiment, r.tags) for r in C.comment_tags(fact, lexicon).collect()}
    assert got == {0: (2.0, "Positive", ["staff", "time"]), 1: (0.0, "Neutral", []),
                   2: (-1.0, "Negative", ["time"]), 3: (0.0, "Neutral", [])}


def test_tagging_comments_reads_the_answers_once(spark, tmp_path):
    comments_of(spark, "Kind", "late").write.parquet(f"{tmp_path}/fact")
    lexicon = spark.createDataFrame([("kind", 1.0, "staff")], "term string, weight double, tag string")
    tags = C.comment_tags(spark.read.parquet(f"{tmp_path}/fact"), lexicon)
    assert tags._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_items_are_found_at_any_depth(spark):
    item = {"linkId": "deep", "answer": [{"valueInteger": 7}]}
    for _ in range(39):
        item = {"linkId": "g", "item": [item]}
    body = json.dumps(response([item]))
    escaped = body.replace('"item"', '"\\u0069tem"')
    store = make_store(spark, [(1, "QuestionnaireResponse", body), (2, "QuestionnaireResponse", escaped)])
    assert sorted((r.res_id, r.item_linkid, r.value_integer) for r in R.answer_fact(store).collect()) == [(1, "deep", 7), (2, "deep", 7)]
    assert R.item_tree(store).agg({"depth": "max"}).first()[0] == 40


def test_code_that_is_a_number_is_no_text(spark):
    store = make_store(spark, [(1, "QuestionnaireResponse", response([{"linkId": "a", "answer": [coding(5), coding("5")]}]))])
    assert sorted((r.answer_ordinal, r.value_code) for r in R.answer_fact(store).collect()) == [(1, None), (2, "5")]


def test_broken_bodies_stay_out_of_bundles_and_edges(spark, tmp_path):
    condition = {"resourceType": "Condition", "subject": {"reference": "Patient/2"}}
    store = make_store(spark, [(1, "Condition", condition), (2, "Patient", '{"resourceType":'), (3, "Condition", {**condition, "subject": {"reference": "Patient/4"}}), (4, "Patient", {"resourceType": "Patient"})])
    edges, rejects = E.resource_links(E.resolve_references(store, f"{tmp_path}/references"))
    assert [(r.src_resource_id, r.target_resource_id) for r in edges.collect()] == [(3, 4)]
    assert [r.src_resource_id for r in rejects.collect()] == [1]

    rows = B.materialize(B.batch_bundle_sink(current_resources(store), "x", 3, f"{tmp_path}/positions"), f"{tmp_path}/rows")
    B.write_batch_bundles(rows, f"{tmp_path}/bundles").collect()
    files = sorted((tmp_path / "bundles").rglob("*.json"))
    assert [len(json.loads(f.read_text())["entry"]) for f in files] == [2, 1]
    assert [r.res_id for r in B.broken_bodies(rows).collect()] == [2]
