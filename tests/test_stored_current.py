"""Current bodies kept by type, and syncs that rewrite only what changed."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pxlake import queries as Q
from pxlake.operators.current import current_resources
from pxlake.operators.responses import answer_fact, answers
from pxlake.plans import sync as S
from pxlake.session import apply_runtime_conf
from pxlake.sources.store import load_store
from tests.conftest import T0, coding, make_store, response

EARLIER, LATER = dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)


def bodies(store, types=None):
    return sorted(tuple(r) for r in current_resources(store, types).select("res_id", "res_type", "res_ver", "logical_id", "res_jsonb").collect())


def files(path):
    return {p for p in Path(path).rglob("*.parquet") if "bucket=" in str(p)}


def test_current_table_follows_the_registry(spark, tmp_path):
    path = str(tmp_path)
    row = lambda i, kind, body, updated=EARLIER: (i, kind, body, 1, None, str(i), updated)
    patients = [row(i, "Patient", {"n": i}) for i in range(200)]
    patients[199] = row(199, "Patient", {"n": 199}, T0)
    before = make_store(spark, [*patients, row(500, "Encounter", {"e": 1}), row(501, "Encounter", None)])
    kept = S.refresh_current(before, path)
    assert bodies(kept) == bodies(before) and len(bodies(kept)) == 201
    old = files(path)
    # One body changes, one patient is deleted, one has no body any more, one is new.
    after = make_store(spark, [*patients[4:], row(500, "Encounter", {"e": 1}), (0, "Patient", {"n": "new"}, 2, None, "0", LATER),
                               (1, "Patient", None, 2, LATER, "1", LATER), (2, "Patient", None, 2, None, "2", LATER), patients[3],
                               (900, "Patient", {"n": 900}, 1, None, "900", LATER)])
    kept = S.refresh_current(after, path)
    assert bodies(kept) == bodies(after)
    new = files(path) - old
    assert old <= files(path) and 0 < len(new) <= 5 and not any("Encounter" in str(p) for p in new)
    read = kept.current(["Encounter"]).inputFiles()
    assert read and all("res_type=Encounter" in f for f in read)
    assert kept.current(["Location"]) is None and bodies(kept, ["Location"]) == []


@pytest.mark.parametrize("query", ["response_context", "domain_trend", "questionnaire_dim", "ward_scores"])
def test_queries_give_the_same_rows_from_the_current_table(spark, sf_small, query):
    run = lambda: sorted(map(str, getattr(Q, query)(spark, sf_small).collect()))
    expected = run()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        assert run() == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", ["natural_item_order", "respondent_count_approx", "answer_kind_mix"])
def test_reading_a_store_with_a_large_registry_writes_nothing(spark, sf_small, tmp_path, query):
    workspace = spark.conf.get("pxlake.workspace")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    spark.conf.set("pxlake.workspace", str(tmp_path / "work"))
    try:
        assert getattr(Q, query)(spark, sf_small).count() > 0
        assert not (tmp_path / "work").exists()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("pxlake.workspace", workspace)


def test_a_large_registry_does_not_make_the_join_sort_bodies(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        plan = Q.response_context(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and " Sort " not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sorting_tasks_are_small_unless_the_user_sets_their_size(spark):
    key, own = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.newSession()
    own.conf.unset(key)
    apply_runtime_conf(own)
    assert own.conf.get(key) == "12m"
    own.conf.set(key, "80m")
    apply_runtime_conf(own)
    assert own.conf.get(key) == "80m"


def test_a_small_sync_leaves_other_buckets_alone(spark, sf_small, tmp_path):
    store, state = load_store(spark, sf_small), str(tmp_path)
    S.incremental_sync(store, state)
    old = files(f"{state}/current/data")
    latest = store.resource.agg(F.max("res_updated")).first()[0]
    changed = store.resource.filter(F.col("res_updated") == latest).count()
    S.incremental_sync(store, state)
    assert len(files(f"{state}/current/data") - old) <= changed
    live = S.incremental_extract(store).filter("not deleted").select(*S.SYNCED_COLUMNS)
    assert sorted(map(str, S.synced_table(spark, state).select(*S.SYNCED_COLUMNS).collect())) == sorted(map(str, live.collect()))


def test_answers_read_from_current_bodies_are_numbered_without_a_shuffle(spark):
    def item(*codes, **more):
        return {"linkId": "q1", "answer": [coding(c) for c in codes], **more}

    store = make_store(spark, [(1, "QuestionnaireResponse", response([item("agree", "neutral", item=[item("agree")]), item("disagree")]))])
    expected = [("agree", 1), ("agree", 4), ("disagree", 3), ("neutral", 2)]
    published = S.with_current(store, current_resources(store).localCheckpoint())
    for source in (store, published):
        fact = answer_fact(source).select("value_code", "answer_ordinal")
        assert sorted(tuple(r) for r in fact.collect()) == expected
    plan = answers(published)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan and "Sort" not in plan


def test_answers_of_a_copied_response_are_numbered_together(spark):
    body = json.dumps(response([{"linkId": "q1", "answer": [coding("agree"), coding("neutral")]}]))
    store = make_store(spark, [(1, "QuestionnaireResponse", None)], versions=[(1, 1, "JSON", body)] * 2)
    fact = answer_fact(store).select("value_code", "answer_ordinal")
    assert sorted(tuple(r) for r in fact.collect()) == [("agree", 1), ("agree", 2), ("neutral", 3), ("neutral", 4)]
