"""Each stage of the corpus pipeline on small and odd rows."""

import corpus_pipeline
from pxlake.llm.scratch import written
from tests.llm.conftest import SCHEMA, prose


def test_stages(spark, no_documents):
    texts = [prose(s, 400) for s in range(30)]
    # A made-up credential.
    texts += [texts[0] + " tail", texts[1], None, "", "short", texts[2].replace(" ", " ### "), prose(77, 500) + ' token = "abcd1234efgh"']
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "", 0, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), "stage")
        kept.append(docs)
    ids = [sorted(r[0] for r in d.select("doc_id").collect()) for d in kept]
    assert all(d.columns == columns for d in kept[:4])
    assert ids[0] == sorted([*range(32), 3, 36])
    assert len(ids[1]) == 31 and len(set(ids[1]) & {0, 30}) == 1 and len(set(ids[1]) & {1, 31}) == 1
    assert ids[2] == ids[1]
    assert "abcd1234efgh" not in kept[2].filter("doc_id = 36").first()["text"]
    assert set(ids[3]) <= set(ids[2]) and set(ids[4]) == set(ids[3])
    empty = no_documents
    for _, stage in corpus_pipeline.STAGES:
        empty = written(stage(spark, empty, ""), "stage")
    assert empty.count() == 0


def test_columns_of_the_documents_survive(spark):
    texts = [prose(s, 300) for s in range(6)] + [prose(0, 300)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality string, _key string, row int, Times int"
    rows = [(None if i == 2 else i, t, "en", "a", 1, "own", "own key", 7, 8) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], schema)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert {tuple(r)[5:] for r in docs.collect()} == {("own", "own key", 7, 8)}
    assert docs.select("text").distinct().count() == 6
