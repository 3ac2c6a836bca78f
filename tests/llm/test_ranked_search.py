"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from pxlake.llm import ranked_search as R

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, queries, best):
    texts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = Counter(w for _, c in texts for w in c)
    n_docs, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    out = []
    for item, text in queries:
        scores = []
        for doc, counts in texts:
            m = 100 - 50 + (50 * counts.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (1_000_000_000 * counts[w] // (1000 * counts[w] + 20 * m))
                        for w in set(TERM.findall((text or "").translate(LOWER))) if counts[w])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(scores, key=lambda x: x[:3])[:best])]
    return sorted(out, key=str)


def corpus(seed, n):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(200)] + ["Ärzte", "ärzte", "ABC", "abc", "x_y", "3.5", "漢字", "it's"]
    return [" ".join(words[int(draw.random() ** 3 * len(words))] for _ in range(draw.randrange(1, 80))) for _ in range(n)]


def check(spark, docs, queries, best=7):
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(5)
    q = spark.createDataFrame([(*r, 1) for r in queries], "item_id long, text string, rank int").repartition(2)
    got = R.ranked(d, q, best)
    assert dict(got.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, queries, best)


def test_ranking_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(R, "DOCUMENTS_AT_ONCE", 30)
    monkeypatch.setattr(R, "QUERIES_AT_ONCE", 9)
    docs = list(enumerate(corpus(1, 700))) + [(1000 + i, "the same w1 w2 text") for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, "--- ..."), (None, "no id w1 w2"), (5, "w1 repeated id"), (2003, "w1 " * 40_000)]
    queries = list(enumerate(corpus(2, 20))) + [(100, None), (101, "?"), (102, "nowhere"), (None, "w1 w2"), (103, "the SAME w1 w1")]
    check(spark, docs, queries)


def test_few_documents_and_no_queries(spark):
    check(spark, [(1, "one"), (2, "two")], [(1, "one two"), (2, "")])
    check(spark, [(1, "one")], [])
    check(spark, [], [(1, "one")])


def test_reading_stops_early_without_losing_ties():
    draw = np.random.default_rng(4)
    n, n_terms = 20_000, 6
    term, doc = np.repeat(np.arange(n_terms), n), np.tile(np.arange(n), n_terms)
    impact = np.floor(draw.pareto(1.5, n * n_terms) * 100).astype(np.int64)
    impact[(doc % 100 == 7)] = 5000
    lists = R.Lists(term, doc, impact, n_terms)
    total = np.bincount(doc, impact).astype(np.int64)
    for query in (np.arange(n_terms), np.array([2, 4]), np.array([3])):
        scores = np.bincount(doc[np.isin(term, query)], impact[np.isin(term, query)]).astype(np.int64)
        found, got = lists.best(query, 50, 0)
        kth = np.sort(scores)[-50]
        assert set(np.flatnonzero(scores >= kth)) <= set(found.tolist())
        assert (scores[found] == got).all()
    assert total.max() > 0
