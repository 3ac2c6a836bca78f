"""Near-duplicate groups against all pairs."""

import random
import re

import pytest

from pxlake.llm import similar
from pxlake.llm.components import components
from tests.llm.conftest import SCHEMA, odd_texts, prose


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = set(zip(*(words[k:] for k in range(4)))) or ({tuple(words)} if words else set())
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and (common := len(sets[i] & sets[j])) and 100 * common >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("rounds", [0, 3])
def test_groups_match_all_pairs(spark, no_documents, monkeypatch, rounds):
    monkeypatch.setattr(similar, "NEAREST_ROUNDS", rounds)
    monkeypatch.setattr(similar, "TILE_SETS", 7)
    draw = random.Random(8)
    texts = odd_texts() + ["One", "a  B\tc", "x y z w", "X y z w"]
    for s in range(40):
        text = prose(s, draw.choice([5, 8, 30, 120, 400, 900])).split()
        for _ in range(draw.choice([0, 1, 2, 9])):
            copy = list(text)
            for _ in range(int(len(copy) * draw.choice([0, 0.01, 0.02, 0.03, 0.04]))):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "words", "here"]) + str(draw.random())
            texts.append(" ".join(copy))
            text = draw.choice([text, copy])
    want = plain(dict(enumerate(texts)))
    docs = spark.createDataFrame([(i, t, None, None, 0, "", 0, 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(docs).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(texts) - 40
    assert similar.similar_groups(no_documents).count() == 0


def test_repeated_ids(documents):
    rows = similar.similar_groups(documents).collect()
    assert len(rows) == documents.count()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 150)]
