"""Removal of repeated byte strings against a search over all strings."""

import hashlib
import random

import numpy as np

from pxlake.llm import repeats
from tests.llm.conftest import SCHEMA, odd_texts, prose


def plain(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc in sorted(texts):
        data = texts[doc]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_a_search_over_all_strings(spark, no_documents, monkeypatch):
    draw = random.Random(4)
    passages = [prose(s, 40) for s in range(5)]
    texts = [t for t in odd_texts() if t is None or len(t) < 6000]
    for s in range(120):
        parts = [draw.choice(passages)[draw.randint(0, 60):draw.randint(120, 230)] if draw.random() < 0.5
                 else prose(1000 + 7 * s + k, draw.randint(1, 40)) for k in range(draw.randint(1, 5))]
        texts.append(draw.choice([" ", "", "é"]).join(parts))
    texts += [texts[30], texts[31][3:], "ab" * 300, "c" * 700, "ab" * 120, passages[0][:100], passages[0][:99]]
    rows = [(i, t, None, None, 0, "", 0, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = plain({i: (t or "").encode() for i, t in enumerate(texts)}, 100)
    got = {r[0]: tuple(r)[1:5] for r in repeats.without_repeats(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 3000
    assert repeats.without_repeats(no_documents).count() == 0


def test_long_texts_are_taken_in_parts(monkeypatch):
    data = np.frombuffer(prose(3, 3000).encode(), np.uint8)
    monkeypatch.setattr(repeats, "PART_BYTES", 1000)
    _, _, start, count = repeats.runs(data)
    starts = np.concatenate([np.arange(s, s + c) for s, c in zip(start, count)])
    assert np.array_equal(starts, np.arange(len(data) - 99))


def test_repeated_ids(spark, documents):
    rows = repeats.without_repeats(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert len(r["kept"]) == r["n_bytes"] - r["n_removed"]


def test_many_rows_without_an_id_are_told_apart(spark):
    texts = [f"{i:07d}" + chr(97 + i % 26) * 120 for i in range(25_000)]
    rows = [(None, t) for t in texts] + [(None, texts[0]), (3, texts[1]), (3, texts[1] + "tail"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = repeats.without_repeats(docs).groupBy("doc_id", "n_bytes", "n_removed").count().collect()
    # The first text with a letter keeps one of its 120, the others none; one of two equal texts goes whole.
    count = {tuple(r)[:3]: r[3] for r in got}
    assert sum(count.values()) == len(rows) and count[4, 0, 0] == 1
    assert count[None, 127, 127] == 1 and count[3, 127, 127] == 1 and count[3, 131, 127] == 1
    assert count[None, 127, 119] == 26
