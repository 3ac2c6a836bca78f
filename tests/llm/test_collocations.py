"""Collocations against a plain count of all phrases."""

import random
import re
import uuid
from collections import Counter, defaultdict

from pxlake.llm import collocations as C


def plain(rows, support, longest, best):
    f, n = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        covered = {p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * b >= 80 * counts[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def check(spark, rows, support=4, longest=4, best=50, parts=7):
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "n int, lang string, text string, a int").repartition(parts)
    got = C.collocations(docs, support, longest, best)
    assert dict(got.dtypes) == {"lang": "string", "phrase": "string"} | dict.fromkeys(("rank", "a", "l", "r", "n", "score"), "bigint")
    expected = plain(rows, support, longest, best)
    assert sorted(map(tuple, got.collect())) == expected
    assert bool(expected) == bool(rows)


def texts(seed, n):
    draw = random.Random(seed)
    words = ["New", "york", "city", "hall", "the", "of", "é", "漢字", "a b", "x\x1cy", "3", "A", "a"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ". ", ",", "\n", "\x0b", "!? ", " ; "]
    return ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(n)]


def test_all_phrases_are_found(spark, monkeypatch):
    monkeypatch.setattr(C, "HELD_HASHES", 500)
    monkeypatch.setattr(C, "HELD_PHRASES", 50)
    rows = [(lang, t) for i, lang in enumerate(["en", "de", None, "und"]) for t in texts(i, 60)]
    rows += [("en", None), (None, ""), ("en", " \t. "), ("fr", "only once"), ("en", "one two three four " * 9)] + [("en", "same row here")] * 20
    check(spark, rows)


def test_long_texts_are_cut_without_loss(spark):
    size = C.BLOCK_BYTES
    long = " ".join(texts(5, 9000))
    assert len(long) > 3 * size
    check(spark, [("en", long), ("en", "w" * 2 * size + " tail end" * 9), ("de", "no end mark " * (size // 5))], best=1000)


def test_a_bitmap_that_is_full_costs_time_only(spark, monkeypatch):
    monkeypatch.setattr(C, "BITMAP_BITS", 15)
    check(spark, [("en", t) for t in texts(7, 200)], support=11, longest=3, best=30)


def test_support_in_one_shard_only(spark):
    check(spark, [("en", "rare pair " * 5)] + [("en", "filler")] * 50, support=5, parts=1)


def test_no_documents(spark):
    check(spark, [])


def test_a_phrase_leaves_one_task_as_text(spark, monkeypatch, tmp_path):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([("en", text)] * 12, "lang string, text string").repartition(12)
    folder, plain_map = str(tmp_path), type(docs).mapInArrow

    def counting_map(df, function, schema):
        def counted(batches):
            for batch in function(batches):
                if "phrase string" in schema:
                    with open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as f:
                        f.writelines(p + "\n" for p in batch["phrase"].to_pylist() if " " in p)
                yield batch
        return plain_map(df, counted, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", counting_map)
    phrases = C.phrase_counts(docs, support=12).filter("words > 1").collect()
    assert {r["n"] for r in phrases} == {12}
    spelled = [p for file in tmp_path.iterdir() for p in file.read_text(encoding="utf-8").splitlines()]
    assert sorted(spelled) == sorted(r["phrase"] for r in phrases)
    assert len(spelled) == 49 + 48 + 47
