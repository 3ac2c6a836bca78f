"""Token counts, packing and token files against the tokenizers library on whole texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pxlake.llm import packing, token_files
from pxlake.llm.pieces import PieceEncoder
from pxlake.llm.token_counts import count_tokens

BYTE, WORD = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def whole_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids if text else []


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_pieces_give_the_ids_of_whole_texts(path):
    draw, own, library = random.Random(3), PieceEncoder(path), Tokenizer.from_file(path)
    signs = [" ", "  ", "\n", "\t", "a", "B", "é", "1", "'s", "'", "<|endoftext|>", "́", "\x1c", "\x85", "　", "Σ",
             "漢字", "!", " ", "word", "İ", "😀", "\r\n", "µ", "ÿ", ".", ","]
    for _ in range(4000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 14)))
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text), "<u4").tolist() == want, repr(text)
        assert own.count(text) == len(want)


def test_token_counts(documents, no_documents):
    rows = count_tokens(documents, BYTE).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r["n_bytes"] == len((r["text"] or "").encode())
        assert r["n_tokens"] == len(whole_ids(BYTE, r["text"]))
        assert r["over_limit"] == (r["n_tokens"] > 1024)
    assert count_tokens(no_documents, BYTE).count() == 0


def test_packing_places_every_token_once(documents, no_documents):
    rows = packing.pack_pieces(packing.token_pieces(documents, BYTE), group_pieces=20).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    want = Counter()
    for d in documents.collect():
        ids = np.array([*whole_ids(BYTE, d["text"]), 2], "<u4")
        at = 0
        for k, n in enumerate([len(ids) % 1024] * (len(ids) % 1024 > 0) + [1024] * (len(ids) // 1024)):
            want[d["doc_id"], k, at, n, zlib.crc32(ids[at:at + n].tobytes())] += 1
            at += n
    assert Counter(tuple(r)[:5] for r in rows) == want
    assert len(places) <= packing.fewest_sequences(np.array([r["length"] for r in rows]), 1024) + 3
    assert packing.pack_pieces(packing.token_pieces(no_documents, BYTE)).count() == 0


def test_lower_bound_never_exceeds_the_packing():
    draw = np.random.default_rng(5)
    for top in (3, 10, 16):
        for _ in range(60):
            lengths = -np.sort(-draw.integers(1, top + 1, draw.integers(1, 12)))
            assert packing.fewest_sequences(lengths, 16) <= packing.best_fit(lengths, 16)[0].max() + 1
    assert packing.fewest_sequences(np.array([9, 9, 9]), 16) == 3


def test_codes_give_any_token():
    draw = np.random.default_rng(7)
    for ids in ([], [0], [255, 256, 65_535, 65_536, 2**32 - 1], draw.integers(0, 49_408, 3000), draw.integers(0, 200, 700)):
        ids = np.array(ids, "<u4")
        codes = token_files.Codes(token_files.encode_codes(ids))
        assert [codes[i] for i in range(len(codes))] == ids.tolist()
        for _ in range(40):
            a, b = sorted(draw.integers(0, len(ids) + 1, 2).tolist())
            assert codes.slice(a, b).tolist() == ids[a:b].tolist()


def test_token_files_round_trip(spark, documents, no_documents, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "a"), WORD, block_tokens=900)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    at, seen = 0, Counter()
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
        seen[r["doc_id"], r["n_tokens"], r["ids_crc32"]] += 1
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda x: -1 if x is None else x)
    want = Counter()
    for d in documents.collect():
        ids = np.array([*whole_ids(WORD, d["text"]), 2], "<u4")
        want[d["doc_id"], len(ids), zlib.crc32(ids.tobytes())] += 1
    assert seen == want
    token_files.write_token_files(no_documents, str(tmp_path / "b"), WORD)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0
