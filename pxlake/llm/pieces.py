"""Tokenization of whole texts through the pieces that a tokenizer never joins.

Both kinds of tokenizer handled here first cut a text into words and then encode each
word by itself.  A space that follows a visible character always starts a new word, so a
text may be cut in front of every such space and the parts encoded separately: the ids are
those of the whole text.  Most parts are common words, so each worker keeps the ids of
parts it has seen and passes only new ones to the ``tokenizers`` library, in batches of a
bounded number of bytes.  Tokenizers of any other kind get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

# Bytes of text in one call of the library, and parts remembered by one worker.
BATCH_BYTES = 256 * 1024
MEMO_PARTS = 1_000_000
# Longer parts are encoded each time they occur, so the memory of the memo is bounded.
MEMO_PART_CHARS = 64

SENTENCE_MARKS = ".,;:!?"
# Byte-level vocabularies write a byte without a printable Latin-1 character as one of the characters
# from U+0100 on, in byte order: 0 to 32, 127 to 160 and 173.
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
BYTE_SPACE = chr(BYTE_CHARS[32])

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def cuts_at_spaces(config: dict) -> bool:
    """Whether a tokenizer file's own word splitting separates a word from the space before the next."""
    pre = config.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", []) if pre.get("type") == "Sequence" else [pre]
    if not steps or any(s.get("add_prefix_space") for s in steps):
        return False
    first = steps[0]
    if first.get("type") == "ByteLevel":
        return bool(first.get("use_regex")) and config.get("normalizer") is None
    # Words are the matches of a pattern in which no alternative matches white space.
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return (first.get("type") == "Split" and first.get("behavior") == "Removed"
            and bool(first.get("invert")) and pattern.endswith(r"[^\s\p{L}\p{N}]+"))


def batches_by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Lists of texts of about ``limit`` bytes together; a longer text stands alone."""
    batch: list[str] = []
    size = 0
    for text in texts:
        n = len(text) * 2
        if batch and size + n > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += n
    if batch:
        yield batch


class PieceEncoder:
    """Ids or token counts of whole texts, as the tokenizer file gives them without added tokens."""

    def __init__(self, path: str, memo_parts: int = MEMO_PARTS):
        self.memo_parts = memo_parts
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.by_parts = cuts_at_spaces(config)
        self.keeps_spaces = config.get("normalizer") is None
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A part's ids (little-endian, 4 bytes each) and their number; parts stand without their leading space.
        self.ids_of: dict[str, bytes] = {}
        self.count_of: dict[str, int] = {}

    def _encode(self, texts: list[str], want_ids: bool) -> Iterator[bytes | int]:
        for batch in batches_by_bytes(texts):
            for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                yield pack(f"<{len(ids := e.ids)}I", *ids) if want_ids else len(e)

    def _encode_parts(self, parts: Iterable[str], want_ids: bool) -> dict[str, bytes | int]:
        """Values of parts that follow a space.

        A word of Latin-1 letters, with or without sentence marks after it, is one word (and one run of
        marks) to the tokenizer, so it goes to the tokenizer's model at once; other parts take the full way.
        """
        out, others, model = {}, [], self.tokenizer.model
        for part in parts:
            word = part.rstrip(SENTENCE_MARKS)
            if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                word_chars = word if self.keeps_spaces else word.lower()
                if not word.isascii():
                    word_chars = word_chars.encode().decode("latin-1").translate(BYTE_CHARS)
                tokens = model.tokenize(BYTE_SPACE + word_chars if self.keeps_spaces else word_chars)
                if len(word) < len(part):
                    tokens += model.tokenize(part[len(word):])
                out[part] = pack(f"<{len(tokens)}I", *[t.id for t in tokens]) if want_ids else len(tokens)
            else:
                others.append(part)
        out.update(zip(others, self._encode([" " + x for x in others], want_ids), strict=True))
        return out

    def _values(self, text: str, memo: dict, want_ids: bool) -> list:
        """Values of the parts of a text, in order."""
        first, *rest = _CUT.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")
        new = set(rest).difference(memo)
        if len(memo) + len(new) > self.memo_parts:
            memo.clear()
            new = set(rest)
        found = self._encode_parts(new, want_ids)
        memo.update(found)
        values = [*self._encode([first], want_ids), *map(memo.__getitem__, rest)]
        for part in found:
            if len(part) > MEMO_PART_CHARS:
                del memo[part]
        return values

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        return b"".join(self._values(text, self.ids_of, True) if self.by_parts else self._encode([text], True))

    def count(self, text: str | None) -> int:
        """Number of tokens of the whole text; 0 for null."""
        if not text:
            return 0
        return sum(self._values(text, self.count_of, False) if self.by_parts else self._encode([text], False))


@lru_cache(maxsize=4)
def encoder(path: str, memo_parts: int = MEMO_PARTS) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; its memory of parts lasts from task to task."""
    return PieceEncoder(path, memo_parts)
