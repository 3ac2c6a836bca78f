"""Chat formatting: conversations as training text whose turns can be read back exactly.

Every turn stands between two marks that name its role.  A text may hold such marks itself, and
would then end its turn early or speak for someone else.  So each formatted conversation is read back
by a strict parser and compared with its turns; texts that came back otherwise are escaped, until
all turns are the same.  Escaping adds a backslash to whatever looks like a mark, and reading takes
one away, so texts without marks stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks before and after the text of each role; any other role is named in its mark.
MARKS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("<s>", "</s>")}
OTHER_MARKS = ("<|role:%s|>", "<|end|>")
LEARNED_ROLE = "assistant"

# A conversation is cut into rows between turns: at turn numbers divisible by the first, and after so many characters.
PART_TURNS = 1024
ROW_CHARS = 1 << 24

_MARK = re.compile(r"\[/?INST\]|<</?SYS>>|</?s>|<\|role:[A-Za-z0-9_.~%-]*\|>|<\|end\|>")
# What looks like a mark, with any number of backslashes after its first character.
_LIKE_MARK = re.compile(r"([\[<])(\\*)(?=/?INST\]|</?SYS>>|/?s>|\|role:|\|end\|>)")
_ROLES = {start: (role, end) for role, (start, end) in MARKS.items()}

Turn = tuple[str, str]


def escaped(text: str) -> str:
    return _LIKE_MARK.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _LIKE_MARK.sub(lambda m: m[1] + m[2][1:], text)


def _marks(role: str) -> tuple[str, str]:
    return MARKS.get(role) or (OTHER_MARKS[0] % quote(role, safe=""), OTHER_MARKS[1])


def parsed(text: str) -> Iterator[tuple[str, int, int]]:
    """(role, start, end) of the text of each turn; stops where the grammar is broken.

    A turn is an opening mark, text without marks and the closing mark of the same role; turns follow each
    other without a gap.
    """
    at, marks = 0, _MARK.finditer(text)
    for start, end in zip(marks, marks, strict=False):
        role, closing = _ROLES.get(start[0], (unquote(start[0][7:-2]), OTHER_MARKS[1]))
        is_opening = start[0] in _ROLES or start[0].startswith("<|role:")
        if start.start() != at or not is_opening or end[0] != closing:
            return
        yield role, start.end(), end.start()
        at = end.end()


def formatted(turns: list[Turn]) -> str:
    """The turns (role, text) as one text from which :func:`parsed` and :func:`unescaped` recover them."""
    texts, changed = [text for _, text in turns], set()
    while True:
        out = "".join(start + text + end for text, (start, end) in zip(texts, (_marks(role) for role, _ in turns), strict=True))
        back = [(role, unescaped(out[a:b])) for role, a, b in parsed(out)]
        wrong = {i for i, turn in enumerate(turns) if i >= len(back) or back[i] != turn}
        if not wrong:
            return out
        if wrong <= changed:
            raise ValueError(f"turns cannot be told apart: {sorted(wrong)[:5]}")
        for i in wrong - changed:
            texts[i] = escaped(turns[i][1])
        changed |= wrong


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded number of rows and characters."""
    held, chars = [], 0
    for row in rows:
        held.append(dict(zip(schema.names, row, strict=True)))
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == 1000 or chars >= ROW_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted turns as rows of formatted text."""
    key, row, chars, turns = None, 0, 0, []

    def done() -> tuple:
        text = formatted(turns)
        return *key, row, len(turns), text, [{"start": a, "end": b} for role, a, b in parsed(text) if role == LEARNED_ROLE]

    for batch in batches:
        for conv_id, part, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "role", "text")), strict=True):
            if turns and (key != (conv_id, part) or chars >= ROW_CHARS):
                yield done()
                row = row + 1 if key == (conv_id, part) else 0
                chars, turns = 0, []
            key = conv_id, part
            turns.append((role, text))
            chars += len(text)
    if turns:
        yield done()


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations: conv_id, part, row, n_turns, text and loss, the spans of text to learn from.

    ``conversations`` has conv_id, turn, role and text, one row per turn.  Null texts and roles are empty.
    Turns go by number, null first, and equal numbers by role and text; repeated rows stay.  Almost every
    conversation is one row.  One with very many turns has several, dealt to different tasks, which give its
    text when joined in order of part and row.  Turns without a conv_id form one conversation without an id.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("row", pa.int32()), ("n_turns", pa.int32()), ("text", pa.string()), ("loss", pa.list_(span))])
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (turns.withColumn("part", F.floor(F.col("turn") / PART_TURNS)).repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(lambda batches: _batches(_format(batches), schema),
                        "conv_id long, part long, row int, n_turns int, text string, loss array<struct<start:int,end:int>>"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current = None

    def done() -> tuple:
        conv_id, n_turns, turns, loss_chars, loss, chars = current
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        for conv_id, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss")), strict=True):
            if current is None or current[0] != conv_id:
                if current is not None:
                    yield done()
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, a, b in parsed(text):
                current[1] += 1
                current[2].update(f"{role}\n{unescaped(text[a:b])}\n".encode())
            for span in loss:
                learned = unescaped(text[span["start"]:span["end"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
            current[5] += len(text)
    if current is not None:
        yield done()


def chat_digests(texts: DataFrame) -> DataFrame:
    """What formatted conversations say when read back, one row each, to compare with their source.

    ``texts`` comes from :func:`chat_texts`.  Counts turns and characters, and hashes all turns (role, line feed,
    text, line feed) and all text to learn from.  A hash needs a conversation's rows in order, so they pass
    through one task, which holds one at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (texts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "row")
            .mapInArrow(lambda batches: _batches(_digest(batches), schema),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
