"""Finding and masking credentials in source code, configuration and prose.

Fixed patterns find keyword assignments, access key ids and long hexadecimal strings.  Beside
them a small lexer reads assignments in source and configuration syntax as pairs of a name and
a literal.  A name that was given a literal before stands for it, so a harmless constant that
later becomes a password counts as one.  A literal is scored by the most telling name it
reaches and by its own look.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
MIN_VALUE_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "literal")

# How telling the words of a target name are, from 0 to 1.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.9, "credentials": 0.9,
    "token": 0.8, "apikey": 0.9, "privatekey": 1.0, "accesskey": 0.9, "secretkey": 1.0, "authorization": 0.7,
    "bearer": 0.7, "pass": 0.6, "auth": 0.5, "signature": 0.5, "salt": 0.5, "key": 0.4,
}
MIN_SCORE = 0.7
MIN_LITERAL_CHARS = 8
# Names with this score take shorter literals.
TELLING_NAME_SCORE = 0.9
# Names with this score take literals with spaces, such as passphrases and keys in PEM form.
STRONG_NAME_SCORE = 1.0
# Whole values that stand for a secret to be filled in: variables and templates, stock words, and runs of x or *.
PLACEHOLDER = re.compile(r"""(?xi)
    (?: \$\{[\w.]+\} | \{\{[\w\s.|-]*\}\} | \{[\w.]*\} | <[\w\s.-]+> | (?-i:\$(?:[A-Z_][A-Z0-9_]*|[A-Za-z_]+)) )
    | (?=.*(?:change|example|placeholder|dummy|your))
      (?:(?:change|me|example|placeholder|dummy|your|my|here|api|access|secret|token|key|password|value)[\s_.-]*+)++ \d{0,3}
    | your[_-][a-z_-]+ \d{0,3}
    | (?:[a-z]{1,8}[_-]){0,2} [x*.-]{4,}""")

_OPERATOR = re.compile(r":=|=>|[:=]")
_NAME = re.compile(r"""(?:([A-Za-z_$][\w$.-]*)(?:\[["']([\w.-]+)["']\])?|["']([\w.$-]+)["'])(?:\s*:\s*[\w<>\[\]]+)?[ \t]*$""")
_VALUE = re.compile(r"""[ \t]*(?:[rbuf]?"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|[rbuf]?'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|([^\s,;"'(){}\[\]]++)(?P<call>[(\[]|[ \t]*+=[^=>])?)""")
_REFERENCE = re.compile(r"[A-Za-z_$][\w$.]*")
# A name longer than this before an operator is no identifier.
_NAME_CHARS = 160


class Span(NamedTuple):
    """A found secret: kind, and its place in code points, end exclusive."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE_CHARS]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class Assignment(NamedTuple):
    """One name-literal pair; ``value`` is a literal, or the name of an earlier constant."""

    name: str
    value: str
    start: int
    end: int
    quoted: bool


def assignments(text: str) -> list[Assignment]:
    """Name-literal pairs in order: ``a.b = "x"``, ``key: x``, ``"key": "x"``, ``cfg["key"] = x``, ``k := x``, ``k => x``."""
    # Names are sought after ``done``, the end of the last literal.  Up to ``read``, text without quotes or spaces was
    # found to be no literal, and it is not read again from each operator in it.
    out, done, read = [], 0, 0
    for op in _OPERATOR.finditer(text):
        if op.start() < done or op.end() < read:
            continue
        left = text[max(done, op.start() - _NAME_CHARS):op.start()].rpartition("\n")[2]
        name = _NAME.search(left)
        value = name and _VALUE.match(text, op.end())
        if value and value["call"]:
            read = value.end(3)
        elif value:
            k = value.lastindex
            out.append(Assignment(name[2] or name[1] or name[3], value[k], *value.span(k), k < 3))
            done = value.end()
    return out


def name_score(name: str) -> float:
    """How telling a target name is, judged by its words and pairs of neighbouring words."""
    words = re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name).lower()
    words = re.split(r"[\W_]+", words)
    pairs = [a + b for a, b in zip(words, words[1:], strict=False)]
    return max((NAME_SCORES.get(w, 0.0) for w in [*words, *pairs]), default=0.0)


def literal_score(value: str, spaces: bool = False, min_chars: int = MIN_LITERAL_CHARS) -> float:
    """0 to 1 by the variety of characters; 0 for short values, placeholders and, unless ``spaces``, spaced values."""
    if len(value) < min_chars or not spaces and any(map(str.isspace, value)) or PLACEHOLDER.fullmatch(value):
        return 0.0
    n = len(value)
    bits = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    classes = sum(any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit)) + (not value.isalnum())
    return min(1.0, bits / 4 * 0.7 + classes * 0.15)


def literal_spans(pairs: list[Assignment]) -> list[Span]:
    """Literals that reach a telling name, directly or through constants."""
    constants: dict[str, Assignment] = {}
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for a in pairs:
        if not a.quoted and _REFERENCE.fullmatch(a.value) and a.value in constants:
            a = constants[a.value]._replace(name=a.name)
        constants[a.name] = a
        if a.quoted or any(c.isdigit() for c in a.value):
            score = name_score(a.name)
            if score > best.get((a.start, a.end), (0.0, ""))[0]:
                best[a.start, a.end] = score, a.value
    looks = {at: literal_score(value, score >= STRONG_NAME_SCORE, MIN_VALUE_CHARS if score >= TELLING_NAME_SCORE else MIN_LITERAL_CHARS)
             for at, (score, value) in best.items()}
    return [Span("literal", *at) for at, look in looks.items() if look and (best[at][0] + look) / 2 >= MIN_SCORE]


class _Cover:
    """The union of spans that are sorted by start."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts = [s.start for s in spans]
        # The furthest end of the spans up to each one.
        self.ends = list(accumulate((s.end for s in spans), max))

    def end(self, at: int) -> int:
        """Where the covered stretch around ``at`` ends; ``at`` itself if it is not covered."""
        while (k := bisect_right(self.starts, at)) and self.ends[k - 1] > at:
            at = self.ends[k - 1]
        return at


def secret_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(spans of the fixed patterns, all spans); a literal that fixed matches cover completely is not listed again.

    The fixed pattern for assignments ends at the first character it does not know.  A literal it ends in is a
    secret as a whole, whatever its score.
    """
    if not text:
        return [], []
    base = base_spans(text)
    if ":" not in text and "=" not in text:
        return base, base
    covered, assigned = _Cover(base), _Cover([b for b in base if b.kind == "assign"])
    pairs = assignments(text)
    found = {*literal_spans(pairs), *(Span("literal", a.start, a.end) for a in pairs if assigned.end(a.start) > a.start)}
    new = [s for s in found if covered.end(s.start) < s.end]
    return base, sorted([*base, *new], key=lambda s: (s.start, KINDS.index(s.kind)))


# What follows a keyword in ordinary code and prose: a name, a dotted name or a plain word.
_PLAIN_VALUE = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*[.=]*")


def _is_credential(text: str, start: int, end: int) -> bool:
    """Whether the value of a keyword assignment is a credential, rather than a call, a reference or a word."""
    value = text[start:end]
    if PLACEHOLDER.fullmatch(value) or text[end:end + 1] in ("(", "["):
        return False
    return text[start - 1] in "\"'" or not _PLAIN_VALUE.fullmatch(value)


def masked_spans(text: str) -> list[tuple[int, int]]:
    """Places of the values to mask: all but those matches of the fixed patterns that only look like assignments."""
    found = [(s.start, s.end) for s in base_spans(text) if s.kind != "assign"]
    values = [ASSIGN.match(text, s.start).span(2) for s in base_spans(text) if s.kind == "assign"]
    values = [v for v in values if _is_credential(text, *v)]
    if ":" in text or "=" in text:
        pairs = assignments(text)
        found += [(s.start, s.end) for s in literal_spans(pairs)]
        # A credential that goes on after the fixed match is masked to the end of its literal.
        starts = {start for start, _ in values}
        found += [(a.start, a.end) for a in pairs if a.start in starts]
    return sorted([*found, *values])


def mask(text: str | None) -> str | None:
    """The text with the value of each secret replaced by ``[secret]``; overlapping ones become one."""
    spans = masked_spans(text) if text else []
    if not spans:
        return text
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_secrets(text: Column) -> Column:
    """A struct of n_assign, n_access, n_hex, base_sha256 (of the fixed matches' spans) and spans; no spans for null."""
    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            base, spans = secret_spans(t.as_py())
            kinds = Counter(s.kind for s in base)
            rows.append({"n_assign": kinds["assign"], "n_access": kinds["access"], "n_hex": kinds["hex"],
                         "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans)})
        return pa.array(rows, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                                         ("base_sha256", pa.string()), ("spans", pa.string())]))

    return find(text)


def masked(text: Column) -> Column:
    """Texts with their secrets replaced; null stays null."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array((mask(t.as_py()) for t in texts), pa.string())

    return replace(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", find_secrets(F.col("text")).alias("found")).select("doc_id", "found.*")
