"""Quality rules: plain text statistics, and how far a text's profile is from its language's.

A text has two histograms, of character classes and of its language's common short words.
Each is compared with the same histogram over the whole language by Jensen-Shannon distance.
Tables, symbol noise, shouting and word salad are far from any language; a short text is far
by chance alone, so a minimum length and an allowance for chance guard the comparison.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import written
from pxlake.operators.joins import lookup_join

MIN_WORDS = 50
# Percent of a text's words that may lie in repeated windows of three words.
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COMMON_WORDS = 48
# Common words are sought among short ones, which hold every language's articles, prepositions and pronouns.
COMMON_WORD_CHARS = 5
# Fewer words than in twenty texts of the least length say little about a language.
MIN_LANGUAGE_WORDS = 1_000
# References take about a kilobyte each; more of them are not broadcast.
MAX_BROADCAST_LANGUAGES = 5_000
# Largest distances of a kept text, beyond what chance adds at its length.
MAX_WORD_DISTANCE = 0.22
MAX_CHAR_DISTANCE = 0.20

# Character classes: other letters and signs, lower case, upper case, digits, space, line ends, sentence marks, symbols.
CHAR_CLASSES = 8


def _byte_classes() -> np.ndarray:
    """Class of each byte of UTF-8 text; the bytes of one character outside ASCII count together as one letter."""
    classes = np.zeros(256, np.uint8)
    for b in range(128):
        c = chr(b)
        classes[b] = (1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 5 if c in "\n\r"
                      else 4 if c.isspace() else 6 if c in ".,;:!?'\"()-" else 7)
    classes[128:192] = CHAR_CLASSES  # a continuation byte is no character
    classes[192:] = 1
    return classes


BYTE_CLASSES = _byte_classes()


def char_histogram(data: bytes) -> np.ndarray:
    """Characters of each class in UTF-8 text."""
    return np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=CHAR_CLASSES + 1)[:CHAR_CLASSES]


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) between two histograms, each with a positive sum."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / m), 0).sum() + np.where(q > 0, q * np.log2(q / m), 0).sum()
    return math.sqrt(max(0.0, float(bits) / 2))


@dataclass(frozen=True)
class Reference:
    """A language's histograms; the last entry of ``word_counts`` holds all other words."""

    words: dict[bytes, int]
    word_counts: np.ndarray
    char_counts: np.ndarray


@lru_cache(maxsize=1_000)
def decoded(reference: str | None) -> Reference | None:
    """A reference from its JSON form in ``language_references``."""
    if reference is None:
        return None
    n = json.loads(reference)
    common = sorted(w for w in n if w and w[0] != " ")
    rest = n[""] - sum(n[w] for w in common)
    return Reference({w.encode(): i for i, w in enumerate(common)}, np.array([*(n[w] for w in common), rest]),
                     np.array([n.get(f" {k}", 0) for k in range(CHAR_CLASSES)]))


def _language_key(lang: Column) -> Column:
    """A key that is never null, so texts without a language are compared with each other."""
    return F.coalesce(F.concat(F.lit("="), lang.cast("string")), F.lit(""))


def language_references(docs: DataFrame) -> DataFrame:
    """(_of, _reference): histograms of each language with at least 1,000 words, counted over all texts.

    Common words are counted in each task, then summed, so a language with most of the texts is no hot
    group.  ``_reference`` is a JSON object of 48 words at most, the number of all words and the class counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str | None, Counter] = defaultdict(Counter)
        chars: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(CHAR_CLASSES, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                data = (text.as_py() or "").encode()
                found = data.lower().split()
                chars[lang] += char_histogram(data)
                words[lang].update([w for w in found if len(w) <= 2 * COMMON_WORD_CHARS])
                words[lang][b""] += len(found)
        rows = [(lang, w.decode(), n) for lang, c in words.items() for w, n in c.items()
                if len(w.decode()) <= COMMON_WORD_CHARS and (not w or w.decode().isalpha())]
        # Class counts stand beside the words under names that no word can have.
        rows += [(lang, f" {k}", int(n)) for lang, c in chars.items() for k, n in enumerate(c)]
        for at in range(0, len(rows), 50_000):
            columns = zip(*rows[at:at + 50_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["lang", "entry", "n"])

    counts = (docs.select(F.col("lang").cast("string"), "text")
              .mapInArrow(count, "lang string, entry string, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    special = (F.col("entry") == "") | F.col("entry").startswith(" ")
    rank = F.row_number().over(Window.partitionBy("lang", special).orderBy(F.desc("n"), "entry"))
    entries = F.map_from_entries(F.sort_array(F.collect_list(F.struct("entry", "n"))))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).groupBy("lang")
            .agg(F.to_json(entries).alias("_reference"), F.max(F.when(F.col("entry") == "", F.col("n"))).alias("words"))
            .filter(F.col("words") >= MIN_LANGUAGE_WORDS).select(_language_key(F.col("lang")).alias("_of"), "_reference"))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in windows of three words which occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 3, np.int64)
    at = np.flatnonzero([times[w] > 1 for w in windows])
    np.add.at(covered, at, 1)
    np.add.at(covered, at + 3, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None, reference: Reference | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, word_distance, char_distance).

    The distances are what exceeds chance; they are null for texts without words or without a reference.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    chars = char_histogram(data)
    joined = b"".join(words)
    word_chars = len(joined.decode())
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    base = (n, word_chars, symbols, len(lines) - len(set(lines)), _repeated_words(words))
    if not n or reference is None or not reference.word_counts.sum():
        return *base, None, None
    at = np.fromiter(map(lambda w, get=reference.words.get, other=len(reference.words): get(w, other),
                         data.lower().split()), np.int64, n)
    own = np.bincount(at, minlength=len(reference.word_counts))
    # The expected squared distance of n drawn words from their own source, in bits.
    chance = (len(own) - 1) / (8 * math.log(2) * n)
    word_distance = math.sqrt(max(0.0, distance(own, reference.word_counts) ** 2 - chance))
    return *base, word_distance, distance(chars, reference.char_counts)


def quality(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
            max_word_distance: float = MAX_WORD_DISTANCE, max_char_distance: float = MAX_CHAR_DISTANCE,
            name: str = "quality") -> DataFrame:
    """``docs`` with a struct ``quality`` (or ``name``) of the statistics, base_failed and kept.

    ``docs`` has text and lang.  A text without words, null included, has zeros, fails the base rules and is
    not kept.  A text whose language has fewer than 1,000 words in all is judged by the base rules alone.
    """
    # Written, since the join counts the references before it reads them.
    references = written(language_references(docs), "languages")
    compared = lookup_join(docs.withColumn("_lang", _language_key(F.col("lang"))), references, "_lang", "_of",
                           max_rows=MAX_BROADCAST_LANGUAGES)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "word_distance double, char_distance double")
    def statistics(texts: pa.Array, references: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), decoded(r.as_py())) for t, r in zip(texts, references, strict=True)]
        columns = zip(*rows, strict=True) if rows else [()] * 7
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_distance", "char_distance"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    q = F.col(name)
    failed = (q["n_words"] < min_words) | (q["n_repeat_words"] * 100 > q["n_words"] * max_repeated_percent)
    far = (F.coalesce(q["word_distance"] > max_word_distance, F.lit(False))
           | F.coalesce(q["char_distance"] > max_char_distance, F.lit(False)))
    return (compared.withColumn(name, statistics(F.col("text"), F.col("_reference"))).drop("_lang", "_of", "_reference")
            .withColumn(name, q.withField("base_failed", failed).withField("kept", ~failed & ~far)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return quality(docs).select("doc_id", "quality.*")
