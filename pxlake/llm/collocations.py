"""Collocations: phrases of a few words that occur together more often than their parts suggest.

No phrase is more frequent than its parts, so the search goes from short phrases to longer ones and counts exactly:

1. Words are counted as text.  Those that reach the support in a language are numbered, the most frequent first.
2. Pairs of numbered words are counted as numbers.
3. Longer phrases are counted, also as numbers, where every pair in them is frequent.  A bitmap of fixed size tells
   every task which pairs are; pairs that share bits by chance can only add phrases to count.
4. Only phrases that reach the support are spelled out again.

Each task holds the numbered words; a vocabulary grows far slower than its texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import written

SUPPORT = 30
LONGEST = 4
BEST = 2000
# A longer phrase with this percent of a phrase's occurrences stands for it.
COVERED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

# Frequent pairs fall on 2**27 bits (16 MB), two for each; when the bitmap fills up, more phrases are counted for nothing.
BITMAP_BITS = 27
# Bytes of text split into words together.
BLOCK_BYTES = 1 << 18
# Entries of a task's hash table of words, and phrases it remembers, before their counts leave it.
HELD_HASHES = 500_000
HELD_PHRASES = 1 << 21

# Upper-case letters become lower case, tabs become spaces, and all that ends a piece becomes a line feed.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_GAP = re.compile(rb"[ \n]")
# Stands among the words where a piece ends; no word holds this character.
_END = b"."


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The words of the texts of a batch with their language; long texts come in several parts."""
    for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
        text, at = text.translate(_CLEAN), 0
        while at < len(text):
            gap = _GAP.search(text, at + BLOCK_BYTES)
            end = gap.start() if gap else len(text)
            yield language, text[at:end].replace(b"\n", b" . ").split()
            at = end
        yield language, [_END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one task with their counts; the empty word counts all."""
    held: dict[str, Counter] = defaultdict(Counter)

    def counts() -> Iterator[pa.RecordBatch]:
        for language, found in held.items():
            del found[_END]
            found[b""] = found.total()
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "phrase", "n"])
        held.clear()

    for batch in batches:
        for language, words in _words(batch):
            held[language].update(words)
        if sum(map(len, held.values())) >= HELD_HASHES:
            yield from counts()
    yield from counts()


def _mix(x: np.ndarray) -> np.ndarray:
    x = x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _places(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each pair in a bitmap of 2**bits."""
    hashes = _mix(pairs)
    return hashes >> np.uint64(64 - bits), hashes & np.uint64((1 << bits) - 1)


def _marked(bitmap: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether both bits of each pair are set."""
    found = np.ones(len(pairs), bool)
    for place in _places(pairs, (8 * len(bitmap)).bit_length() - 1):
        found &= (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Bitmap of the pairs in column ``p0``."""
    bits = BITMAP_BITS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_places(batch["p0"].to_numpy(), bits))
            yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64))], ["place"])

    place = F.col("place") + 1
    pieces = (pairs.select("p0").mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number(place).alias("at"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for row in pieces:
        size = len(row["bits"])
        bitmap[(row["at"] - 1) * size:row["at"] * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _columns(longest: int) -> list[str]:
    """Columns that hold a phrase as numbers, two words in each."""
    return [f"p{i}" for i in range((longest + 1) // 2)]


def _count_phrases(numbers: Broadcast, longest: int, pairs: Broadcast | None = None):
    """Phrases of one task with their counts: all pairs of numbered words, or longer phrases of frequent ``pairs``."""
    names = _columns(longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def counts() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            held.clear()
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            new = reduce(np.logical_or, [np.diff(c) != 0 for c in columns])
            first = np.flatnonzero(np.concatenate([[True], new]))
            n = np.diff(first, append=len(order))
            return pa.RecordBatch.from_arrays([*[pa.array(c[first]) for c in columns], pa.array(n)], [*names, "n"])

        def hold(words: np.ndarray, first: np.ndarray, n: int) -> None:
            if len(first):
                none = np.zeros(len(first), np.int64)
                word = [words[first + i] if i < n else none for i in range(2 * len(names))]
                held.append([a << 32 | b for a, b in zip(word[::2], word[1::2], strict=True)])

        for batch in batches:
            # Rare words and the ends of pieces are 0 and part of no phrase.
            words = np.concatenate([np.zeros(0, np.int64), *[
                np.fromiter(map(numbers.value.get(language, {}).get, found, repeat(0)), np.int64, len(found))
                for language, found in _words(batch)]])
            linked = (words[:-1] > 0) & (words[1:] > 0)
            if pairs is None:
                hold(words, np.flatnonzero(linked), 2)
            else:
                at = np.flatnonzero(linked)
                linked[at] = _marked(pairs.value, words[at] << 32 | words[at + 1])
                at = np.flatnonzero(linked)
                linked = np.concatenate([linked, np.zeros(longest, bool)])
                for n in range(3, longest + 1):
                    at = at[linked[at + n - 2]]
                    hold(words, at, n)
            if sum(len(c[0]) for c in held) >= HELD_PHRASES:
                yield counts()
        if held:
            yield counts()

    return count


def _spell(vocabulary: Broadcast, names: list[str]):
    """The texts of phrases that are held as numbers."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, texts = vocabulary.value
        for batch in batches:
            columns = [batch[c].to_numpy() for c in names]
            words = [w for c in columns for w in (c >> 32, c & 0xFFFFFFFF)]
            parts = [texts.take(pa.array(w, mask=w == 0)) for w in words]
            phrases = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            size = np.sum([w > 0 for w in words], axis=0, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(words[0])), phrases, pa.array(size), batch["n"]],
                                             ["lang", "phrase", "words", "n"])

    return spell


def phrase_counts(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n): occurrences of every phrase of up to ``longest`` words that has ``support``.

    Counts are per language and include overlaps.  The row with the empty phrase holds the number of all
    words of a language.  ``docs`` has lang and text; a null text is empty, a null lang is ``und``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = written(texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase")
                    .agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | (F.col("phrase") == "")), "words")
    frequent = words.filter("phrase != ''").toArrow().sort_by([("n", "descending"), ("lang", "ascending"), ("phrase", "ascending")])
    # Number 0 stands for no word.
    languages, spelled = (pa.concat_arrays([pa.array([""]), *frequent[c].cast(pa.string()).chunks]) for c in ("lang", "phrase"))
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for i, (language, word) in enumerate(zip(languages.to_pylist(), spelled.cast(pa.binary()).to_pylist(), strict=True)):
        if i:
            numbers[language][word] = i
    known, vocabulary = context.broadcast(dict(numbers)), context.broadcast((languages, spelled))

    def counted(size: int, pairs: Broadcast | None = None) -> DataFrame:
        names = _columns(size)
        return (texts.mapInArrow(_count_phrases(known, size, pairs), ", ".join(f"{c} long" for c in [*names, "n"]))
                .groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= support))

    out = words.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(1).alias("words"), "n")
    schema = "lang string, phrase string, words int, n long"
    if longest > 1:
        pairs = written(counted(2), "pairs")
        out = out.union(pairs.mapInArrow(_spell(vocabulary, _columns(2)), schema))
    if longest > 2:
        longer = counted(longest, context.broadcast(_bitmap(pairs)))
        out = out.union(longer.mapInArrow(_spell(vocabulary, _columns(longest)), schema))
    return out


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they explain it best, and ``n``
    all words of the language; score is 2,000,000 * a / (l + r), rounded down.  A phrase that mostly occurs
    inside one longer phrase is left out.  Ties go to the more frequent phrase, then by bytes.  Repeated rows
    count each time; a language without frequent phrases has no row, so an empty table gives none.
    """
    counts = written(phrase_counts(docs, support, longest), "phrases")
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    parts = counts.filter(f"words between 1 and {longest - 1}")
    left, right = (parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n)) for name, n in (("first", "l"), ("rest", "r")))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)")))
    # Decimals hold products that pass 64 bits.
    score = F.expr("cast(2000000 as decimal(19, 0)) * cast(a as decimal(19, 0)) div (l + r)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")))
    # A phrase within a phrase is at the start or end of one that is a word longer and as frequent at least.
    within = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = (phrases.filter("words > 2").select("lang", F.explode(within).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .filter(f"longer is null or 100 * cast(longer as decimal(19, 0)) < {COVERED_PERCENT} * cast(a as decimal(19, 0))")
            .select("lang", "phrase", "a", "at.*"))
    # A large language is ranked in parts first, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", some).orderBy(*order))).filter(F.col("rank") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best))
    return ranked.join(counts.filter("words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
