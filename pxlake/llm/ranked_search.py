"""Ranked lexical search: the best documents for each of many queries, by whole-number BM25 scores.

Documents are searched where they lie.  A task turns its documents into impact lists, one for each
query term, highest impact first, and reads a query's lists from the top by the best position
algorithm: every document met is looked up in all of the query's lists, which marks its places there.
The impacts at the ends of the unbroken runs of marked places bound the score of all documents not yet
met, more tightly than the last places read would.  Reading stops once that bound is strictly below
the k-th best score, so that equal scores are never missed.  A query's best documents of all tasks
are then ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pxlake.llm.scratch import written

BEST = 50
# Queries searched in one pass over the documents; their terms are sent to every task.
QUERIES_AT_ONCE = 2_000
# Documents whose lists are held together, and the first number of places read of each list.
DOCUMENTS_AT_ONCE = 16_384
POSTINGS_AT_ONCE = 2_000_000
FIRST_PLACES = 64

# Terms are runs of ASCII letters and digits and of all characters outside ASCII; only A-Z become lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, with repeats; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


def _find(vocabulary: dict[bytes, int]):
    """Number of terms of each document, and the query terms in it with their occurrences, as 32-bit numbers."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                counts = Counter(words)
                own = [(vocabulary[w], n) for w, n in counts.items() if w in vocabulary]
                both = np.array(own, "<i4").reshape(-1, 2)
                sizes.append(len(words))
                found.append(both[:, 0].tobytes())
                times.append(both[:, 1].tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())],
                                             names=["doc_id", "n", "terms", "times"])

    return find


def _held_by(n_terms: int):
    """Documents that hold each query term, counted per task."""
    def held_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_terms, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i4"), minlength=n_terms)
        term = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n[term])], names=["term", "df"])

    return held_by


@dataclass
class Corpus:
    """What a score needs to know of all documents: their number, their terms, and a weight per query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        length = 50 + 50 * n * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))


class Lists:
    """Impact lists of some documents; places of a term's list lie between ``at[term]`` and ``at[term + 1]``."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.at = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=n_terms))])
        # The same places in order of term and document, for direct access.
        self.width = int(doc.max(initial=0)) + 1
        keys = term[order].astype(np.int64) * self.width + self.doc
        self.by_doc = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_doc]

    def best(self, query: np.ndarray, best: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the query's best documents, all ties of the last one included.

        Documents that score below ``floor`` may be left out.
        """
        start, size = self.at[query], self.at[query + 1] - self.at[query]
        query, start, size = query[size > 0], start[size > 0], size[size > 0]
        total = np.zeros(self.width, np.int64)
        met = np.zeros(self.width, bool)
        seen = [np.zeros(n + 1, bool) for n in size]
        read, step = 0, FIRST_PLACES
        kth = floor
        while len(size) and read < size.max():
            new = np.unique(np.concatenate([self.doc[s + read:s + min(read + step, n)] for s, n in zip(start, size, strict=True)]))
            new = new[~met[new]]
            met[new] = True
            bound = 0
            for term, s, n, marked in zip(query.tolist(), start.tolist(), size.tolist(), seen, strict=True):
                key = term * self.width + new
                place = np.searchsorted(self.keys, key)
                place[place == len(self.keys)] = 0
                own = self.keys[place] == key
                place = self.by_doc[place[own]]
                total[new[own]] += self.impact[place]
                marked[place - s] = True
                # The last slot is never marked: a list whose places are all marked adds nothing to the bound.
                run = int(np.argmin(marked))
                bound += int(self.impact[s + run - 1]) if run < n else 0
            scores = total[met]
            if len(scores) >= best:
                kth = max(floor, int(np.partition(scores, -best)[-best]))
            if bound < kth:
                break
            read, step = read + step, 2 * step
        found = np.flatnonzero(met & (total > 0) & (total >= kth))
        return found, total[found]


def _search(queries: list[tuple[int, np.ndarray]], corpus: Corpus, best: int):
    """The best documents of one task for each query."""
    schema = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query the best found so far: ids, scores and whether an id is null.
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
        found = dict.fromkeys(range(len(queries)), none)
        held: list[pa.RecordBatch] = []

        def look() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids = table["doc_id"]
            lost, ids = ids.is_null().to_numpy(), ids.fill_null(0).to_numpy()
            sizes = np.array([len(t) // 4 for t in table["terms"].to_pylist()], np.int64)
            term, times = (np.frombuffer(b"".join(table[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(sizes)), sizes)
            lists = Lists(term, doc, corpus.impacts(term, times, table["n"].to_numpy()[doc]), len(corpus.weights))
            for i, (_, own) in enumerate(queries):
                known, scores, nulls = found[i]
                docs, new = lists.best(own, best, int(scores[-1]) if len(scores) == best else 0)
                known, scores, nulls = (np.concatenate(c) for c in ((known, ids[docs]), (scores, new), (nulls, lost[docs])))
                order = np.lexsort((known, nulls, -scores))[:best]
                found[i] = known[order], scores[order], nulls[order]

        n_documents = n_postings = 0
        for batch in batches:
            held.append(batch)
            n_documents += batch.num_rows
            n_postings += batch["terms"].nbytes // 4
            if n_documents >= DOCUMENTS_AT_ONCE or n_postings >= POSTINGS_AT_ONCE:
                look()
                n_documents = n_postings = 0
        if held:
            look()
        for (query, _), (known, scores, nulls) in zip(queries, found.values(), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), query)), pa.array(known, mask=nulls), pa.array(scores)], schema=schema)

    return search


def _searched(texts: DataFrame, asked: list[tuple[int, list[bytes]]], best: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in asked for t in own}))}
    postings = written(texts.mapInArrow(_find(vocabulary), "doc_id long, n long, terms binary, times binary"), "postings")
    documents, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    counts = (postings.select("terms").mapInArrow(_held_by(len(vocabulary)), "term long, df long")
              .groupBy("term").agg(F.sum("df").alias("df")).collect())
    df = np.zeros(len(vocabulary), np.int64)
    for row in counts:
        df[row["term"]] = row["df"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    queries = [(i, np.array([vocabulary[t] for t in own], np.int64)) for i, own in asked]
    return (postings.filter(F.octet_length("terms") > 0)
            .mapInArrow(_search(queries, Corpus(documents, n_terms or 0, weights), best), "query long, doc_id long, score long"))


def ranked(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``best`` documents of each query, highest scores first.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Only documents with a score above 0 are
    ranked; equal scores go by doc_id, null last.  Repeated documents each take a place, and so do
    repeated queries, each with a ranking of its own.  A query without terms has no row.  Null texts have no terms.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    asked = written(queries.select("item_id", F.col("text").cast("binary").alias("text"))
                    .withColumn("query", F.monotonically_increasing_id()), "queries")
    found, block = [], []
    # Queries come to the driver one block at a time.
    for row in asked.select("query", "text").toLocalIterator():
        block.append((row["query"], sorted(set(terms(row["text"])))))
        if len(block) == QUERIES_AT_ONCE:
            found.append(written(_searched(texts, block, best), "found"))
            block = []
    if block or not found:
        found.append(_searched(texts, block, best))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    top = rows.withColumn("rank", rank).filter(F.col("rank") <= best)
    return top.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to find what leaked into a corpus."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked(docs, items)
