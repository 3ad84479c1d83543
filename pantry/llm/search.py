"""The best documents for each of a set of queries, by the Best Position Algorithm.

A document's score for a query is the sum of an impact for each term of the
query that it holds; rare terms count more, and so do those that make up much
of a short document. Every task keeps its documents in blocks. In a block each
term has a list of its documents by falling impact, and a table tells where in
that list a document stands.

A search reads the lists of a query's terms from the top. It looks up each new
document in all other lists directly, which gives its whole score and marks
its places there as seen. The best position of a list is where its unbroken
run of seen places ends. A document not yet seen stands behind all of them, so
it can't score more than the sum of the impacts there. That bound is lower than the one
at the places read last, since places seen by lookup count too. The search stops once the
bound lies strictly below the score of the last place to be awarded: equal
scores are never missed. Later blocks of a task start from the scores found in
the earlier ones.

The terms of the queries travel to the tasks in groups of bounded size; each
group is one more pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.llm.words import Words, split_words, text_chunks

BEST = 50
QUERY_BYTES = 1 << 20
_CELLS = 1 << 24  # of a block's table of places: terms times documents
_FIRST_READ = 32


def terms(texts: pa.Array) -> Words:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return split_words(texts, plain=True, other_case=False)


@dataclass
class Queries:
    """The terms of some queries: query i has those of ``vocabulary`` at the places terms[i]."""

    ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0  # that hold a term
    length: int = 0  # terms of all documents

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) for the terms that a text holds, and the number of all terms of each text."""
        words = terms(texts)
        count = words.counts()
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        text = np.repeat(np.arange(len(count)), count)[known]
        pairs, times = np.unique(text * len(self.vocabulary) + at[known], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), times, count


@dataclass
class Ranking:
    """The best documents found so far for one query, in order."""

    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    no_id: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    doc_id: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, score: np.ndarray, no_id: np.ndarray, doc_id: np.ndarray, best: int) -> None:
        columns = [np.concatenate(x) for x in ((self.score, score), (self.no_id, no_id), (self.doc_id, doc_id))]
        order = np.lexsort((columns[2], columns[1], -columns[0]))[:best]
        self.score, self.no_id, self.doc_id = (x[order] for x in columns)


class Block:
    """Lists of the documents that hold each term, by falling impact, and each document's place in them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, vocabulary: int, docs: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], np.append(impact[order], 0)
        self.starts = np.searchsorted(term[order], np.arange(vocabulary + 1))
        self.docs = docs
        self.place = np.full((vocabulary, docs), len(order), np.int32)  # the last impact is 0: not in the list
        self.place[term[order], self.doc] = np.arange(len(order))

    def search(self, query: np.ndarray, best: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of all documents that belong to the ``best`` ones, given the ``scores`` found elsewhere, and of some others."""
        query = query[self.starts[query + 1] > self.starts[query]]
        starts, ends = self.starts[query], self.starts[query + 1]
        position = starts.copy()  # where the unbroken run of seen places ends
        seen = np.zeros(len(self.impact), bool)
        known = np.zeros(self.docs, bool)
        found, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, read = 0, _FIRST_READ
        while (position < ends).any():
            fresh = np.unique(np.concatenate([self.doc[min(s + depth, e) : min(s + depth + read, e)] for s, e in zip(starts, ends)]))
            fresh = fresh[~known[fresh]]
            known[fresh] = True
            places = self.place[query[:, None], fresh]
            seen[places] = True
            seen[-1] = False
            found.append(fresh)
            totals.append(self.impact[places].sum(0))
            scores = np.concatenate([scores, totals[-1]])
            if len(scores) > best:
                scores = np.partition(scores, len(scores) - best)[-best:]
            for i, (at, end) in enumerate(zip(position, ends)):
                ahead = seen[at:end]
                step = int(ahead.argmin()) if at < end else 0
                position[i] = at + step if at < end and not ahead[step] else end
            bound = self.impact[position[position < ends]].sum()
            if len(scores) == best and bound < scores.min():
                break
            depth, read = depth + read, read * 2
        return np.concatenate(found), np.concatenate(totals)


def _count(queries: Queries):
    """How many documents hold each term; at place -1 how many hold any, at -2 the number of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries.vocabulary) + 2, np.int64)
        for batch in text_chunks(batches):
            _, term, _, count = queries.postings(batch.column("text"))
            totals[:-2] += np.bincount(term, minlength=len(queries.vocabulary))
            totals[-2:] += count.sum(), (count > 0).sum()
        places = np.append(np.arange(len(queries.vocabulary)), [-2, -1])
        yield pa.record_batch([pa.array(places[totals > 0]), pa.array(totals[totals > 0])], names=["place", "total"])

    return run


def _rank(queries: Queries, best: int):
    """The best documents of a task for each query."""
    most = max(_CELLS // len(queries.vocabulary), 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking() for _ in queries.ids]
        held: list[tuple[np.ndarray, ...]] = []
        docs = 0

        def search() -> None:
            doc_id, no_id, doc, term, impact = (np.concatenate(x) for x in zip(*held))
            block = Block(term, doc, impact, len(queries.vocabulary), len(doc_id))
            for query, ranking in zip(queries.terms, rankings):
                found, score = block.search(query, best, ranking.score)
                hit = score > 0
                ranking.add(score[hit], no_id[found[hit]], doc_id[found[hit]], best)

        for chunk in text_chunks(batches):
            for low in range(0, chunk.num_rows, most):
                part = chunk.slice(low, most)
                if docs + part.num_rows > most:
                    search()
                    held, docs = [], 0
                doc, term, times, count = queries.postings(part.column("text"))
                dampened = 50 + 50 * count * queries.documents // max(queries.length, 1)
                impact = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * dampened[doc]))
                ids = part.column("doc_id")
                held.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), doc + docs, term, impact))
                docs += part.num_rows
        if held:
            search()
        for i, ranking in enumerate(rankings):
            ids = pa.array(ranking.doc_id, mask=ranking.no_id)
            yield pa.record_batch([pa.array(np.full(len(ids), i, np.int32)), ids, pa.array(ranking.score)], names=["query", "doc_id", "score"])

    return run


def _in_groups(items: DataFrame) -> Iterator[Queries]:
    """Queries of about QUERY_BYTES of text at a time. Rows that share an id are one query."""
    rows = items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator()
    group: dict[int | None, list[str]] = {}
    held = 0

    def made() -> Queries:
        words = [terms(pa.array(texts, pa.string())).hashes for texts in group.values()]
        vocabulary = np.unique(np.concatenate(words))
        return Queries(list(group), [np.unique(np.searchsorted(vocabulary, w)) for w in words], vocabulary)

    for item_id, text in rows:
        if held > QUERY_BYTES and item_id not in group:
            yield made()
            group, held = {}, 0
        group.setdefault(item_id, []).append(text or "")
        held += len(text or "")
    if group:
        yield made()


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for each item, those with score 0 left out.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are left out. Equal scores rank by doc_id, those without one last. Each
    row of ``docs`` is a document, also where ids repeat. Null and empty texts
    hold no terms, so they are never found and find nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in _in_groups(items):
        if not len(queries.vocabulary):
            continue
        counts = texts.select("text").mapInArrow(_count(queries), "place long, total long").groupBy("place").agg(F.sum("total"))
        totals = dict(map(tuple, counts.collect()))
        queries.documents, queries.length = totals.get(-1, 0), totals.get(-2, 0)
        holding = [totals.get(i, 0) for i in range(len(queries.vocabulary))]
        queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * n + 1))) for n in holding], np.int64)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = texts.mapInArrow(_rank(queries, best), "query int, doc_id long, score long").withColumn("rank", F.row_number().over(order))
        ids = F.array(*[F.lit(i).cast("long") for i in queries.ids])
        results = results.unionByName(ranked.where(F.col("rank") <= best).select(F.get(ids, "query").alias("item_id"), "rank", "doc_id", "score"))
    return results


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
