"""Training texts that contain benchmark items, also edited or paraphrased ones.

Items are looked up by rare seeds: their runs of ``SEED`` words, but for those
that are common in the corpus, such as phrases that many questions share. So nearly any
stretch of SEED words that survived editing leads to the item, and a common phrase
leads nowhere. How often the runs occur is counted first. Wherever a
text has a seed, the item is aligned with the words around it by
Smith-Waterman, and the score tells how much of the item is there. Places
with too few of the item's words to reach the least score are not aligned.

The benchmark is the query set. It is taken in blocks of at most
``BLOCK_BYTES`` of text, and each block goes to all tasks; the corpus is
scanned in place, and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import split_words, text_chunks

SEED = 3
BLOCK_BYTES = 8 << 20
COMMON = 100_000  # a run is common if it makes up over one in so many of the corpus
LEAST_COMMON = 64  # and occurs more often than this
ALWAYS = 8  # the rarest runs of an item are seeds even if they are common
LEAST_SCORE = 0.5
MATCH, MISS, GAP = 2, -1, -1
_LEAK = "array<struct<item_id: bigint, score: double, last_word: bigint>>"
_CELLS = 1 << 21


@dataclass
class Items:
    """Benchmark items as word hashes, with their seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``values`` occur, their first place in ``sorted_values``)."""
    small = np.zeros(1 << 20, bool)
    small[(sorted_values & np.uint64(0xFFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(small[(values & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.searchsorted(sorted_values, values[maybe])
    there = place < len(sorted_values)
    there[there] = sorted_values[place[there]] == values[maybe[there]]
    return maybe[there], place[there]


def align(item: np.ndarray, region: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of row i of ``item`` with row i of ``region``: (score, region column where it ends).

    Rows are word hashes padded with 0 (items) and 1 (regions), which match nothing.
    """
    rows, width = region.shape
    slope = -GAP * np.arange(width)
    above, best, end = np.zeros((rows, width + 1), np.int32), np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for j in range(item.shape[1]):
        step = np.where(region == item[:, j : j + 1], MATCH, MISS)
        here = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope  # gaps along the region
        top = here.argmax(1)
        score = here[np.arange(rows), top]
        end, best = np.where(score > best, top, end), np.maximum(best, score)
        above[:, 1:] = here
    return best, end


def _leaks(items: Items, texts: pa.Array, least: float) -> tuple[np.ndarray, ...]:
    """(text, item, score, last word) of every item found in the texts."""
    words = split_words(texts, plain=True)
    hashes, text, at = words.runs(SEED)
    hit, place = _find(items.seeds, hashes)
    many = np.searchsorted(items.seeds, hashes[hit], "right") - place  # several items may share a seed
    hit = np.repeat(hit, many)
    place = np.repeat(place, many) + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
    item, text = items.seed_item[place], text[hit]
    shift = at[hit] - items.seed_at[place]  # where the item would begin
    length = np.diff(items.first)
    order = np.lexsort((shift, item, text))
    text, item, shift = text[order], item[order], shift[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] - shift[:-1] > length[item[1:]] // 4)
    heads = np.flatnonzero(fresh)
    last = shift[np.append(heads[1:], len(text)) - 1] if len(heads) else shift
    text, item, shift = text[heads], item[heads], shift[heads]
    slack = length[item] // 2 + 1
    low = np.maximum(shift - slack, 0)
    high = np.minimum(last + length[item] + slack, words.counts()[text])
    score, end = np.zeros(len(text)), np.zeros(len(text), np.int64)
    order = np.argsort(high - low, kind="stable")
    done = 0
    while done < len(order):
        n = max(1, min(len(order) - done, _CELLS // int((high - low)[order[min(len(order) - 1, done + 4095)]] + 1), 4096))
        now = order[done : done + n]
        done += n
        wide, long = int((high - low)[now].max()), int(length[item[now]].max())
        column, row = np.arange(wide), np.arange(long)
        start = words.first[text[now]] + low[now]
        inside = column < (high - low)[now, None]
        region = np.where(inside, words.hashes[np.where(inside, start[:, None] + column, 0)], np.uint64(1))
        within = row < length[item[now], None]
        query = np.where(within, items.words[np.where(within, items.first[item[now], None] + row, 0)], np.uint64(0))
        there = np.zeros(n, np.int64)  # words of the item that the region has: no alignment can match more
        for j in range(long):
            there += (region == query[:, j : j + 1]).any(1)
        able = np.flatnonzero(there >= least * length[item[now]])
        if len(able):
            now = now[able]
            best, stop = align(query[able], region[able])
            score[now], end[now] = best / (MATCH * length[item[now]]), low[now] + stop
    order = np.lexsort((-score, end, item, text))  # one row for each place, whichever seeds led there
    text, item, score, end = text[order], item[order], score[order], end[order]
    good = score >= least
    good[1:] &= (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (end[1:] != end[:-1])
    return text[good], items.ids[item[good]], score[good], end[good]


def _search(items: Items, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = _leaks(items, batch.column("text"), least)
            cuts = np.searchsorted(found[0], np.arange(batch.num_rows + 1))
            order = np.argsort(found[0], kind="stable")
            rows = pa.StructArray.from_arrays([pa.array(x[order]) for x in found[1:]], names=["item_id", "score", "last_word"])
            leaks = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), rows)
            yield pa.record_batch([*batch.columns, leaks], names=[*batch.schema.names, "_found"])

    return run


def _count_runs(runs: np.ndarray):
    """How often each of the sorted ``runs`` occurs, by its place; at place -1 the number of all runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(runs) + 1, np.int64)
        for batch in text_chunks(batches):
            hashes = split_words(batch.column("text"), plain=True).runs(SEED)[0]
            totals += np.bincount(_find(runs, hashes)[1], minlength=len(totals))
            totals[-1] += len(hashes)
        found = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(np.where(found == len(runs), -1, found)), pa.array(totals[found])], names=["place", "total"])

    return run


def rare_seeds(hashes: np.ndarray, item: np.ndarray, docs: DataFrame) -> np.ndarray:
    """Which of the items' runs (hash, item) are seeds: those that occur in ``docs`` but aren't common there."""
    runs, place = np.unique(hashes, return_inverse=True)
    counted = docs.select("text").mapInArrow(_count_runs(runs), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    counts = np.zeros(len(runs) + 1, np.int64)
    for row in counted.toLocalIterator():
        counts[row.place] = row.total
    times = counts[:-1][place]
    order = np.lexsort((times, times == 0, item))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return np.flatnonzero((times > 0) & ((times <= max(LEAST_COMMON, counts[-1] // COMMON)) | (rank < ALWAYS)))


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark's items, as many at a time as make up BLOCK_BYTES."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null").distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield pa.table({"item_id": ids, "text": texts})
            ids, texts, size = [], [], 0
    if ids:
        yield pa.table({"item_id": ids, "text": texts})


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with a column leaks, in place of any of that name: the items (item_id, score, last_word) that each text contains.

    score is the alignment's score over that of a verbatim copy; last_word is
    where it ends. Case and punctuation don't count. Null and empty texts
    contain nothing; items of fewer than ``SEED`` words are too short to
    tell from chance and are not looked for.
    """
    spark, out = docs.sparkSession, docs.withColumn("leaks", F.array().cast(_LEAK))
    for block in _blocks(benchmark):
        words = split_words(block.column("text").combine_chunks(), plain=True)
        hashes, item, at = words.runs(SEED)
        seeds = rare_seeds(hashes, item, docs) if len(hashes) else hashes
        if not len(seeds):
            continue
        hashes, item, at = hashes[seeds], item[seeds], at[seeds]
        order = np.argsort(hashes, kind="stable")
        items = Items(block.column("item_id").to_numpy(), words.hashes, words.first, hashes[order], item[order], at[order])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
        out = out.mapInArrow(_search(items, least_score), f"{columns}, _found {_LEAK}")
        out = out.withColumn("leaks", F.concat("leaks", "_found")).drop("_found")
    return out


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
