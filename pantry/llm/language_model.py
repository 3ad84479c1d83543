"""Stupid-backoff scores of documents under a word-bigram model of the whole corpus.

The score of a word after another is the share of that pair among all
pairs with the same first word, or ``BACKOFF`` times the word's own share
if no other document has the pair. A document's own pairs are taken off the
counts first, so a text can't vouch for itself. The logs are summed for
each document.

All words and pairs are counted exactly, in tables partitioned by hash into
blocks, so the model grows with the corpus:

* Word counts are written once. Every task gets a copy of those of common
  words, over 1/``COMMON`` of the corpus. Pairs with a rarer word travel to
  the block that has the word's count.
* Other pairs are counted where they meet, in the block of the pair's hash.
* The ``FREQUENT`` most frequent pairs of a sample are counted together
  with the words, so that no block gets a pair from every document. The
  sample only decides where a pair is counted.
* Each block adds up what it knows of every document. Those sums travel
  packed, many documents to a row, to where a document's sums are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import CHUNK_BYTES, block_count, mix, pack, split_words, squeeze, text_chunks, unpack, unsqueeze
from pantry.session import new_work_dir, session_with
from pantry.sources.files import write_table

BACKOFF = 0.4
COMMON = 1 << 20
FREQUENT = 1 << 18
BATCH = "4m"
_SAMPLE = 0.02
_PIECE_BYTES = CHUNK_BYTES // 8  # text whose words are split and looked up at once
_SHARE_BITS = 3  # a block's pairs are compared in 2**3 shares
_UNIT = 1000.0  # logs travel as whole thousandths
_SUMS = ("rows", "n_words", "scores")
_FIRST, _SECOND, _START = 0, 1, 2  # what a row asks of its block: see _score_block
_TYPES = {"pair": np.uint64, "row": np.int64, "times": np.uint32, "gain": np.int32, "word": np.uint64, "part": np.uint8}


def _look_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The count of each wanted hash, 0 if it is not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, counts[place], 0)


def _sums(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their times, and the sum for each given key."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    heads = np.flatnonzero(fresh)
    total = np.add.reduceat(times[order].astype(np.int64), heads) if len(heads) else np.zeros(0, np.int64)
    each = np.empty(len(keys), np.int64)
    each[order] = np.repeat(total, np.diff(np.append(heads, len(keys))))
    return keys[order][heads], total, each


def _deal(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order by block, where each block begins and the last ends, the blocks)."""
    block = (mix(hashes) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
    return order, cuts, block[order][cuts[:-1]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Small slices of the rows, in lists of about CHUNK_BYTES of text.

    Working arrays take many times the text they come from, so they are made for
    one slice at a time. What a whole list gives is sent together, as it compresses better.
    """
    pieces, size = [], 0
    for piece in text_chunks(batches, size=_PIECE_BYTES):
        pieces.append(piece)
        size += piece.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield pieces
            pieces, size = [], 0
    if pieces:
        yield pieces


def _sampled_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pieces in _pieces(batches):
        pair, times = np.unique(np.concatenate([split_words(piece.column("text")).runs(2)[0] for piece in pieces]), return_counts=True)
        yield pa.record_batch([pa.array(pair.view(np.int64)), pa.array(times)], names=["pair", "n"])


def _frequent_pairs(docs: DataFrame) -> np.ndarray:
    counted = docs.select("text").sample(_SAMPLE, seed=0).mapInArrow(_sampled_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n")).limit(FREQUENT).select("pair").toArrow()
    return np.sort(top.column("pair").to_numpy().view(np.uint64))


def _count(frequent, blocks: int):
    """Texts to blocks of the counts of their words and frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = frequent.value
        once = np.ones(len(some), np.int64)
        for pieces in _pieces(batches):
            found, total = [], 0
            for piece in pieces:
                words = split_words(piece.column("text"))
                pair, text, _ = words.runs(2)
                named = piece.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                pair = pair[named[text]]
                found += [words.hashes, pair[_look_up(some, once, pair) > 0]]
                total += len(words.hashes)
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            order, cuts, block = _deal(keys, blocks)
            keys, n = keys[order], n[order].astype(np.int64)
            n_words = np.zeros(len(block), np.int64)
            n_words[:1] = total
            rows = [pa.array([squeeze(x[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, n)]
            yield pa.record_batch([pa.array(block), *rows, pa.array(n_words)], names=["block", "keys", "counts", "n_words"])

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    keys, times = (np.concatenate([unsqueeze(x, t) for x in table.column(n).to_pylist()]) for n, t in (("keys", np.uint64), ("counts", np.int64)))
    keys, total, _ = _sums(keys, times)
    n_words = sum(table.column("n_words").to_pylist())
    return pa.table({"block": table.column("block")[:1], "keys": pa.array([squeeze(keys)], pa.binary()), "counts": pa.array([squeeze(total)], pa.binary()), "n_words": [n_words]})


def _shared_counts(frequent, least: int):
    """The counts that every task gets: of words and pairs over ``least``, and of the frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = frequent.value
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unsqueeze(keys, np.uint64), unsqueeze(counts, np.int64)
                kept = (counts > least) | (_look_up(some, np.ones(len(some), np.int64), keys) > 0)
                yield pa.record_batch([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept])], names=["key", "n"])

    return run


def _ask(batch: pa.RecordBatch, keys: np.ndarray, counts: np.ndarray, total: int) -> tuple[dict[str, list[np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """What the texts ask of the blocks, and (ids, scores without the answers, word counts) of the documents.

    Each column of the questions is a list of its ``_FIRST``, ``_SECOND`` and ``_START`` rows.
    """
    ids = batch.column("_row").to_numpy()
    words = split_words(batch.column("text"))
    pair, text, at = words.runs(2)
    order = np.lexsort((pair, text))
    fresh = np.ones(len(pair), bool)
    fresh[1:] = (pair[order][1:] != pair[order][:-1]) | (text[order][1:] != text[order][:-1])
    heads = np.flatnonzero(fresh)
    times = np.diff(np.append(heads, len(pair)))
    pair, text, place = pair[order][heads], text[order][heads], (words.first[text] + at)[order][heads]
    count = _look_up(keys, counts, words.hashes)
    common, logs = count > 0, np.log(np.maximum(count, 1))  # a rare word's log is added in its block
    before, alone = logs[place], np.log(BACKOFF / total) + logs[place + 1]
    others = _look_up(keys, counts, pair)
    known = (others > 0) & common[place] & common[place + 1]
    others = others - times
    score = np.where(known & (others > 0), np.log(np.maximum(others, 1)) - before, alone)
    begun = np.flatnonzero(words.counts() > 0)
    first = words.first[begun]
    start = np.zeros(batch.num_rows)
    start[begun] = logs[first] - np.log(total)
    base = start + np.bincount(text, score * times, batch.num_rows)

    rest = np.flatnonzero(~known)
    second = rest[~common[place[rest] + 1]]
    begun, first = begun[~common[first]], first[~common[first]]
    none = np.zeros(len(second) + len(first))
    values = {
        "pair": [pair[rest], pair[second], np.zeros(len(first))],
        "row": [ids[text[rest]], ids[text[second]], ids[begun]],
        "times": [times[rest], times[second], np.ones(len(first))],
        "gain": [np.round((before + alone)[rest] * _UNIT), none[: len(second)], none[len(second) :]],
        "word": [np.where(common[place[rest]], 0, words.hashes[place[rest]]), words.hashes[place[second] + 1], words.hashes[first]],
        "part": [np.full(len(rest), _FIRST), np.full(len(second), _SECOND), np.full(len(first), _START)],
    }
    return {name: [x.astype(_TYPES[name]) for x in value] for name, value in values.items()}, ids, base, words.counts()


def _pair_blocks(shared, blocks: int):
    """Texts to blocks of their pairs, and what is known of each document's score without them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches):
            asked, *known = zip(*(_ask(piece, *shared.value) for piece in pieces))
            ids, base, n_words = (np.concatenate(x) for x in known)
            values = {name: np.concatenate([x for part in zip(*(a[name] for a in asked)) for x in part]) for name in _TYPES}
            del asked
            order, cuts, block = _deal(np.where(values["word"] > 0, values["word"], values["pair"]), blocks)
            rows = {name: [squeeze(value[order[a:b]]) for a, b in zip(cuts, cuts[1:])] + [None] for name, value in values.items()}
            yield pa.record_batch(
                [
                    pa.array([*block.tolist(), int(ids[0] % blocks)], pa.int64()),
                    *(pa.array(v, pa.binary()) for v in rows.values()),
                    pa.array([None] * len(block) + [pack(ids) + base.tobytes() + pack(n_words)], pa.binary()),
                ],
                names=["block", *rows, "base"],
            )

    return run


def _add_up(rows: list[np.ndarray], *values: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Distinct rows in order, and the sums of their values."""
    row, inverse = np.unique(np.concatenate(rows), return_inverse=True)
    return row, *(np.bincount(inverse, np.concatenate(v), len(row)) for v in values)


def _score_block(groups: int):
    """Sums for each document over one block, packed by ``groups`` of documents.

    A ``_FIRST`` row adds what its pair gains if other documents have it too,
    a ``_SECOND`` row the log count of the pair's second word if none has,
    and a ``_START`` row that of the word which begins the text.
    """

    def run(table: pa.Table) -> pa.Table:
        rows, sums, lengths = [], [], []
        for data in table.column("base").drop_null().to_pylist():
            third = len(data) // 3
            rows.append(unpack(data[:third], np.int64))
            sums.append(np.frombuffer(data[third : 2 * third], np.float64))
            lengths.append(unpack(data[2 * third :], np.int64))
        counted = table.filter(table.column("keys").is_valid())
        blocks = table.filter(table.column("pair").is_valid())
        if blocks.num_rows:
            values = {n: np.concatenate([unsqueeze(x, t) for x in blocks.column(n).to_pylist()]) for n, t in _TYPES.items()}
            keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            if counted.num_rows:
                keys, counts = unsqueeze(counted.column("keys")[0].as_py(), np.uint64), unsqueeze(counted.column("counts")[0].as_py(), np.int64)
            share = (values["pair"] >> np.uint64(64 - _SHARE_BITS)).astype(np.uint8)
            for number in range(1 << _SHARE_BITS):
                own = np.flatnonzero(share == number)
                pair, row, times, gain, word, part = (values[n][own] for n in _TYPES)
                others = _sums(pair + mix(part.astype(np.uint64)), times)[2] - times
                seen = (others > 0) & (part != _START)
                used = np.flatnonzero(seen == (part == _FIRST))
                row, times, gain, word, part, others = (x[used] for x in (row, times, gain, word, part, others))
                log_count = np.zeros(len(word))
                rare = np.flatnonzero(word)
                log_count[rare] = np.log(_look_up(keys, counts, word[rare]))
                rows.append(row)
                sums.append(times * np.where(part == _FIRST, np.log(np.maximum(others, 1)) - gain / _UNIT - log_count, log_count))
                lengths.append(np.zeros(len(row)))
            del values
        if not rows:
            return pa.table({name: pa.array([], pa.int64() if name == "group" else pa.binary()) for name in ("group", *_SUMS)})
        row, n_words, score = _add_up(rows, lengths, sums)
        order, cuts, group = _deal(row.view(np.uint64), groups)
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {
                "group": group,
                "rows": pa.array([squeeze(np.diff(row[p], prepend=0)) for p in parts], pa.binary()),
                "n_words": pa.array([squeeze(n_words[p].astype(np.int64)) for p in parts], pa.binary()),
                "scores": pa.array([squeeze(np.round(score[p] * _UNIT).astype(np.int64)) for p in parts], pa.binary()),
            }
        )

    return run


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The scores of one group of documents from the sums of all blocks; holds a few numbers for each document."""
    have: list[list[np.ndarray]] = [[], [], []]
    for batch in batches:
        for rows, *values in zip(*(batch.column(name).to_pylist() for name in _SUMS)):
            for column, value in zip(have, (np.cumsum(unsqueeze(rows, np.int64)), *(unsqueeze(v, np.int64) for v in values))):
                column.append(value)
        have = [[column] for column in _add_up(*have)]
    row, n_words, score = (column[0] for column in have)
    yield pa.record_batch({"doc_id": row, "n_words": n_words.astype(np.int64), "log_score": score / _UNIT})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (natural log, summed over the words) and word_score (its mean) of each document.

    Null and empty texts have no words and score 0. Copies of a text vouch
    for each other. Rows that share a doc_id are parts of one document and
    are summed; rows without a doc_id are not scored, and add their words to
    the corpus but no pairs.
    """
    spark = docs.sparkSession
    blocks = block_count(docs)
    frequent = spark.sparkContext.broadcast(_frequent_pairs(docs))
    schema = "block long, keys binary, counts binary, n_words long"
    counted = docs.select("doc_id", "text").mapInArrow(_count(frequent, blocks), schema).groupBy("block").applyInArrow(_add_counts, schema)
    counted = write_table(counted, new_work_dir(spark, "word-counts"))
    total = counted.agg(F.sum("n_words")).first()[0] or 1
    common = counted.mapInArrow(_shared_counts(frequent, total // COMMON), "key long, n long").toArrow()
    keys, counts = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], counts[order], total))
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("_row"), "text")
    schema = "block long, " + ", ".join(f"{name} binary" for name in (*_TYPES, "base"))
    pairs = named.mapInArrow(_pair_blocks(shared, blocks), schema).unionByName(counted.drop("n_words"), allowMissingColumns=True)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums = pairs.groupBy("block").applyInArrow(_score_block(groups), "group long, rows binary, n_words binary, scores binary")
    summed = sums.groupBy("group").applyInArrow(_add_sums, "doc_id long, n_words long, log_score double")
    return summed.withColumn("word_score", F.coalesce(F.try_divide("log_score", "n_words"), F.lit(0.0)))


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document's text is under the corpus.

    Texts reach Python in batches of ``BATCH``: by Spark's own setting, 10,000 long
    texts can take tens of MB, several times over in the executor and in Python.
    """
    small = session_with(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH})
    return backoff_scores(small.read.parquet(f"{path}/documents.parquet"))
