"""A text quality classifier: naive Bayes log-count ratios under a linear support vector machine.

A text is the set of its n-grams: its words, and runs of up to three word
shapes. A shape says how a word is written (case, digits, how many
symbols) and how far back the same word stood last, so that shouting,
tables, symbol noise and repetition show in any language. Each n-gram is
scaled by the log of how much more often good texts have it than bad
ones; a linear model with hinge loss is then fitted by dual coordinate
descent.

The fit takes a sample of labelled texts of at most ``SAMPLE`` rows, so it
costs the same for any corpus. Their n-grams are found where the texts are;
only the numbers of the n-grams travel to the place of the fit. Scoring is
one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import mix, split_words, text_chunks

SAMPLE = 12_000
WORD_BUCKETS = 1 << 18
SHAPE_BUCKETS = 1 << 12
_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS
_UPPER, _LOWER, _DIGIT, _SYMBOL = (np.zeros(256, np.int32) for _ in range(4))
_UPPER[ord("A") : ord("Z") + 1] = 1
_LOWER[ord("a") : ord("z") + 1] = 1
_DIGIT[ord("0") : ord("9") + 1] = 1
_SYMBOL[33:127] = 1
_SYMBOL -= _UPPER + _LOWER + _DIGIT


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each n-gram that a text has, once each, by text."""
    words = split_words(texts)
    n, count = len(words.hashes), words.counts()
    text = np.repeat(np.arange(len(count)), count)

    def of_kind(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.raw], dtype=np.int32)])
        return sums[words.ends] - sums[words.starts]

    upper, lower, digits, symbols = map(of_kind, (_UPPER, _LOWER, _DIGIT, _SYMBOL))
    order = np.lexsort((np.arange(n), words.hashes, text))
    same = (words.hashes[order][1:] == words.hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    gap = np.zeros(n, np.int64)
    gap[order[1:]] = np.where(same, np.diff(order), 0)
    back = np.ceil(np.log2(np.minimum(gap, 32) + 1)).astype(np.int64)
    shape = ((np.minimum(upper, 2) * 2 + (lower > 0)) * 2 + (digits > 0)) * 4 + np.minimum(symbols, 3)
    shape = (shape * 7 + back).astype(np.uint64) + np.uint64(1)

    seen = np.zeros(len(count) * SHAPE_BUCKETS, bool)
    gram = np.zeros(n, np.uint64)
    for size in range(1, 4):
        gram = mix(gram * np.uint64(1000003) + np.concatenate([shape[size - 1 :], np.zeros(min(size - 1, n), np.uint64)]))
        inside = np.arange(n) + size <= words.first[text + 1]
        seen[text[inside] * SHAPE_BUCKETS + (gram[inside] % np.uint64(SHAPE_BUCKETS)).astype(np.int64)] = True
    shapes = np.flatnonzero(seen)
    first = order[np.concatenate([[True], ~same])[:n]]
    lexical = text[first] * _FEATURES + SHAPE_BUCKETS + (words.hashes[first] % np.uint64(WORD_BUCKETS)).astype(np.int64)
    both = np.unique(np.concatenate([shapes // SHAPE_BUCKETS * _FEATURES + shapes % SHAPE_BUCKETS, lexical]))
    return both // _FEATURES, both % _FEATURES


@dataclass
class QualityModel:
    """Weight of each n-gram, and how a margin becomes a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; the model's middle for texts without words."""
        text, feature = features(texts)
        sums = np.bincount(text, self.weights[feature], len(texts))
        length = np.sqrt(np.maximum(np.bincount(text, minlength=len(texts)), 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * sums / length + self.offset, -30, 30)))


def _descend(rows: list[np.ndarray], ratio: np.ndarray, good: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent, one text at a time."""
    weights, dual = np.zeros(_FEATURES), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    length = np.sqrt([max(len(r), 1) for r in rows])
    norms = np.array([ratio[r] @ ratio[r] for r in rows]) / length**2
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(np.flatnonzero(norms > 0)):
            scaled = ratio[rows[i]] / length[i]
            step = (1 - sign[i] * (weights[rows[i]] @ scaled)) / norms[i]
            new = min(max(dual[i] + step, 0.0), most[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * scaled
                dual[i] = new
    return weights * ratio


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back margins, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit to the features of labelled texts. With texts of one class only, or none, every score is that class's share."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(_FEATURES), 0.0, 0.0 if not len(good) else (4.0 if good[0] else -4.0))
    held = np.arange(len(rows)) % 5 == 0
    if not (0 < good[held].sum() < held.sum() and 0 < good[~held].sum() < (~held).sum()):
        held = np.zeros(len(rows), bool)

    def counts(which: np.ndarray) -> np.ndarray:
        total = np.ones(_FEATURES)
        for i in np.flatnonzero(which):
            total[rows[i]] += 1  # a text has each n-gram once
        return total / (which.sum() + 2)

    ratio = np.log(counts(~held & good) / counts(~held & ~good))
    weights = _descend([r for r, h in zip(rows, held) if not h], ratio, good[~held], cost, rounds)
    test = held if held.any() else ~held
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in np.flatnonzero(test)])
    return QualityModel(weights, *_calibrate(margins, good[test]))


def is_held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        text, feature = features(batch.column("text"))
        cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        rows = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())], names=["doc_id", "quality", "features"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit to the documents of at most ``sample`` labels, picked by a hash of their ids.

    Labels that are null, held out or without a document are not used.
    """
    usable = labels.where("quality is not null and doc_id is not null").where(~is_held_out(F.col("doc_id")))
    picked = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = labelled.mapInArrow(_feature_rows, "doc_id long, quality int, features binary").orderBy("doc_id", "quality", "features").toArrow()
    return fit([np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("features")], rows.column("quality").to_numpy() > 0)


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, higher for better texts; it replaces a column of that name.

    Null texts score like empty ones.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.record_batch([*batch.columns, pa.array(shared.value.score(batch.column("text")))], names=[*batch.schema.names, name])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, `{name}` double")


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    scored = score(docs, train(docs, spark.read.parquet(f"{path}/labels.parquet")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
