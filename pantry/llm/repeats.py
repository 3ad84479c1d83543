"""Passages that already stand in an earlier document, found by relative Lempel-Ziv parsing.

Each document is parsed against the documents with smaller ids. A factor
is a stretch of words that stands as a whole at one place of one of them;
factors of at least ``window`` words are duplicate spans, anything shorter
is kept as it is. A factor goes on for as long as its source does, or until
its next words have an earlier source.

The reference text is not held in one place. Its phrases (every run of
``window`` words) are indexed in blocks that Spark deals out by hash:

1. The phrases that share their rarest-hash ``SEED`` words stand next to
   each other in a text, so they travel to a block together as one run:
   the seed's hash and the hash of each phrase.
2. Each block keeps the earliest place of each phrase and answers, for
   each run, which of its phrases can be copied and from where.
3. The answers of a document are put in order and joined greedily into
   factors. A phrase that lies across the boundary of two factors has an
   answer of its own, so a copy that crosses a boundary isn't missed.

A phrase that many documents of one input chunk share is sent once for
the chunk; the other documents of the chunk are answered at once. So the
copies of a passage add to a block with the number of chunks, not with
the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import block_count, mix, pack, split_words, text_chunks, text_tags, unpack

WINDOW = 13
SEED = 4
_PIECES = "doc_id long, tag long, start int, phrases int, source_id long, source_start int"
_PIECE_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("tag", pa.int64()), ("start", pa.int32()), ("phrases", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())]
)
_FACTOR = ("start", "end", "source_id", "source_start")
_BLOCK_COLUMNS = ("seed", "length", "doc", "tag", "start", "phrase", "found")
_TYPES = {"seed": np.uint64, "length": np.uint8, "doc": np.int64, "tag": np.uint32, "start": np.int32, "phrase": np.uint64}


def _earliest(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each phrase which of the equal ones comes first, by document id and place there."""
    order = np.lexsort((at, docs, keys))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    heads = np.flatnonzero(fresh)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(order[heads], np.diff(np.append(heads, len(keys))))
    return out


def _pieces(doc: np.ndarray, tag: np.ndarray, at: np.ndarray, source: np.ndarray, place: np.ndarray) -> pa.Table:
    """Stretches of neighbouring phrases that are neighbours in one source document too."""
    if not len(doc):
        return _PIECE_ARROW.empty_table()
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (place[1:] != place[:-1] + 1)
    heads = np.flatnonzero(fresh)
    sizes = np.diff(np.append(heads, len(doc)))
    columns = (doc[heads], tag[heads].astype(np.int64), at[heads].astype(np.int32), sizes.astype(np.int32), source[heads], place[heads].astype(np.int32))
    return pa.table(list(columns), schema=_PIECE_ARROW)


def _phrase_blocks(window: int, blocks: int):
    """Texts to rows of (block, runs of phrases), and the answers already known within a chunk."""
    span = window - SEED + 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            ids, tags = batch.column("doc_id").to_numpy(), text_tags(batch.column("text"))
            words = split_words(batch.column("text"))
            phrase, text, at = words.runs(window)
            if not len(phrase):
                continue
            seeds, _, _ = words.runs(SEED)
            seed_first = np.concatenate([[0], np.cumsum(np.maximum(words.counts() - (SEED - 1), 0))])
            low, step = seeds, 1
            while step < span:  # smallest seed hash of each phrase, by doubling
                by = min(step, span - step)
                low = np.minimum(low[:-by], low[by:])
                step += by
            seed = low[seed_first[text] + at]
            doc = ids[text]
            first = _earliest(phrase, doc, at)
            known = doc[first] < doc
            first = first[known]
            found = _pieces(doc[known], tags[text[known]], at[known], doc[first], at[first])
            seed, phrase, text, at, doc = (x[~known] for x in (seed, phrase, text, at, doc))
            fresh = np.ones(len(seed), bool)
            fresh[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)
            fresh |= (np.arange(len(seed)) - np.maximum.accumulate(np.where(fresh, np.arange(len(seed)), 0))) % 250 == 0
            heads = np.flatnonzero(fresh)
            length = np.diff(np.append(heads, len(seed)))
            block = (mix(seed[heads]) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
            block_of_phrase = np.repeat(block, length)
            phrases = phrase[np.argsort(block_of_phrase, kind="stable")]
            phrase_cuts = np.concatenate([[0], np.cumsum(length[order])])
            heads, length = heads[order], length[order].astype(np.uint8)
            values = {"seed": seed[heads], "length": length, "doc": doc[heads], "tag": tags[text[heads]], "start": at[heads].astype(np.int32)}
            rows: dict[str, list] = {name: [] for name in ("block", *_BLOCK_COLUMNS)}
            for a, b in zip(cuts, cuts[1:]):
                rows["block"].append(int(block[order[a]]))
                for name, value in values.items():
                    rows[name].append(pack(value[a:b]))
                rows["phrase"].append(phrases[phrase_cuts[a] : phrase_cuts[b]].tobytes())
                rows["found"].append(None)
            if found.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, found.schema) as out:
                    out.write_table(found)
                rows["block"].append(int(mix(ids[:1].view(np.uint64))[0] % np.uint64(blocks)))
                for name in _BLOCK_COLUMNS[:-1]:
                    rows[name].append(None)
                rows["found"].append(sink.getvalue().to_pybytes())
            yield pa.record_batch(
                [pa.array(rows["block"], pa.int64()), *(pa.array(rows[n], pa.binary()) for n in _BLOCK_COLUMNS)],
                names=["block", *_BLOCK_COLUMNS],
            )

    return index


def _answer_block(table: pa.Table) -> pa.Table:
    """Which phrases of one block's runs stand in an earlier document."""
    found = [pa.ipc.open_stream(x).read_all() for x in table.column("found").drop_null().to_pylist()]
    runs = table.filter(table.column("seed").is_valid())
    if runs.num_rows:
        get = {n: np.concatenate([unpack(x, t) for x in runs.column(n).to_pylist()]) for n, t in _TYPES.items() if n != "phrase"}
        phrase = np.concatenate([np.frombuffer(x, np.uint64) for x in runs.column("phrase").to_pylist()])
        run = np.repeat(np.arange(len(get["length"])), get["length"])
        inside = np.arange(len(run)) - np.repeat(np.cumsum(get["length"], dtype=np.int64) - get["length"], get["length"])
        doc, at = get["doc"][run], get["start"][run] + inside.astype(np.int32)
        first = _earliest(phrase, doc, at)
        hit = doc[first] < doc
        first = first[hit]
        found.append(_pieces(doc[hit], get["tag"][run[hit]], at[hit], doc[first], at[first]))
    return pa.concat_tables(found)


def copied_pieces(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of phrases of each document that an earlier document has too.

    Columns: doc_id, tag (CRC-32 of the text), start (word), phrases (how
    many phrases of ``window`` words start there in a row), source_id (an
    earlier document with them), source_start (the word where they start
    there). Rows without a doc_id have no place in
    the order: they neither copy nor serve as a source.
    """
    blocks = block_count(docs)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    schema = "block long, " + ", ".join(f"{name} binary" for name in _BLOCK_COLUMNS)
    return named.mapInArrow(_phrase_blocks(window, blocks), schema).groupBy("block").applyInArrow(_answer_block, _PIECES)


def parse(pieces: list[dict], window: int) -> list[tuple[int, int, int, int]]:
    """Greedy factors (start, end, source, start in the source) from one document's copied phrases.

    From the first phrase that can be copied, a factor runs on as long as
    the phrases keep following each other in one source; the next factor
    starts with the phrase after that, even where its words overlap the
    factor before.
    """
    factors: list[tuple[int, int, int, int]] = []
    for start, phrases, source, place in sorted((p["start"], p["phrases"], p["source_id"], p["source_start"]) for p in pieces):
        end = start + phrases + window - 1
        first, last, same, begin = factors[-1] if factors else (0, 0, None, 0)
        if same == source and start <= last - window + 1 and place - start == begin - first:
            factors[-1] = (first, max(end, last), source, begin)
        else:
            factors.append((start, end, source, place))
    return factors


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = []
            for text, pieces in zip(batch.column("text"), batch.column("pieces")):
                words = text.as_py().encode().split() if text.is_valid else []
                factors = parse(pieces.as_py() or [], window)
                kept, done = [], 0
                for start, end, *_ in factors:
                    kept += words[done:start]
                    done = max(done, end)
                kept += words[done:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), [dict(zip(_FACTOR, f)) for f in factors]))
            n, removed, texts, spans = zip(*rows)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(texts, pa.string()),
                    pa.array(spans, pa.list_(pa.struct([(name, pa.int64() if name == "source_id" else pa.int32()) for name in _FACTOR]))),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "factors"],
            )

    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the passages that an earlier document has.

    Returns doc_id, n_words, n_removed, kept_text (the kept words joined by
    one space) and factors (start, end, source_id, source_start; places count words). Passages are
    judged on the documents as given, not on what is left of them. A null
    text has no words; texts shorter than ``window`` words are kept whole;
    rows with the same doc_id don't count as earlier than each other, and
    repeated rows come back as often as they are given.
    """
    pieces = copied_pieces(docs, window).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("start", "phrases", "source_id", "source_start")).alias("pieces")
    )
    tagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.crc32("text"), F.lit(0)).alias("tag"))
    joined = tagged.join(pieces, ["doc_id", "tag"], "left").select("doc_id", "text", "pieces")
    schema = "doc_id long, n_words long, n_removed long, kept_text string, factors array<struct<start: int, end: int, source_id: long, source_start: int>>"
    return joined.mapInArrow(_cut(window), schema)


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the corpus with the passages of 13 words or more removed that an earlier one has."""
    kept = remove_repeats(spark.read.parquet(f"{path}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
