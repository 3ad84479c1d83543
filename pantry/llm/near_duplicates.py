"""Near-duplicate documents by weighted MinHash over bags of word shingles.

A document is a bag of shingles (runs of ``SHINGLE`` words) with their
counts, and two documents are near-duplicates if their bags overlap by
``SIMILARITY`` or more: the sum of the smaller counts over the sum of the
greater ones.

* Signatures follow BagMinHash. Each shingle throws points at the
  signature's registers in a Poisson process. The weight axis is cut into
  stretches [0, 1), [1, 2), [2, 4), [4, 8) ... with a process each, whose
  rate is the stretch's length; a point counts if it lies below the
  shingle's weight. A register keeps its earliest point. Points come in
  order of time, so a process stops once it is later than every register,
  which is after one or two points for most shingles.
* Signatures are cut into bands, and documents that agree in a band are
  candidates. A band that many share isn't taken pair by pair: its members
  are compared, by exact overlap, with the one whose bands are the most
  popular, which is at the centre of a group of edited copies. Only members
  that are still in different classes then meet again, with 64 times as
  many centres, and so on until each band is one class or every pair across
  its classes was compared. A link within a class couldn't change the
  classes, so nothing is lost by leaving those out. Nor is it by leaving out
  documents with so many shingles of their own that no partner of the sizes
  in the band could overlap them enough, or pairs that differ in more
  parities of their shingles than near-duplicates can differ in shingles.
* Equal texts are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.llm.words import mix, pack, split_words, text_chunks, unpack
from pantry.operators.graph import connected_components
from pantry.session import new_work_dir
from pantry.sources.files import write_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
_MORE_CENTRES = 64
_PARITY_WORDS = 16  # 64-bit words for the parities of a bag
ROWS = 4  # registers a band: a pair at 0.8 shares no band in 3 of 100,000 cases


def shingle_bags(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count) by text and hash. A text shorter than a shingle is one shingle; without words it has none."""
    words = split_words(texts)
    hashes, text, _ = words.runs(shingle)
    for size in range(1, shingle):
        short, of, _ = words.runs(size)
        whole = words.counts()[of] == size
        hashes, text = np.concatenate([hashes, short[whole]]), np.concatenate([text, of[whole]])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(fresh)
    return text[heads], hashes[heads], np.diff(np.append(heads, len(hashes)))


def signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Time of the earliest point in each register, one row for each text; infinite without shingles."""
    times = np.full(texts * registers, np.inf)
    stretch = np.zeros(len(hashes), np.int64)  # 0 is [0, 1), s is [2 ** (s - 1), 2 ** s)
    elements = [(text, hashes, counts, stretch)]
    while len(counts):
        low = np.int64(1) << stretch
        more = counts > low
        text, hashes, counts, stretch = text[more], hashes[more], counts[more], stretch[more] + 1
        elements.append((text, hashes, counts, stretch))
    text, hashes, counts, stretch = (np.concatenate(x) for x in zip(*elements))
    low = np.where(stretch > 0, np.int64(1) << np.maximum(stretch - 1, 0), 0)
    width = np.maximum(low, 1)
    state = mix(hashes + stretch.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    now = np.zeros(len(text))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        now = now - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
        place = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        register = text * registers + (place % np.uint64(registers)).astype(np.int64)
        weight = low + ((place >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        counted = weight < counts
        np.minimum.at(times, register[counted], now[counted])
        latest = times.reshape(texts, registers).max(1)
        going = now < latest[text]
        text, counts, low, width, state, now = (x[going] for x in (text, counts, low, width, state, now))
    return times.reshape(texts, registers)


def _band(bands: int, rows: int, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            n = batch.num_rows
            times = signatures(*shingle_bags(batch.column("text"), shingle), n, bands * rows)
            values = times.view(np.uint64).reshape(n, bands, rows)
            keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for i in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
            empty = np.isinf(times[:, 0])
            lengths = np.where(empty, 0, bands)
            flat = pa.array(keys[~empty].ravel().view(np.int64))
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy_of"), pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "copy_of", "bands"])

    return run


def _bags(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            text, hashes, counts = shingle_bags(batch.column("text"), shingle)
            # The k-th occurrence of a shingle is an element of its own: a bag becomes a sorted set.
            each = np.repeat(np.arange(len(counts)), counts)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
            element, of = mix(hashes[each] + nth.astype(np.uint64)), text[each]
            element = element[np.lexsort((element, of))]
            cuts = np.searchsorted(of, np.arange(batch.num_rows + 1))
            bags = [element[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            # One bit for each class of elements: is their number odd?
            parity = np.zeros((batch.num_rows, _PARITY_WORDS), np.uint64)
            word = (element >> np.uint64(6)) % np.uint64(_PARITY_WORDS)
            np.bitwise_xor.at(parity, (of, word.astype(np.int64)), np.uint64(1) << (element & np.uint64(63)))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * _PARITY_WORDS)
            parities = pa.ListArray.from_arrays(offsets, pa.array(parity.ravel().view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(bags, pa.binary()), parities], names=["doc_id", "bag", "parity"])

    return run


def _overlaps(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("a_bag"), batch.column("b_bag")):
                x, y = (np.frombuffer(bag.as_buffer(), np.uint64) for bag in (a, b))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    alike.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(shared >= similarity * (len(both) - shared) - 1e-9)
            yield pa.record_batch([batch.column("src"), batch.column("dst"), pa.array(alike, pa.bool_())], names=["src", "dst", "alike"])

    return run


def _stored(df: DataFrame) -> DataFrame:
    """Written to the shared checkpoint folder and read back: later steps are planned from real sizes."""
    return write_table(df, new_work_dir(df.sparkSession, "near-duplicates"))


def _verify(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) whose bags overlap enough."""
    joined = pairs.join(bags.select(F.col("doc_id").alias("src"), F.col("bag").alias("a_bag")), "src").join(
        bags.select(F.col("doc_id").alias("dst"), F.col("bag").alias("b_bag")), "dst"
    )
    checked = joined.select("src", "dst", "a_bag", "b_bag").mapInArrow(_overlaps(similarity), "src long, dst long, alike boolean")
    return checked.where("alike").select("src", "dst")


def _count_alone(blocks: int):
    """Bags to blocks of their elements, each element once for a whole batch; -1 stands for several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                bags = [np.frombuffer(bag.as_buffer(), np.uint64) for bag in part.column("bag")]
                elements, first, times = np.unique(np.concatenate(bags), return_index=True, return_counts=True)
                docs = np.where(times == 1, np.repeat(part.column("doc_id").to_numpy(), [len(b) for b in bags])[first], -1)
                block = (mix(elements) % np.uint64(blocks)).astype(np.int64)
                for b in np.unique(block):
                    yield pa.record_batch(
                        [pa.array([b]), pa.array([elements[block == b].tobytes()], pa.binary()), pa.array([pack(docs[block == b])], pa.binary())],
                        names=["block", "elements", "docs"],
                    )

    return run


def _alone_in_block(table: pa.Table) -> pa.Table:
    elements = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("elements")])
    docs = np.concatenate([unpack(x.as_py(), np.int64) for x in table.column("docs")])
    _, first, times = np.unique(elements, return_index=True, return_counts=True)
    docs, alone = np.unique(docs[first[times == 1]], return_counts=True)
    return pa.table({"doc_id": docs[docs >= 0], "alone": alone[docs >= 0]})


def _sizes(members: DataFrame, bags: DataFrame) -> DataFrame:
    """(doc_id, size, parity, alone): elements of each member's bag, their parities, and how many no other member has."""
    spark = members.sparkSession
    bags = bags.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 16)
    dealt = bags.mapInArrow(_count_alone(blocks), "block long, elements binary, docs binary")
    alone = dealt.groupBy("block").applyInArrow(_alone_in_block, "doc_id long, alone long").groupBy("doc_id").agg(F.sum("alone").alias("alone"))
    return bags.select("doc_id", (F.octet_length("bag") / 8).alias("size"), "parity").join(alone, "doc_id", "left").fillna(0, ["alone"])


def _able(members: DataFrame, similarity: float) -> DataFrame:
    """Members that could overlap enough with the smallest other member of their band."""
    least = members.groupBy("band").agg(F.min("size").alias("_least"))
    # Of a's elements at most size - alone are shared, so the union has alone more than the partner at least.
    possible = F.col("size") - F.col("alone") >= similarity * (F.greatest("_least", similarity * F.col("size")) + F.col("alone")) - 1e-9
    return members.join(least, "band").where(possible).drop("_least")


def _link(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the documents in ``members`` (band, doc_id, reach) that near-duplicate links connect."""
    spark = members.sparkSession
    classes = spark.createDataFrame([], "node long, component long")
    tested = spark.createDataFrame([], "src long, dst long")
    centres = 1
    while True:
        if centres == _MORE_CENTRES:
            members = _stored(members.join(_stored(_sizes(members, bags)), "doc_id"))
        if centres > 1:
            members = _able(members, similarity)
        placed = members.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        split = placed.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b").select("band")
        placed = _stored(placed.join(split, "band").select(*members.columns, "component"))
        if placed.isEmpty():
            return classes
        order = Window.partitionBy("band").orderBy(F.col("reach").desc(), "doc_id")
        centre = placed.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= centres)
        about = {"doc_id": "_centre", "component": "_class", "size": "_size", "alone": "_alone", "parity": "_parity"}
        centre = centre.select("band", *[F.col(name).alias(new) for name, new in about.items() if name in centre.columns])
        met = placed.join(centre, "band").where("component != _class")
        if centres > 1:
            shared = F.least(F.col("size") - F.col("alone"), F.col("_size") - F.col("_alone"))
            met = met.where(shared >= similarity * (F.col("size") + F.col("_size") - shared) - 1e-9)
            # An element that only one of two bags has changes one parity, so they differ by as many elements as parities at least.
            differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("_parity")[i])) for i in range(_PARITY_WORDS))
            met = met.where(differ * (1 + similarity) <= (1 - similarity) * (F.col("size") + F.col("_size")) + 1e-9)
        pairs = met.select(F.least("doc_id", "_centre").alias("src"), F.greatest("doc_id", "_centre").alias("dst")).distinct()
        pairs = _stored(pairs.join(tested, ["src", "dst"], "left_anti"))
        known = classes.where("node != component").select(F.col("component").alias("src"), F.col("node").alias("dst"))
        classes = connected_components(_verify(pairs, bags, similarity).unionByName(known))
        tested = tested.unionByName(pairs)
        members = placed.join(centre, (placed["band"] == centre["band"]) & (placed["doc_id"] == centre["_centre"]), "left_anti").drop("component")
        centres *= _MORE_CENTRES


def near_duplicate_classes(
    docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """(doc_id, class_id, copy_of) for every row of ``docs``.

    copy_of is the smallest id with the very same text, class_id the smallest
    id among all documents that chains of near-duplicates connect. Null and
    empty texts are equal to each other. A null doc_id gets the class of its
    text, and is null there too if no row with that text has an id. Repeated
    ids are taken to be one document where their texts agree; where they
    don't, the id joins the classes of its texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select("doc_id", F.md5("text").alias("copy_of"), "text")
    signed = _stored(named.mapInArrow(_band(bands, rows, shingle), "doc_id long, copy_of string, bands array<long>"))
    first = signed.groupBy("copy_of").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("first"))
    keys = first.where("first is not null").select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    sizes = keys.groupBy("band").agg(F.count("*").alias("_size")).where("_size > 1")
    shared = _stored(keys.join(sizes, "band"))
    reach = shared.groupBy("doc_id").agg(F.sum("_size").alias("reach"))
    # Hashing the few ids spares sorting whole texts.
    bags = _stored(texts.join(reach.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(_bags(shingle), "doc_id long, bag binary, parity array<long>"))
    classes = _link(shared.join(reach, "doc_id").select("band", "doc_id", "reach"), bags, similarity)
    classes = classes.select(F.col("node").alias("first"), "component")
    known = first.select("copy_of", "first").join(classes, "first", "left")
    return signed.select("doc_id", "copy_of").join(known, "copy_of").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"), F.col("first").alias("copy_of")
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{path}/documents.parquet"))
