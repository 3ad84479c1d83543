"""SimHash fingerprints of documents, linked by covering locality-sensitive hashing.

* A document's fingerprint has 64 bits. Bit i is 1 if it is set in over half
  of the hashes of the document's shingles, so small edits flip few bits.
* Bit positions are dealt to the non-zero vectors of ``radius + 1`` bits.
  Each such vector also gives a mask: the positions whose vector has an odd
  number of bits in common with it. Any ``radius`` positions leave one mask
  that holds none of them, since so few vectors can't span the space. So two
  fingerprints that differ in ``radius`` bits at most are equal under one
  mask at least: no link is missed, whatever the data.
* Fingerprints that are equal under a mask share a bucket. Inside it they
  are compared by following links from one to the next, which gives as many
  links as connect its members, not all pairs. A bucket with more than
  ``MOST`` members is dealt out again: its free positions are cut into
  parts, and each choice of ``radius`` parts that may differ gives a bucket
  of its own, where so few positions are left free that it can't hold many
  fingerprints.
* Equal fingerprints are one throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import text_chunks
from pantry.operators.graph import connected_components
from pantry.session import new_work_dir
from pantry.sources.files import write_table

SHINGLE = 3
RADIUS = 3
MOST = 1024
BITS = 64
_FREE = 4  # positions in each part of a bucket that is dealt out again
_BLOCK = 1 << 15
_SEED = 42
# The five primes of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42 of data[start:end] for each range."""
    sizes = ends - starts
    padded = data + bytes(8)
    eight, four = (np.ndarray(len(data) + 1, kind, padded, strides=(1,)) for kind in ("<u8", "<u4"))
    state = sizes.astype(np.uint64) + np.uint64(_SEED) + _P5
    at = starts.copy()
    for _ in range(3):
        more = at + 8 <= ends
        if not more.any():
            break
        lane = _turn(eight[np.where(more, at, 0)] * _P2, 31) * _P1
        state = np.where(more, _turn(state ^ lane, 27) * _P1 + _P4, state)
        at += 8 * more
    more = at + 4 <= ends
    state = np.where(more, _turn(state ^ four[np.where(more, at, 0)].astype(np.uint64) * _P1, 23) * _P2 + _P3, state)
    at += 4 * more
    raw = np.frombuffer(padded, np.uint8)
    for _ in range(3):
        more = at < ends
        state = np.where(more, _turn(state ^ raw[np.where(more, at, 0)].astype(np.uint64) * _P5, 11) * _P1, state)
        at += more
    state = (state ^ (state >> np.uint64(33))) * _P2
    state = (state ^ (state >> np.uint64(29))) * _P3
    state ^= state >> np.uint64(32)
    for i in np.flatnonzero(sizes >= 32):  # the function reads these in another way
        state[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], _SEED)
    return state


def simhash(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """Fingerprint of each text over its runs of ``shingle`` words, A-Z in lower case, with repeats.

    A shorter text is one shingle. Null and wordless texts have the fingerprint 0.
    """
    tidy = [b" ".join(t.as_buffer().to_pybytes().lower().split()) if t.is_valid else b"" for t in texts.cast(pa.large_binary())]
    data = b" ".join(t for t in tidy if t)
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data)) if data else np.zeros(0, np.int64)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    words = np.array([t.count(b" ") + 1 if t else 0 for t in tidy], np.int64)
    first = np.cumsum(words) - words
    runs = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    upto = np.cumsum(runs)
    ones = np.zeros((len(tidy), BITS), np.int64)
    for low in range(0, int(runs.sum()), _BLOCK):
        run = np.arange(low, min(low + _BLOCK, upto[-1]))
        text = np.searchsorted(upto, run, side="right")
        start = first[text] + run - (upto - runs)[text]
        end = np.minimum(start + shingle, first[text] + words[text]) - 1
        hashes = hash_ranges(data, starts[start], ends[end])
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        ones[text[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _sign(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            prints = simhash(batch.column("text"), shingle).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    return run


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of the 64 positions, one of which misses any given ``radius`` positions."""
    vectors = range(1, 2 ** (radius + 1))
    dealt = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, own in enumerate(dealt) if (own & v).bit_count() % 2) for v in vectors]


def finer_masks(mask: int, radius: int = RADIUS) -> list[int]:
    """Masks that hold ``mask`` and more, one of which misses any given ``radius`` positions outside ``mask``."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    parts = [free[i : i + _FREE] for i in range(0, len(free), _FREE)]
    every = 2**BITS - 1
    return [every - sum(1 << i for part in chosen for i in part) for chosen in combinations(parts, min(radius, len(parts)))]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def links_within(members: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Pairs of the distinct ``members`` at ``radius`` or less that connect all that such pairs connect."""
    src: list[int] = []
    dst: list[int] = []
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found = left[near]
                src += [int(at)] * len(found)
                dst += found.tolist()
                reached += list(found)
                left = left[~near]
    return src, dst


def _link(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("members")
            flat = buckets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = buckets.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            # Most buckets are pairs: all of them are compared at once.
            a, b = flat[ends[sizes == 2] - 2], flat[ends[sizes == 2] - 1]
            near = np.bitwise_count(a ^ b) <= radius
            src, dst = a[near].tolist(), b[near].tolist()
            for end, size in zip(ends[sizes > 2], sizes[sizes > 2]):
                more = links_within(flat[end - size : end], radius)
                src += more[0]
                dst += more[1]
            yield pa.record_batch([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (src, dst)], names=["src", "dst"])

    return run


def _buckets(members: DataFrame) -> DataFrame:
    """The rows (mask, fingerprint) with their bucket and its number of members, which is 2 or more."""
    keyed = members.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    return keyed.join(sizes, ["mask", "bucket"])


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    lists = buckets.groupBy("mask", "bucket").agg(F.collect_list("fingerprint").alias("members"))
    return lists.select("members").mapInArrow(_link(radius), "src long, dst long")


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, most: int = MOST) -> DataFrame:
    """(src, dst): pairs of the distinct values in ``prints`` (fingerprint) that differ in ``radius`` bits at most.

    Not all such pairs, but enough of them to connect whatever they connect.
    """
    masks = covering_masks(radius)
    spark = prints.sparkSession
    members = _buckets(prints.select(F.explode(_masks(masks)).alias("mask"), "fingerprint"))
    members = write_table(members, new_work_dir(spark, "fingerprints"))
    finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)).cast("long"), _masks(finer_masks(m, radius)))])
    dealt = members.where(F.col("size") > most).select(F.explode(finer[F.col("mask")]).alias("mask"), "fingerprint").distinct()
    return _links(members.where(F.col("size") <= most), radius).unionByName(_links(_buckets(dealt), radius))


def simhash_components(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, most: int = MOST) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id among all documents that chains of
    fingerprints within ``radius`` bits connect, null if none of them has an
    id. Rows are documents: ids may be null or repeat. Null, empty and
    wordless texts have the fingerprint 0. Other columns are left out, so
    their names don't matter.
    """
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sign(shingle), "doc_id long, fingerprint long")
    signed = write_table(signed, new_work_dir(docs.sparkSession, "fingerprints"))
    first = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = connected_components(fingerprint_links(first.select("fingerprint"), radius, most)).withColumnRenamed("node", "fingerprint")
    placed = first.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(ids, "component").select("fingerprint", "component_id")
    return signed.join(placed, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """The fingerprint of every document, and the group of those it is linked to."""
    return simhash_components(spark.read.parquet(f"{path}/documents.parquet"))
