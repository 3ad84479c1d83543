"""Fingerprints and their links against plain loops over all pairs; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pantry.llm import covering


def plain_simhash(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(prints: set[int], radius: int) -> dict[int, int]:
    group = {p: p for p in prints}

    def root(p: int) -> int:
        while group[p] != p:
            p = group[p]
        return p

    for a, b in combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= radius:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {p: root(p) for p in prints}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdEFGÉñ語.") for _ in range(rng.choice([1, 3, 6, 14, 40])))
    texts: list[str | None] = [rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.randint(0, 40))) for _ in range(60)]
    for _ in range(60):
        words = (rng.choice(texts) or "").split()
        texts.append(" ".join([*words, word()]))
    texts += [None, "", " \n ", "one", "one two", " ".join(word() for _ in range(40_000)), texts[0], texts[0], texts[0].upper()]
    ids: list[int | None] = rng.sample(range(1000), len(texts))
    ids[3] = ids[70] = None
    ids[5] = ids[80]
    return list(zip(ids, texts))


def test_fingerprints_equal_a_plain_count_of_bits(rows):
    got = covering.simhash(pa.array([t for _, t in rows]))
    assert got.tolist() == [plain_simhash(t) for _, t in rows]
    assert covering.simhash(pa.array([], pa.string())).tolist() == []


def test_one_mask_misses_any_few_positions():
    masks = covering.covering_masks(3)
    assert all(any(not m & d for m in masks) for d in (1 << a | 1 << b | 1 << c for a, b, c in combinations(range(64), 3)))
    finer = covering.finer_masks(masks[4], 3)
    free = [i for i in range(64) if not masks[4] >> i & 1]
    assert all(any(not m & d for m in finer) for d in (1 << a | 1 << b | 1 << c for a, b, c in combinations(free, 3)))
    assert all(m & masks[4] == masks[4] and 64 - m.bit_count() <= 12 for m in finer)


@pytest.mark.parametrize("most", [3, 1024])
def test_links_connect_what_all_pairs_connect(spark, most):
    rng = random.Random(most)
    prints = {rng.getrandbits(64) for _ in range(100)} | {0, 2**64 - 1}
    for _ in range(600):  # chains and crowds of fingerprints a few bits apart
        p = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 4)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = covering.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), most=most).collect()
    found = {(r.src % 2**64, r.dst % 2**64) for r in links}
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    expected = plain_components(prints, 3)
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(group)
        for a, b in found:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert group == expected


def test_components_of_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("a column of that name"))
    prints = [plain_simhash(t) for _, t in rows]
    group = plain_components(set(prints), 3)
    least: dict[int, int] = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    expected = [(i, f"{p:016x}", least.get(group[p])) for (i, _), p in zip(rows, prints)]
    got = covering.simhash_components(docs.repartition(4))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert covering.simhash_components(docs.where("false")).count() == 0
