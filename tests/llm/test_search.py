"""Ranked search against plain scores of every document for every query; texts are made up."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantry.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    bags = [(i, collections.Counter(plain_terms(t))) for i, t in docs]
    holding = collections.Counter(t for _, bag in bags for t in bag)
    n_docs, length = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    queries: dict[int | None, set[str]] = {}
    for i, text in items:
        queries.setdefault(i, set()).update(plain_terms(text))
    rows = []
    for item, wanted in queries.items():
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag), i is None, i or 0, i))
        ranked = [s for s in sorted(scores, key=lambda s: s[:3]) if s[0] < 0][:best]
        rows += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(ranked)]
    return rows


@pytest.mark.parametrize("best, cells", [(50, 1 << 24), (7, 1)])
def test_search_equals_plain_scores(spark, monkeypatch, best, cells):
    monkeypatch.setattr(search, "_CELLS", cells)
    monkeypatch.setattr(search, "_FIRST_READ", 2)
    monkeypatch.setattr(search, "QUERY_BYTES", 400)
    rng = random.Random(best)
    vocabulary = [f"{rng.choice('aBcÉ語')}{i}" for i in range(80)]
    text = lambda n: "".join(vocabulary[min(int(rng.expovariate(0.06)), 79)] + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs: list[tuple] = [(i, text(rng.randint(1, 60))) for i in range(500)]
    docs += [(500 + i, docs[i % 3][1]) for i in range(60)]  # ties
    docs += [(None, docs[0][1]), (None, None), (7, docs[1][1]), (7, docs[1][1]), (900, None), (901, ""), (902, ".,;"), (903, text(40_000))]
    items: list[tuple] = [(i, text(rng.randint(1, 40))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "unheard"), (None, "a1 B2 c3"), (3, text(5)), (4, items[4][1]), (23, docs[0][1])]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("a column of that name")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    got = search.search(table, queries, best)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_search(docs, items, best), key=str)
    assert search.search(table.where("false"), queries, best).count() == 0
    assert search.search(table, queries.where("false"), best).count() == 0


def test_a_search_stops_early_when_the_best_are_clear():
    impact = np.arange(10_000, 0, -1)
    block = search.Block(np.repeat([0, 1], 10_000), np.tile(np.arange(10_000), 2), np.tile(impact, 2), 2, 10_000)
    found, scores = block.search(np.array([0, 1]), 5, np.zeros(0, np.int64))
    assert len(found) < 100 and sorted(scores)[-5:] == [2 * x for x in range(9996, 10_001)]
