"""Misspelled names equal those of comparing all pairs; names are made up or those of the test tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pantry.operators.similar import similar_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = {"", "a", "b", "ab", "cd", "abc", "xyz", "é", "éa", "语言", "语"} | {"".join(rng.choice("abcé ") for _ in range(rng.randint(1, 9))) for _ in range(150)}
    rows = [(rng.choice("xy"), t) for t in texts for _ in range(2)] + [("x", None), (None, "ab")]
    got = similar_texts(spark.createDataFrame(rows, "place string, text string"), "place", 2).collect()
    once = sorted({r for r in rows if None not in r}, key=lambda r: (r[0], r[1].encode()))
    expected = {(p, a, b, edits(a, b)) for (p, a), (q, b) in combinations(once, 2) if p == q and edits(a, b) <= 2}
    assert len(expected) > 100 and sorted(map(tuple, got)) == sorted(expected)
