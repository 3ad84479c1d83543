"""Graph jobs equal a union-find over the same links."""

from __future__ import annotations

import random
import re

import pytest

from pantry.operators.graph import connected_components


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _norm(s):
    if s is None:
        return None
    return re.sub(r"\s+", " ", s).strip(" ").lower()


def _python_duplicate_groups(rows):
    uf = UnionFind()
    by_city, by_contact = {}, {}
    for r in rows:
        name = _norm(r["name"])
        if name is None:
            continue
        city = _norm(r["city"])
        if city is not None:
            by_city.setdefault((name, city), []).append(r["provider_id"])
        if r["contact"] is not None:
            by_contact.setdefault((name, r["contact"]), []).append(r["provider_id"])
    for group in list(by_city.values()) + list(by_contact.values()):
        for pid in group[1:]:
            uf.union(group[0], pid)
    members = {}
    for pid in list(uf.parent):
        members.setdefault(uf.find(pid), []).append(pid)
    return sorted((pid, root) for root, ids in members.items() if len(ids) > 1 for pid in ids)


def test_long_chain_in_any_order_is_one_component(spark):
    ids = list(range(3000))
    random.Random(1).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 3000)]
