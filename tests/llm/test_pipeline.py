"""All stages of the corpus pipeline over made-up documents, each with something to do."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("score", "leaks", "repeat", "n_tokens", "block", "place", "class_id", "shard", "slot")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(8)
    plain = lambda n=60: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(3000)}" for _ in range(n))
    items = [(i, plain(30)) for i in range(5)]
    rows = [(i, plain() if i % 4 else plain().upper().replace(" ", "!! "), "big" if i % 5 else "small") for i in range(600)]
    good = [r for r in rows if r[0] % 4]
    rows += [(1000 + i, t + (" more" if i % 2 else ""), s) for i, t, s in good[:50]]
    rows += [(2000 + i, f"{plain(25)} {items[i % 5][1]} {plain(25)}", "big") for i in range(20)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_has_its_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert docs.where(" or ".join(f"{c} != concat('{c}', doc_id)" for c in CLASHING)).count() == 0
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    good = [i for i in range(600) if i % 4]
    copies, leaks = [1000 + i for i in good[:50]], list(range(2000, 2020))
    assert kept["quality classifier"] == [*good, *copies, *leaks]
    assert kept["near-duplicates"] == [*good, *leaks]
    assert kept["benchmark decontamination"] == good
    assert set(kept["source mixing"]) == set(good) and len(good) < len(kept["source mixing"]) <= 1.5 * len(good)
    placed = corpus_pipeline.assign_to_shards(spark, docs, folder)
    assert len(placed.columns) == len(set(placed.columns)) and placed.count() == docs.count()
    assert placed.where("shard between 0 and 39").count() == docs.count()


def test_a_run_gives_the_last_stage_its_rows(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in done.select("doc_id").collect()} == {i for i in range(600) if i % 4}
