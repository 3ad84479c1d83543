"""Text operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import collections
import math
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pantry.llm import decontamination, fingerprints, language_model, near_duplicates, personal_data, quality, repeats
from pantry.llm.words import split_words, squeeze

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts of few words, with copies, shared passages, nulls, empty and very long ones (all made up)."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh é ñu ij. kl, mn op qr st uv wx yz".split()) + rng.choice("0123456789")
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(word() for _ in range(rng.randint(0, 90)))) for i in range(60)]
    for i in range(60, 90):
        words = (rows[rng.randrange(60)][1] or "").split()
        if words and i % 3:
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    passage = " ".join(word() for _ in range(20))
    rows += [(i, f"{word()} {passage} {word()}") for i in range(90, 100)]
    rows += [(100, None), (101, ""), (102, " \n "), (None, passage), (103, " ".join(word() for _ in range(30_000))), (104, rows[0][1]), (104, rows[1][1])]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("a column of that name")).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_words_match_the_pattern(texts):
    found = split_words(pa.array([t for _, t in texts]))
    expected = [WORD.findall(t or "") for _, t in texts]
    assert found.counts().tolist() == [len(w) for w in expected]
    by_word = dict(zip((w for ws in expected for w in ws), found.hashes.tolist()))
    assert found.hashes.tolist() == [by_word[w] for ws in expected for w in ws]
    assert len(set(by_word.values())) == len(by_word)


def test_repeats_equal_a_search_for_every_window(docs, texts, nothing):
    first: dict[tuple, int] = {}
    for i, text in texts:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12) if i is not None else ():
            first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    expected = []
    for i, text in texts:
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 12) if i is not None else ():
            if first[tuple(words[k : k + 13])] < i:
                keep[k : k + 13] = [False] * 13
        expected.append((i, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)))
    got = repeats.remove_repeats(docs).drop("factors").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert repeats.remove_repeats(nothing).count() == 0


def test_factors_stand_at_their_place_in_an_earlier_document(spark, docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts if i not in (None, 104)}
    found = [(r.doc_id, *f) for r in repeats.remove_repeats(docs.where("doc_id != 104")).collect() for f in r.factors]
    assert len(found) > 30
    for i, start, end, source, place in found:
        assert source < i and end - start >= 13 and words[i][start:end] == words[source][place : place + end - start]
    # The first 13 words and the last 13 stand in document 1, but never all 14 together.
    a = [f"w{k}" for k in range(14)]
    rows = [(1, " ".join([*a[:13], "x", *a[1:]])), (2, " ".join(a))]
    row = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").first()
    assert row.n_removed == 14 and [tuple(f) for f in row.factors] == [(0, 13, 1, 0), (1, 14, 1, 14)]


def test_different_passages_are_kept_where_half_their_hash_agrees(spark):
    starts = [f"a{i} b c d" for i in range(100_000)]
    start = starts[split_words(pa.array(starts)).runs(4)[0].argmin()]  # by its small hash it stands for every passage below
    passages = [f"{start} e{i} f{i} g h i j k l m" for i in range(200_000)]
    half = split_words(pa.array(passages)).runs(13)[0].astype(np.uint32)
    order = np.argsort(half)
    alike = np.flatnonzero(np.diff(half[order]) == 0)
    assert len(alike)
    docs = [(int(i), passages[i]) for i in {*order[alike], *order[alike + 1]}]
    assert repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).where("n_removed > 0").count() == 0


def test_near_duplicate_classes_equal_those_of_all_pairs(docs, texts, nothing):
    bags = []
    for _, text in texts:
        w = WORD.findall(text or "")
        bags.append(collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else collections.Counter())
    # An id with two texts belongs to the classes of both, so ids and texts are nodes of one graph.
    group = {x: x for x in {i for i, _ in texts if i is not None}}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    named = [(i, t or "", b) for (i, t), b in zip(texts, bags) if i is not None and i != 104]
    for n, (a, ta, x) in enumerate(named):
        for b, tb, y in named[:n]:
            if ta == tb or sum((x & y).values()) >= 0.8 * sum((x | y).values()) > 0:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = near_duplicates.near_duplicate_classes(docs.where("doc_id != 104"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: root(i) for i, _, _ in named}
    assert near_duplicates.near_duplicate_classes(docs).count() == len(texts)
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_weighted_signatures_are_unbiased():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(40):
        a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
        b = np.where(rng.random(300) < rng.random(), a, b)
        keys = np.flatnonzero(a), np.flatnonzero(b)
        text = np.repeat([0, 1], [len(k) for k in keys])
        times = near_duplicates.signatures(text, near_duplicates.mix(np.concatenate(keys).astype(np.uint64)), np.concatenate([a[a > 0], b[b > 0]]), 2, 1024)
        errors.append((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_backoff_scores_equal_counts_without_the_document(docs, texts, nothing):
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    single = collections.Counter(w for _, ws in words for w in ws)
    pairs = collections.Counter(p for i, ws in words if i is not None for p in zip(ws, ws[1:]))
    total, expected = sum(single.values()), collections.Counter()
    for i, ws in words:
        expected[i] += math.log(single[ws[0]] / total) if ws else 0
        for (a, b), n in collections.Counter(zip(ws, ws[1:])).items():
            others = pairs[a, b] - n
            expected[i] += n * math.log(others / single[a] if others > 0 else 0.4 * single[b] / total)
    got = {r.doc_id: r for r in language_model.backoff_scores(docs.where("doc_id != 104 or doc_id is null")).collect()}
    assert set(got) == {i for i, _ in texts if i not in (None, 104)}
    assert got[100].log_score == got[101].log_score == 0
    whole = {r.doc_id: r.log_score for r in language_model.backoff_scores(docs).collect()}
    assert all(abs(whole[i] - expected[i]) <= 0.05 * abs(expected[i]) + 0.5 for i in got)
    assert language_model.backoff_scores(nothing).count() == 0


@pytest.mark.parametrize("common,sample", [(1 << 20, 0.02), (200, 0.02), (200, 1.0), (1, 0.0)])
def test_backoff_scores_are_exact_for_common_and_rare_words(docs, texts, monkeypatch, common, sample):
    monkeypatch.setattr(language_model, "COMMON", common)
    monkeypatch.setattr(language_model, "_SAMPLE", sample)
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    single = collections.Counter(w for _, ws in words for w in ws)
    pairs = collections.Counter(p for i, ws in words if i is not None for p in zip(ws, ws[1:]))
    total, expected = sum(single.values()), collections.Counter()
    for i, ws in words:
        expected[i] += math.log(single[ws[0]] / total) if ws else 0
        for (a, b), n in collections.Counter(zip(ws, ws[1:])).items():
            others = pairs[a, b] - n
            expected[i] += n * math.log(others / single[a] if others > 0 else 0.4 * single[b] / total)
    got = {r.doc_id: r for r in language_model.backoff_scores(docs).collect()}
    assert set(got) == {i for i, _ in texts if i is not None}
    assert all(abs(r.log_score - expected[i]) <= 0.001 * r.n_words for i, r in got.items())


def test_backoff_scores_keep_the_counts_of_millions_of_rare_words(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(id * 1500, id * 1500 + 1499), x -> concat('w', x))) as text")
    once = math.log(1 / 3_000_000)
    scores = language_model.backoff_scores(docs).agg(F.min("log_score"), F.max("log_score"), F.count("*")).first()
    assert scores[2] == 2000 and scores[:2] == pytest.approx([1500 * once + 1499 * math.log(0.4)] * 2)


def test_backoff_scores_need_little_memory_for_a_batch_or_a_block(monkeypatch):
    rng = np.random.default_rng(0)
    texts = pa.array([" ".join(map(str, rng.integers(0, 50_000, 400))) for _ in range(2000)])
    keys, counts = np.unique(split_words(texts).hashes, return_counts=True)
    counted = pa.table({"keys": pa.array([squeeze(keys)], pa.binary()), "counts": pa.array([squeeze(counts)], pa.binary())})
    none_common = SimpleNamespace(value=(np.zeros(0, np.uint64), np.zeros(0, np.int64), 800_000))
    monkeypatch.setattr("pantry.llm.words._powers", {})
    tracemalloc.start()
    try:
        asked = list(language_model._pair_blocks(none_common, 1)(iter([pa.record_batch({"_row": pa.array(range(2000)), "text": texts})])))
        for_batch = tracemalloc.get_traced_memory()[1]
        block = pa.concat_tables([pa.Table.from_batches(asked), counted], promote_options="default")
        tracemalloc.reset_peak()
        assert language_model._score_block(1)(block).num_rows == 1
        for_block = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert for_batch < 120 << 20 and for_block < 130 << 20


def test_language_model_reads_texts_in_small_batches(spark, scratch_dir, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    spark.range(200).selectExpr("id as doc_id", "repeat('word ', 20000) as text").coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(language_model, "backoff_scores", lambda docs: docs.select("text").mapInArrow(sizes, "bytes long"))
    read = language_model.language_model_scores(spark, scratch_dir).agg(F.sum("bytes"), F.max("bytes")).first()
    assert read[0] >= 20_000_000 and read[1] < 5_000_000


def test_fingerprints_estimate_likeness_and_merge(spark, nothing):
    rng = random.Random(1)
    long = [f"w{rng.random()}" for _ in range(4000)]
    rows = [(" ".join(long), " ".join(long[:2000])), (" ".join(long[:30]), " ".join(long[:30])), (None, ""), ("one", "two"), (" ".join(long[:90]), " ".join(long[30:120]))]
    pairs = spark.createDataFrame(rows, "a string, b string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(pairs, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    got = both.select("a", fingerprints.likeness(x, y), fingerprints.containment(y, x), (fingerprints.merge(x, y) == x)).collect()
    got = {(r[0] or "")[:40] + str(len(r[0] or "")): tuple(r[1:]) for r in got}
    like, inside, merged = got[rows[0][0][:40] + str(len(rows[0][0]))]
    assert abs(like - 0.5) < 0.1 and inside == 1 and merged
    assert got["0"][0] == 1 and got["one3"][0] == 0
    short = got[rows[4][0][:40] + str(len(rows[4][0]))][0]
    assert abs(short - 56 / 116) < 0.25
    sizes = both.select(F.size("x"), "x", "a").collect()
    for size, hashes, text in sizes:
        shingles = max(1, len((text or "").split()) - 4) if text else 0
        assert list(hashes) == sorted(set(hashes)) and (shingles > 0) == (size > 0)
        assert size == 1 or all(h < -(2**62) for h in hashes)
        assert abs(size - shingles / fingerprints.FRACTION) < 5 + 3 * shingles**0.5
    assert fingerprints.add_fingerprint(nothing, "text", "x").count() == 0


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(1)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    for _ in range(20_000):  # made-up strings of the patterns' parts
        text = "".join(rng.choice(["a", "@", ".", "1", "25", "4", "-", " ", "+", "(", "b.c", "x@y.z", "é", "0000", "1.2.3.4"]) for _ in range(rng.randint(0, 30)))
        expected = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if passes(k, m[0])}
        assert set(personal_data.find_plain(text)) == expected


@pytest.mark.parametrize("text,found", [  # made-up addresses and numbers
    ("mail jo.doe (at) mail [dot] example (dot) com now", "jo.doe (at) mail [dot] example (dot) com"),
    ("mail jo at example dot com now", "jo at example dot com"),
    ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("é plus one five five five one two three four five six seven.", "plus one five five five one two three four five six seven"),
    ("write to jane at example.com today", "jane at example.com"),
    ("mail jo at firma dot ch today", "jo at firma dot ch"),
    ("mail jo at mail dot example dot jp", "jo at mail dot example dot jp"),
    ("mail jo at example dot in, or call", "jo at example dot in"),
    ("we look at black dot in white and at the dot no one sees", None),
    ("look at this dot de luxe", None),
    ("host 192 dot 168 dot 1 dot 10 is up", "192 dot 168 dot 1 dot 10"),
    ("host one nine two dot one six eight (dot) one dot one zero, up", "one nine two dot one six eight (dot) one dot one zero"),
    ("call +1 555 one two three 4567 now", "+1 555 one two three 4567"),
    ("card 4111 1111 one one one one 1111 now", "4111 1111 one one one one 1111"),
    ("card ４１１１ 1111 1111 1111 one day", "４１１１ 1111 1111 1111"),
    ("one. Two. Three. Four. It is version 2 dot 1", None),
    ("we sat at the dot and met at noon, one two three", None),
    ("jo@example.com", None),
])
def test_disguised_personal_data_is_found_in_place(text, found):
    spans = personal_data.find_disguised(text, personal_data.find_plain(text))
    assert [text[a:b] for a, b, _ in spans] == ([found] if found else [])


def test_personal_data_of_odd_rows(docs, texts, nothing):
    assert personal_data.find_personal_data(docs).count() == len(texts)
    assert personal_data.find_personal_data(nothing).count() == 0


def test_alignment_equals_the_textbook_recurrence():
    rng = np.random.default_rng(0)
    items, regions = rng.integers(2, 6, (100, 9)).astype(np.uint64), rng.integers(2, 6, (100, 14)).astype(np.uint64)
    for a, b, score in zip(items, regions, decontamination.align(items, regions)[0]):
        h = np.zeros((10, 15), int)
        for i in range(9):
            for j in range(14):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert score == h.max()


def test_edited_benchmark_items_are_found_and_others_left_alone(spark, docs, nothing):
    rng = random.Random(2)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(40))) for i in range(30)] + [(90, None), (91, "short"), (None, "no id here")]
    edited = [(i, "start " * 20 + " ".join(w if rng.random() > 0.15 else "new" for w in t.upper().split()) + "! end" * 20) for i, t in items[:30]]
    found = decontamination.find_leaks(spark.createDataFrame(edited, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect()} == {i: {i} for i in range(30)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = decontamination.find_leaks(docs, benchmark)
    assert clean.count() == docs.count() and clean.where("size(leaks) > 0").count() == 0
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == docs.count()


def test_items_with_every_fourth_word_replaced_are_found_beside_whole_copies(spark):
    rng = random.Random(4)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(40))) for i in range(20)]
    edited = [(i, " ".join(w if k % 4 < 3 else f"new{rng.random()}" for k, w in enumerate(t.split()))) for i, t in items]
    docs = edited + [(i + 100, t) for i, t in items[:10]]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {i: [i % 100] for i, _ in docs}


def test_a_phrase_that_many_texts_have_is_no_seed(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ALWAYS", 2)
    rng = random.Random(5)
    phrase = "which of the following is true"
    items = [(i, f"{phrase} " + " ".join(f"w{rng.randrange(3000)}" for _ in range(12))) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in items] + [(100 + i, f"so {phrase} or not") for i in range(200)], "doc_id long, text string")
    words = split_words(pa.array([t for _, t in items]), plain=True)
    hashes, item, at = words.runs(decontamination.SEED)
    seeds = decontamination.rare_seeds(hashes, item, docs)
    assert sorted(zip(item[seeds], at[seeds])) == [(i, k) for i in range(30) for k in range(4, 16)]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).where("size(leaks) > 0").collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {i: [i] for i, _ in items}


def test_quality_is_learnt_from_labels_that_are_not_held_out(spark, nothing):
    rng = random.Random(3)
    plain = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(60))
    rows = [(i, plain() if i % 4 else plain().upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(800)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality.train(docs, labels)
    held = docs.join(labels, "doc_id").where(quality.is_held_out(F.col("doc_id")) & F.col("text").isNotNull())
    scored = quality.score(held, model).where("quality is not null").collect()
    assert len(scored) > 200 and sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.98 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    assert quality.score(nothing.select("doc_id", "text"), quality.train(docs, labels.where("false"))).count() == 0
