"""CSV files cut into many splits give the rows of a plain CSV reader; their contents are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from pantry.sources.files import load_csv

SPLITS = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}


@pytest.fixture()
def small_splits(spark):
    for name, value in SPLITS.items():
        spark.conf.set(name, value)
    yield
    for name in SPLITS:
        spark.conf.unset(name)


def _write(folder: str, name: str, rng: random.Random, end: str) -> list[tuple]:
    field = lambda: rng.choice(["plain", "", "a,b", 'say "hi"', "two\nlines", "\n\n", "é語", 'long "text"\n' * rng.choice([1, 40]), " x "])
    rows = [(str(i), field(), field()) for i in range(120)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows([("Id", "Food_Name", "Note\n2"), *rows])
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as out:
        out.write(end + text.getvalue().replace(f"{end}60,", f"{end}{end}60,"))  # empty lines don't count
    return [tuple(v or None for v in row) for row in rows]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_one_file(spark, small_splits, scratch_dir, end):
    rng = random.Random(len(end))
    expected = _write(scratch_dir, "a.csv", rng, end) + _write(scratch_dir, "b.csv", rng, end)
    table = load_csv(spark, scratch_dir, ["note\n2", "food_name", "id"])
    assert table.columns == ["note\n2", "food_name", "id"]
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    assert sorted((r[2], r[1], r[0]) for r in table.na.fill("").collect()) == sorted(tuple(v or "" for v in row) for row in expected)


def test_files_with_stray_quotes_are_read_whole(spark, small_splits, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as out:
        out.write("id,size\n" + "".join(f'{i},5" pan\n' if i == 30 else f"{i},large\n" for i in range(60)))
    rows = load_csv(spark, scratch_dir).collect()
    assert len(rows) == 60 and rows[30]["size"] == '5" pan'
