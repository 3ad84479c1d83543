"""Upload loading equals a line-by-line replay of the rules."""

from __future__ import annotations

import csv
import re

import pytest

DATASETS = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted(rows, key=lambda r: r[0])


def test_plain_csv_with_quotes_and_line_breaks(spark, scratch_dir):
    """A file as spreadsheets write it: no line numbers, doubled quotes, a line break inside quotes (made up for the test)."""
    from pantry.schemas import SCHEMAS
    from pantry.sources.files import upload_from_csv

    names = [n for n in SCHEMAS["listing_upload"].fieldNames() if n != "upload_line"]
    dishes = ['Joe "Big" Pie, hot', "Soup\nof the day", "Bread"]
    with open(f"{scratch_dir}/plain.csv", "w", newline="") as out:
        writer = csv.DictWriter(out, [n.title() for n in names])
        writer.writeheader()
        writer.writerows({n.title(): dish if n == "food_name" else "1" for n in names} for dish in dishes)
    rows = upload_from_csv(spark, f"{scratch_dir}/plain.csv", SCHEMAS["listing_upload"]).orderBy("upload_line").collect()
    assert [r.food_name for r in rows] == dishes
    assert [r.upload_line for r in rows] == [1, 2, 3]
