"""Cleaned values and merged providers equal those worked out row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pantry.plans import cleaning
from pantry.schemas import DOMAINS, PRIMARY_KEYS
from tests import brute


def _alike(text):
    return text.strip(" ").lower()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_value_gets_one_spelling(spark, data_root, scratch_dir, dataset):
    folder = f"{data_root}/{dataset}"
    tables = {t: list({r[PRIMARY_KEYS[t]]: r for r in brute.rows(folder, t)}.values()) for t in PRIMARY_KEYS}
    expected = set()

    def change(table, column, spelling):
        for r in tables[table]:
            text = r[column]
            if text is not None and text.strip(" ") and spelling.get(_alike(text), text) != text:
                expected.add((table, r[PRIMARY_KEYS[table]], column, text, spelling[_alike(text)]))

    for (table, column), allowed in DOMAINS.items():
        change(table, column, {_alike(a): a for a in allowed})
    for columns in cleaning.FREE_TEXT.values():
        counts = defaultdict(Counter)
        for table, column in columns:
            for r in tables[table]:
                if r[column] is not None:
                    counts[_alike(r[column])][r[column].strip(" ")] += 1
        spelling = {k: min(c, key=lambda text: (-c[text], text)) for k, c in counts.items()}
        for table, column in columns:
            change(table, column, spelling)
    changed = cleaning.clean_text_values(spark, folder, output=f"{scratch_dir}/clean")
    assert changed.columns == ["table_name", "row_key", "column_name", "old_value", "new_value"]
    assert expected and sorted(map(tuple, changed.collect())) == sorted(expected)
    assert {t: spark.read.parquet(f"{scratch_dir}/clean/{t}.parquet").count() for t in tables} == {t: len(r) for t, r in tables.items()}
    assert cleaning.clean_text_values(spark, f"{scratch_dir}/clean").count() == 0
