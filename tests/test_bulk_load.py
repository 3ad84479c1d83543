"""The first load from CSV texts equals a record-by-record replay of its rules."""

from __future__ import annotations

import csv
import io

import pytest
from pantry.schemas import SCHEMAS, STORED_TABLES
from pantry.sources.files import split_csv
from tests import brute


def _replay(files):
    """{(file_id, record_no): (table, fields or None, outcome)} by Python's own CSV reader."""
    keys = {table: set() for table in STORED_TABLES}
    out = {}
    for table in STORED_TABLES:
        names = SCHEMAS[table].fieldNames()
        for f in sorted((f for f in files if f["table_name"] == table), key=lambda f: f["file_id"]):
            try:
                header, *records = [r for r in csv.reader(io.StringIO(f["content"], newline=""), strict=True) if r]
            except (csv.Error, ValueError):
                header, records = [], []
            header = [h.lower() for h in header]
            if sorted(header) != sorted(names):
                out[f["file_id"], 0] = (table, None, "bad_file")
                continue
            for n, record in enumerate(records, 1):
                if len(record) != len(header):
                    out[f["file_id"], n] = (table, None, "bad_record")
                    continue
                row = {name: record[header.index(name)] or None for name in names}
                out[f["file_id"], n] = (table, list(row.values()), _judge(table, row, keys))
    return out


def _judge(table, row, keys):
    key, *_ = row
    number = brute.parse_int(row[key])
    if number is None:
        return "bad_key"
    parents = {"food_listings": {"provider_id": "providers"}, "claims": {"food_id": "food_listings", "receiver_id": "receivers"}}.get(table, {})
    ids = {c: brute.parse_int(row[c]) for c in parents if row[c] is not None}
    if None in ids.values() or (row.get("quantity") is not None and brute.parse_int(row["quantity"], 32) is None):
        return "bad_value"
    for column, parse in (("expiry_date", brute.parse_mdy), ("timestamp", brute.parse_mdy_hm)):
        if row.get(column) is not None and parse(row[column]) is None:
            return "bad_date"
    seen, loaded = keys[table], keys.setdefault(f"loaded {table}", set())
    if number in seen:
        return "duplicate_key"
    seen.add(number)
    if any(ids[c] not in keys.get(f"loaded {parent}", ()) for c, parent in parents.items() if c in ids):
        return "orphan_reference"
    loaded.add(number)
    return "loaded"


def _as_dict(df):
    rows = df.collect()
    found = {(r.file_id, r.record_no): (r.table_name, r.row_values, r.outcome) for r in rows}
    assert len(found) == len(rows)
    return found


def test_split_csv_keeps_a_last_empty_field():
    assert split_csv('a,\n"",b\n""\n') == [["a", None], [None, "b"], [None]]
    assert split_csv('a,"b"c') is None
