"""Independent row-at-a-time reference implementations for tests.

They read the Parquet files with pyarrow and replay the rules line by line
in plain Python, one request or upload line at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def parse_int(text, bits=64):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def parse_mdy(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None


def parse_mdy_hm(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", text or "")
    if not m:
        return None
    try:
        return dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))
    except ValueError:
        return None


def parse_iso_date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def parse_iso_ts(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text or "")
    if not m:
        return None
    try:
        return dt.datetime(*(int(m[i]) for i in range(1, 7)))
    except ValueError:
        return None


def listing_load(folder):
    """{upload_line: (reason or None, typed row)} for listing_upload."""
    stored = {r["food_id"] for r in rows(folder, "food_listings")}
    providers = {r["provider_id"] for r in rows(folder, "providers")}
    seen = set()
    out = {}
    for r in sorted(rows(folder, "listing_upload"), key=lambda r: r["upload_line"]):
        fid = parse_int(r["food_id"])
        pid = parse_int(r["provider_id"])
        qty = parse_int(r["quantity"], 32)
        exp = parse_mdy(r["expiry_date"]) if r["expiry_date"] not in (None, "") else None
        reason = None
        if fid is None:
            reason = "bad_key"
        elif (r["provider_id"] is not None and pid is None) or (r["quantity"] is not None and qty is None):
            reason = "bad_value"
        elif r["expiry_date"] not in (None, "") and exp is None:
            reason = "bad_date"
        if reason is None:
            if fid in stored or fid in seen:
                reason = "duplicate_key"
            seen.add(fid)
        if reason is None and pid is not None and pid not in providers:
            reason = "orphan_reference"
        typed = (r["upload_line"], fid, r["food_name"], qty, exp, pid, r["provider_type"], r["location"],
                 r["food_type"], r["meal_type"])
        out[r["upload_line"]] = (reason, typed)
    return out


def claim_load(folder, refuse_stored=True):
    """{upload_line: (reason or None, typed row)} for claim_upload."""
    stored = {r["claim_id"] for r in rows(folder, "claims")}
    foods = {r["food_id"] for r in rows(folder, "food_listings")}
    foods |= {typed[1] for reason, typed in listing_load(folder).values() if reason is None}
    receivers = {r["receiver_id"] for r in rows(folder, "receivers")}
    lines = {}
    for r in rows(folder, "claim_upload"):
        lines[r["upload_line"]] = r
    seen = set()
    out = {}
    for line in sorted(lines):
        r = lines[line]
        cid, fid, rid = parse_int(r["claim_id"]), parse_int(r["food_id"]), parse_int(r["receiver_id"])
        ts = parse_mdy_hm(r["timestamp"]) if r["timestamp"] not in (None, "") else None
        reason = None
        if cid is None:
            reason = "bad_key"
        elif (r["food_id"] is not None and fid is None) or (r["receiver_id"] is not None and rid is None):
            reason = "bad_value"
        elif r["timestamp"] not in (None, "") and ts is None:
            reason = "bad_date"
        if reason is None and refuse_stored:
            if cid in stored or cid in seen:
                reason = "duplicate_key"
            seen.add(cid)
        if reason is None and ((fid is not None and fid not in foods) or (rid is not None and rid not in receivers)):
            reason = "orphan_reference"
        out[line] = (reason, (line, cid, fid, rid, r["status"], ts))
    return out


LISTING_RULES = {
    "columns": ["food_name", "quantity", "expiry_date", "provider_id", "provider_type", "location", "food_type",
                "meal_type"],
    "convert": {"quantity": lambda s: parse_int(s, 32), "expiry_date": parse_iso_date, "provider_id": parse_int},
    "domain": {
        "quantity": lambda v: v > 50,
        "provider_type": lambda v: v not in ("Catering Service", "Grocery Store", "Restaurant", "Supermarket"),
        "food_type": lambda v: v not in ("Vegan", "Vegetarian", "Non-Vegetarian"),
        "meal_type": lambda v: v not in ("Breakfast", "Lunch", "Snacks", "Dinner"),
    },
}
CLAIM_RULES = {
    "columns": ["food_id", "receiver_id", "status", "timestamp"],
    "convert": {"food_id": parse_int, "receiver_id": parse_int, "timestamp": parse_iso_ts},
    "domain": {"status": lambda v: v not in ("Pending", "Completed", "Cancelled")},
}


def replay_changes(table_rows, key, changes, rules, refs, referenced):
    """Apply requests one at a time; returns (final {key: row dict}, {op_seq: reason})."""
    state = {r[key]: {c: r[c] for c in rules["columns"]} for r in table_rows}
    rejects = {}
    for ch in sorted(changes, key=lambda r: r["op_seq"]):
        action = ch["action"]
        if action not in ("insert", "update", "delete"):
            rejects[ch["op_seq"]] = "bad_action"
            continue
        k = parse_int(ch[key])
        if k is None:
            rejects[ch["op_seq"]] = "bad_key"
            continue
        if action == "insert":
            used = list(rules["columns"])
        elif action == "update":
            used = [c for c in rules["columns"] if c in (ch["set_columns"] or [])]
        else:
            used = []
        values, bad_value, bad_domain = {}, False, False
        for c in used:
            text = ch[c]
            conv = rules["convert"].get(c)
            v = conv(text) if conv and text is not None else text
            if conv and text is not None and v is None:
                bad_value = True
            values[c] = v
        for c in used:
            rule = rules["domain"].get(c)
            if rule and values[c] is not None and rule(values[c]):
                bad_domain = True
        if bad_value:
            rejects[ch["op_seq"]] = "bad_value"
            continue
        if bad_domain:
            rejects[ch["op_seq"]] = "bad_domain"
            continue
        orphan = any(c in values and values[c] is not None and values[c] not in keys for c, keys in refs.items())
        present = k in state
        if action == "insert":
            if present:
                rejects[ch["op_seq"]] = "duplicate_key"
            elif orphan:
                rejects[ch["op_seq"]] = "orphan_reference"
            else:
                state[k] = values
        elif action == "update":
            if present:
                if orphan:
                    rejects[ch["op_seq"]] = "orphan_reference"
                else:
                    state[k].update(values)
        else:
            if present:
                if k in referenced:
                    rejects[ch["op_seq"]] = "referenced"
                else:
                    del state[k]
    return state, rejects


def listing_changes(folder):
    claims_foods = {r["food_id"] for r in rows(folder, "claims") if r["food_id"] is not None}
    providers = {r["provider_id"] for r in rows(folder, "providers")}
    return replay_changes(rows(folder, "food_listings"), "food_id", rows(folder, "listing_changes"),
                          LISTING_RULES, {"provider_id": providers}, claims_foods)


def claim_changes(folder):
    foods = {r["food_id"] for r in rows(folder, "food_listings")}
    receivers = {r["receiver_id"] for r in rows(folder, "receivers")}
    once = {r["claim_id"]: r for r in rows(folder, "claims")}
    return replay_changes(list(once.values()), "claim_id", rows(folder, "claim_changes"),
                          CLAIM_RULES, {"food_id": foods, "receiver_id": receivers}, set())
