"""Plain-Python statements of what several jobs return, over tables read with pyarrow.

Slow but obvious; used only on the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import re

import pyarrow.parquet as pq

FIELDS = ["id", "name", "age", "gender", "department", "position", "salary", "joining_date",
          "experience_years", "timestamp"]
INTS = ["id", "age", "salary", "experience_years"]
EPOCH = dt.datetime(1970, 1, 1)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def null_first(v):
    return (0,) if v is None else (1, v)


def current_objects(objects: list[dict]) -> dict[str, dict]:
    cur: dict[str, dict] = {}
    for r in objects:
        k = r["object_key"]
        if k not in cur or (r["last_modified"], r["version_id"]) > (cur[k]["last_modified"], cur[k]["version_id"]):
            cur[k] = r
    return cur


def csv_files(objects: list[dict]) -> dict[str, dict]:
    return {k: r for k, r in current_objects(objects).items() if k.endswith(".csv")}


def parse_body(body: bytes):
    """(status, header, records) of one object body, records as lists of raw fields."""
    if len(body) == 0:
        return "empty_object", [], []
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", [], []
    if text.startswith("﻿"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not rows:
        return "bad_header", [], []
    header, recs = rows[0], rows[1:]
    if not all(f in header for f in FIELDS):
        return "bad_header", header, recs
    if not recs:
        return "header_only", header, recs
    return "ok", header, recs


def csv_records(objects: list[dict], extra: list[str] = ()) -> dict[tuple, dict]:
    out = {}
    for k, r in csv_files(objects).items():
        status, header, recs = parse_body(r["body"])
        if status not in ("ok", "header_only"):
            continue
        for i, rec in enumerate(recs, start=1):
            if len(rec) != len(header):
                continue
            out[(k, i)] = {f: ((rec[header.index(f)] or None) if f in header else None)
                           for f in FIELDS + list(extra)}
    return out


def strict_int(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def whole_int(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -2**63 <= v < 2**63 else None


def record_ts(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def strict_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def iso(d):
    return None if d is None else d.strftime("%Y-%m-%d") if d.year >= 1000 else f"{d.year:04d}-{d.month:02d}-{d.day:02d}"


def saved_cursor(log: list[dict], table_name: str = "employee_data") -> dt.datetime:
    rows = [r for r in log if r["table_name"] == table_name]
    if not rows:
        return EPOCH
    latest = max(rows, key=lambda r: (r["saved_at"], r["run_id"]))
    t = latest["cursor_text"].strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", t):
        return EPOCH
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return EPOCH


def latest_rows(rows: list[dict]) -> dict[int, dict]:
    """Per id the row with the largest timestamp, ties broken by the other columns, NULLs lowest."""
    best: dict[int, dict] = {}
    order = ["timestamp"] + [f for f in FIELDS if f != "timestamp"]
    for r in rows:
        if r["timestamp"] is None:
            continue
        key = tuple(null_first(r[c]) for c in order)
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def group_key(text):
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text).lower()
    return t or None


def rank_ok(values: list, got, p: float, tolerance: float = 0.01) -> bool:
    """True when ``got`` is a value whose ascending rank is within tolerance * n of ceil(p * n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(p * n)
    lo, hi = max(1, math.floor(target - tolerance * n)), min(n, math.ceil(target + tolerance * n))
    return got in s[lo - 1:hi]


def messages(data_dir: str) -> list[dict]:
    """Topic rows with decoded text, the parsed member dict (or None) and typed fields."""
    out = []
    for m in table(data_dir, "topic_messages"):
        text = None if m["value"] is None else m["value"].decode("utf-8", "replace")
        obj = None
        if text:
            try:
                parsed = json.loads(text)
                obj = parsed if isinstance(parsed, dict) else None
            except ValueError:
                obj = None
        fields = {}
        if obj is not None:
            for f in FIELDS:
                v = obj.get(f)
                fields[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
        m = dict(m, text=text, obj=obj, fields=fields)
        if obj is not None:
            typed = {f: strict_int(fields[f]) for f in INTS}
            m["reason"] = next((f"bad_{f}" for f in INTS if typed[f] is None), None)
            m["typed"] = typed
        else:
            m["reason"] = "not_json_object"
        out.append(m)
    return out
