"""Landing bucket jobs against plain-Python statements of the same rules."""

from collections import Counter

from tests import brute
from tidemark.plans import landing_jobs
from tidemark.schema import EMPLOYEE_COLUMNS
from tidemark.sources import landing


def test_csv_scan_matches_python_csv(spark, data_dir):
    got = {(r.object_key, r.record_no): {c: r[c] for c in EMPLOYEE_COLUMNS}
           for r in landing_jobs.csv_scan(spark, data_dir).collect()}
    assert got == brute.csv_records(brute.table(data_dir, "landing_objects"))


def test_large_objects_are_parsed_in_runs_with_the_same_rows(spark, data_dir):
    objects = landing_jobs.objects(spark, data_dir)
    whole = Counter(map(tuple, landing.scan_landing(objects).collect()))
    assert Counter(map(tuple, landing.scan_landing(objects, large=0, run_records=7).collect())) == whole


def test_runs_keep_blank_lines_quotes_and_malformed_records_apart(spark):
    header = ",".join(EMPLOYEE_COLUMNS)
    # Made up for the test: quoted line breaks, a stray quote, one left open, blank lines and CRLF ends.
    lines = ['1,"a\n\nb",,,,,,,,', "", '2,x"y,,,,,,,,', '3,"open,,,,,,,,', "\r", '4,"say ""hi""\r\n",,,,,,,,\r', "5,short", "6,,,,,,,,,"]
    bodies = ["\n\n" + "\n".join([header, *lines]), "\n".join([header, *lines[::-1], "", ""]), header, "", "\n"]
    rows = [(str(n), bytearray(b.encode()), len(b)) for n, b in enumerate([*bodies, "\ufeff" + bodies[0]])] + [("bad", bytearray(b"\xff\n"), 2)]
    objects = spark.createDataFrame(rows, "object_key string, body binary, size long")
    whole = Counter(map(tuple, landing.scan_csv_objects(objects).collect()))
    assert whole.total() >= 12
    for size in (1, 2, 3, 100):
        assert Counter(map(tuple, landing.scan_large_objects(objects, size).collect())) == whole


def test_skip_bad_files_statuses(spark, data_dir):
    got = {r.object_key: (r.status, r.rows_read, r.rows_rejected, r.extra_columns)
           for r in landing_jobs.skip_bad_files(spark, data_dir).collect()}
    expected = {}
    for k, obj in brute.csv_files(brute.table(data_dir, "landing_objects")).items():
        status, header, recs = brute.parse_body(obj["body"])
        good = sum(1 for r in recs if len(r) == len(header))
        ok = status == "ok"
        extra = sum(1 for h in header if h not in brute.FIELDS) if status not in ("empty_object", "invalid_utf8") else 0
        expected[k] = (status, good if ok else 0, len(recs) - good if ok else 0, extra)
    assert got == expected
    assert {s for s, *_ in got.values()} >= {"ok", "empty_object", "invalid_utf8"}


def test_duplicate_exports_and_missed_rows(spark, data_dir):
    recs = brute.csv_records(brute.table(data_dir, "landing_objects"))
    versions = Counter()
    files = {}
    for (k, _), r in recs.items():
        vid, vts = brute.whole_int(r["id"]), brute.record_ts(r["timestamp"])
        if vid is None or vts is None:
            continue
        versions[(vid, vts)] += 1
        files.setdefault((vid, vts), set()).add(k)
    expected = {v: (len(files[v]), n) for v, n in versions.items() if len(files[v]) >= 2}
    got = {(r.id, r.timestamp): (r.files, r.copies) for r in landing_jobs.duplicate_exports(spark, data_dir).collect()}
    assert got == expected
    source = Counter((r["id"], r["timestamp"]) for r in brute.table(data_dir, "employee_data")
                     if r["timestamp"] is not None and r["timestamp"] > brute.EPOCH)
    missed = {v: n for v, n in source.items() if v not in versions}
    got = {(r.id, r.timestamp): r.rows for r in landing_jobs.missed_rows(spark, data_dir).collect()}
    assert got == missed


def test_landing_file_stats(spark, data_dir):
    recs = brute.csv_records(brute.table(data_dir, "landing_objects"))
    per = {}
    for (k, _), r in recs.items():
        s = per.setdefault(k, {"records": 0, "ids": set(), "ts": [], "float": 0})
        s["records"] += 1
        vid = brute.whole_int(r["id"])
        if vid is not None:
            s["ids"].add(vid)
        ts = brute.record_ts(r["timestamp"])
        if ts is not None:
            s["ts"].append(ts)
        s["float"] += any(r[c] is not None and "." in r[c] for c in brute.INTS)
    expected = {k: (s["records"], len(s["ids"]), min(s["ts"], default=None), max(s["ts"], default=None), s["float"])
                for k, s in per.items()}
    got = {r.object_key: (r.records, r.distinct_ids, r.min_timestamp, r.max_timestamp, r.float_integers)
           for r in landing_jobs.landing_file_stats(spark, data_dir).collect()}
    assert got == expected


def test_schema_drift_union_keeps_extra_column(spark, data_dir):
    df = landing_jobs.schema_drift_union(spark, data_dir)
    assert "manager_id" in df.columns
    got = {(r.object_key, r.record_no): {c: r[c] for c in EMPLOYEE_COLUMNS + ["manager_id"]} for r in df.collect()}
    assert got == brute.csv_records(brute.table(data_dir, "landing_objects"), extra=["manager_id"])


def test_file_relay_publishes_each_record_once_and_records_files(spark, data_dir):
    import json
    from tidemark.session import run_folder
    objects, ledger = landing_jobs.objects(spark, data_dir), landing_jobs.ledger(spark, data_dir)
    root = run_folder(spark, "test_relay")
    first = landing_jobs.relay_new_files(spark, objects, ledger, root).collect()
    new_keys = {r.object_key for r in landing_jobs.new_files_only(spark, data_dir).collect()}
    recs = brute.csv_records(brute.table(data_dir, "landing_objects"))
    expected = {k: v for k, v in recs.items() if k[0] in new_keys}
    got = {(r.object_key, r.record_no): json.loads(r.value) for r in first}
    assert got == expected
    assert all(r.key == json.loads(r.value)["id"] for r in first)
    again = landing_jobs.relay_new_files(spark, objects, landing_jobs.relay_ledger(spark, root, ledger), root)
    assert again.count() == 0
