"""Jobs whose ties or estimates SQL cannot pin down, against plain-Python statements."""

import datetime as dt
from collections import Counter, defaultdict

from tests import brute
from tidemark.plans import extract_jobs, landing_jobs, message_jobs, source_jobs
from tidemark.schema import TARGET_COLUMNS


def test_department_headcount_and_top_positions(spark, data_dir):
    cur = brute.latest_rows(brute.table(data_dir, "employee_data")).values()
    groups = defaultdict(list)
    for r in cur:
        groups[brute.group_key(r["department"])].append(r)
    expected = {}
    for k, rows in groups.items():
        sal = [r["salary"] for r in rows if r["salary"] is not None]
        expected[k] = (len(rows), round(sum(sal) / len(sal), 6) if sal else None, min(sal, default=None),
                       max(sal, default=None))
    got = {r.department: (r.headcount, None if r.avg_salary is None else round(r.avg_salary, 6),
                          r.min_salary, r.max_salary)
           for r in source_jobs.department_headcount(spark, data_dir).collect()}
    assert got == expected
    top = {}
    for k, rows in groups.items():
        c = Counter(brute.group_key(r["position"]) for r in rows)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
        for i, (p, n) in enumerate(ranked, start=1):
            top[(k, i)] = (p, n)
    got = {(r.department, r.rank): (r.position, r.headcount) for r in source_jobs.top_positions(spark, data_dir).collect()}
    assert got == top


def test_salary_quantiles_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for r in brute.latest_rows(brute.table(data_dir, "employee_data")).values():
        if r["salary"] is not None:
            groups[brute.group_key(r["department"])].append(r["salary"])
    rows = source_jobs.salary_quantiles_approx(spark, data_dir).collect()
    assert {r.department for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.department]
        assert r.n == len(vals)
        assert brute.rank_ok(vals, r.p50, 0.5) and brute.rank_ok(vals, r.p90, 0.9)


def test_as_of_snapshot_picks_latest_row_at_or_before(spark, data_dir):
    t = dt.datetime(2025, 3, 1)
    rows = [r for r in brute.table(data_dir, "employee_data") if r["timestamp"] is not None and r["timestamp"] <= t]
    expected = brute.latest_rows(rows)
    got = {r.id: r.asDict() for r in source_jobs.as_of_snapshot(spark, data_dir).collect()}
    assert got == expected


def test_target_drift(spark, data_dir):
    latest = brute.latest_rows(brute.table(data_dir, "employee_data"))
    expected = {}
    for t in brute.table(data_dir, "target_items"):
        s = latest.get(t["id"])
        if s is None:
            continue
        src = dict(s, joining_date=brute.iso(s["joining_date"]) or "None")
        diff = [c for c in TARGET_COLUMNS if c != "id" and src[c] != t[c]]
        if diff:
            expected[t["id"]] = (tuple(diff), s["timestamp"])
    got = {r.id: (tuple(r.changed_columns), r.source_timestamp) for r in source_jobs.target_drift(spark, data_dir).collect()}
    assert got == expected


def _first_valid_by_timestamp(rows, blank_to_null):
    best = {}
    for r in rows:
        if any(r[c] is None for c in brute.INTS):
            continue
        key = tuple(brute.null_first(r[c]) for c in ["timestamp"] + [f for f in brute.FIELDS if f != "timestamp"])
        if r["id"] not in best or key < best[r["id"]][0]:
            best[r["id"]] = (key, r)
    out = {}
    for i, (_, r) in best.items():
        row = {c: r[c] for c in TARGET_COLUMNS}
        row["joining_date"] = brute.iso(r["joining_date"])
        if blank_to_null:
            for c in ["name", "gender", "department", "position"]:
                row[c] = row[c] or None
        out[i] = row
    return out


def _target_rows(df):
    return {r.id: {c: r[c] for c in TARGET_COLUMNS} for r in df.collect()}


def test_employee_sync_batch_is_first_valid_row_past_cursor(spark, data_dir):
    c = brute.saved_cursor(brute.table(data_dir, "cursor_log"))
    rows = [r for r in brute.table(data_dir, "employee_data") if r["timestamp"] is not None and r["timestamp"] > c]
    expected = _first_valid_by_timestamp(rows, blank_to_null=True)
    got = _target_rows(extract_jobs.employee_sync_batch(spark, data_dir))
    assert set(got) == set(expected)
    # Rows sharing the smallest timestamp may differ; compare ids without such ties exactly.
    tied = Counter((r["id"], r["timestamp"]) for r in rows)
    firsts = {i: min(r["timestamp"] for r in rows if r["id"] == i) for i in expected}
    for i in expected:
        if tied[(i, firsts[i])] == 1:
            assert got[i] == expected[i]


def test_initial_backfill(spark, data_dir):
    rows = [r for r in brute.table(data_dir, "employee_data") if r["timestamp"] is not None and r["timestamp"] > brute.EPOCH]
    expected = _first_valid_by_timestamp(rows, blank_to_null=True)
    got = _target_rows(extract_jobs.initial_backfill(spark, data_dir))
    assert got == expected


def test_source_merge_upsert(spark, data_dir):
    c = brute.saved_cursor(brute.table(data_dir, "cursor_log"))
    rows = [r for r in brute.table(data_dir, "employee_data") if r["timestamp"] is not None and r["timestamp"] > c
            and all(r[f] is not None for f in brute.INTS)]
    latest = brute.latest_rows(rows)
    expected = {t["id"]: {k: t[k] for k in TARGET_COLUMNS} for t in brute.table(data_dir, "target_items")}
    for i, r in latest.items():
        expected[i] = dict({k: r[k] for k in TARGET_COLUMNS}, joining_date=brute.iso(r["joining_date"]))
    assert _target_rows(extract_jobs.source_merge_upsert(spark, data_dir)) == expected


def test_json_field_profile(spark, data_dir):
    prof = defaultdict(lambda: [0, 0, 0])
    for m in brute.messages(data_dir):
        if m["obj"] is None:
            continue
        for k, v in m["obj"].items():
            prof[k][0] += 1
            prof[k][1] += v is None
            prof[k][2] += v == ""
    expected = {k: (a, b, c, k in brute.FIELDS) for k, (a, b, c) in prof.items()}
    got = {r.member_name: (r.messages, r.null_values, r.empty_texts, r.expected)
           for r in message_jobs.json_field_profile(spark, data_dir).collect()}
    assert got == expected


def test_publish_lag_and_distinct_ids(spark, data_dir):
    msgs = brute.messages(data_dir)
    lags = defaultdict(list)
    for m in msgs:
        if m["obj"] is None:
            continue
        ts = brute.record_ts(m["fields"]["timestamp"])
        if ts is not None:
            lags[m["timestamp"].date()].append((m["timestamp"] - ts).total_seconds())
    rows = message_jobs.publish_lag_quantiles(spark, data_dir).collect()
    assert {r.day for r in rows} == set(lags)
    for r in rows:
        v = lags[r.day]
        assert r.n == len(v) and abs(r.max_lag - max(v)) < 1e-6
        assert brute.rank_ok(v, r.p50_lag, 0.5) and brute.rank_ok(v, r.p95_lag, 0.95)
    ids = defaultdict(set)
    counts = Counter()
    for m in msgs:
        if m["reason"] is None:
            for day in (m["timestamp"].date(), None):
                ids[day].add(m["typed"]["id"])
                counts[day] += 1
    got = {r.day: (r.valid_records, r.approx_ids) for r in message_jobs.distinct_ids_approx(spark, data_dir).collect()}
    assert set(got) == set(ids)
    for day, (n, approx) in got.items():
        assert n == counts[day] and abs(approx - len(ids[day])) <= 0.05 * len(ids[day])


def test_daily_reconciliation(spark, data_dir):
    src = {(r["id"], r["timestamp"]) for r in brute.table(data_dir, "employee_data")
           if r["timestamp"] is not None and r["timestamp"] > brute.EPOCH}
    landed = set()
    for r in brute.csv_records(brute.table(data_dir, "landing_objects")).values():
        vid, vts = brute.whole_int(r["id"]), brute.record_ts(r["timestamp"])
        if vid is not None and vts is not None:
            landed.add((vid, vts))
    pub = set()
    for m in brute.messages(data_dir):
        if m["reason"] is None:
            ts = brute.record_ts(m["fields"]["timestamp"])
            if ts is not None:
                pub.add((m["typed"]["id"], ts))
    days = defaultdict(lambda: [0, 0, 0, 0, 0])
    for v in src:
        days[v[1].date()][0] += 1
    for v in landed:
        days[v[1].date()][1] += 1
        days[v[1].date()][3] += v not in src
    for v in pub:
        days[v[1].date()][2] += 1
        days[v[1].date()][4] += v not in landed
    got = {r.day: [r.source_versions, r.landed_versions, r.published_versions, r.landed_not_in_source,
                   r.published_not_landed] for r in landing_jobs.daily_reconciliation(spark, data_dir).collect()}
    assert got == dict(days)


def test_accepted_and_rejected_messages_partition_the_topic(spark, data_dir):
    from tidemark.operators import messages
    topic = message_jobs.topic(spark, data_dir)
    valid = {(r.partition, r.offset) for r in messages.valid_records(topic).select("partition", "offset").collect()}
    rejected = {(r.partition, r.offset) for r in messages.rejects(topic).select("partition", "offset").collect()}
    every = {(r.partition, r.offset) for r in topic.select("partition", "offset").collect()}
    assert not (valid & rejected) and valid | rejected == every
