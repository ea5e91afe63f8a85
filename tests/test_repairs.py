"""Repair, trace and scheduled jobs held against plain statements of their rules."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests import brute
from tidemark.operators import messages
from tidemark.plans import landing_jobs, message_jobs, repair_jobs, scheduled_jobs
from tidemark.sources.tables import read_table
from tidemark.streaming import silence


def test_resync_leaves_nothing_to_write(spark, data_dir):
    target, source = read_table(spark, data_dir, "target_items"), read_table(spark, data_dir, "employee_data")
    writes = repair_jobs.target_resync(spark, data_dir)
    assert writes.count() == writes.select("id").distinct().count() > 0
    assert repair_jobs.resync_writes(repair_jobs.apply_writes(target, writes), source).count() == 0
    ids = {r.id for r in source.select("id").collect()}
    assert {r.id for r in writes.where("action = 'delete'").collect()} == {r.id for r in target.collect()} - ids


def test_history_keeps_each_landed_version_once(spark, sf0001):
    history = repair_jobs.landing_history(spark, sf0001)
    objects, best = brute.csv_files(brute.table(sf0001, "landing_objects")), {}
    for row in landing_jobs.csv_scan(spark, sf0001).selectExpr("*", "try_cast(try_cast(id AS double) AS bigint) vid", "try_cast(timestamp AS timestamp_ntz) ts").collect():
        if row.vid is not None and row.ts is not None:
            order = (objects[row.object_key]["last_modified"], row.object_key, row.record_no)
            best[row.vid, row.ts] = max(best.get((row.vid, row.ts), (order, row.name)), (order, row.name))
    assert {(r.id, r.timestamp): (r.object_key, r.name) for r in history.collect()} == {k: (o[1], n) for k, (o, n) in best.items()}


def test_trace_has_every_committed_version_and_its_last_stage(spark, sf0001):
    rows = repair_jobs.change_trace(spark, sf0001).collect()
    commits = read_table(spark, sf0001, "commit_log").where("timestamp > '1970-01-01'").select("id", "timestamp").distinct()
    assert len(rows) == commits.count()
    missed = {(r.id, r.timestamp) for r in landing_jobs.missed_rows(spark, sf0001).collect()}
    assert {(r.id, r.timestamp) for r in rows if r.landed_at is None} == missed
    for r in rows:
        times = {"committed": r.committed_at, "landed": r.landed_at, "published": r.published_at, "accepted": r.accepted_at}
        assert r.stage == [name for name, at in times.items() if at is not None][-1]


def test_quarantined_employees_are_recovered(spark, sf0001, monkeypatch):
    # Made-up messages: floats for integers, one id that another message carries in full, one beyond repair.
    record = '{{"id":"{}","name":"n","age":"{}","salary":"5.00","experience_years":"1","joining_date":"{}","timestamp":"2025-01-01 00:00:00"}}'
    values = [record.format("7.0", "34.0", "2020-01-02"), record.format(8, "30.5", ""), record.format(9, "3.0", ""),
              record.format(9, 3, "").replace("5.00", "5"), "[]", None]
    rows = [(v, 0, i, dt.datetime(2025, 1, 1)) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, "value string, partition int, offset long, timestamp timestamp_ntz").withColumn("value", F.col("value").cast("binary"))
    monkeypatch.setattr(message_jobs, "topic", lambda *_: topic)
    assert [tuple(r) for r in repair_jobs.quarantine_replay(spark, sf0001).collect()] == [(7, "n", 34, None, None, None, 5, "2020-01-02", 1)]


def test_bursts_add_up_in_any_batch_order(spark, sf0001):
    topic = read_table(spark, sf0001, "topic_messages")
    want = []
    for (at,) in topic.select("timestamp").orderBy("timestamp").collect():
        if want and (at - want[-1][1]).total_seconds() <= 180:
            want[-1][1:] = [at, want[-1][2] + 1]
        else:
            want.append([at, at, 1])
    parts = [topic.where(F.pmod("offset", F.lit(3)) == n) for n in range(3)]
    minutes = silence.per_minute(parts[2]).union(silence.per_minute(parts[0])).union(silence.per_minute(parts[1]))
    found = silence.bursts(minutes).orderBy("started_at").collect()
    assert [[r.started_at, r.ended_at, r.messages] for r in found] == want
    assert sum(r.rejected for r in found) == messages.rejects(topic).count()
    assert found[0].silent_seconds is None and all(r.silent_seconds > 180 for r in found[1:])
    assert sorted(map(tuple, silence.topic_silence_monitor(spark, sf0001).collect())) == sorted(map(tuple, found))


def test_scheduled_runs_load_each_id_once(spark, sf0001):
    commits = read_table(spark, sf0001, "commit_log").collect()
    cursor, want = dt.datetime(1970, 1, 1), {}
    for at in scheduled_jobs.RUNS:
        rows = [r for r in commits if r.committed_at <= at and r.timestamp is not None and r.timestamp > cursor]
        first = {}
        for r in rows:
            if None not in (r.id, r.age, r.salary, r.experience_years):
                first[r.id] = min(first.get(r.id, r.timestamp), r.timestamp)
        want |= {i: (at, t) for i, t in first.items() if i not in want}
        cursor = max([cursor, *(r.timestamp for r in rows)])
    found = scheduled_jobs.scheduled_sync(spark, sf0001).collect()
    versions = {(r.id, r.timestamp, r.age, r.salary, r.name or None) for r in commits}
    assert {r.id: r.loaded_at for r in found} == {i: at for i, (at, _) in want.items()} and len(found) == len(want)
    assert all((r.id, want[r.id][1], r.age, r.salary, r.name) in versions for r in found)


def parsed_messages(data_dir):
    """Messages that hold a JSON object, in message order."""
    found = []
    for r in sorted(brute.table(data_dir, "topic_messages"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        try:
            value = json.loads(r["value"] or b"")
        except ValueError:
            continue
        if isinstance(value, dict):
            found.append({k: v if v is None or isinstance(v, str) else json.dumps(v) for k, v in value.items()})
    return found


def test_items_are_filled_from_later_records(spark, data_dir):
    want, first = {}, {}
    for record in parsed_messages(data_dir):
        usable = {f: brute.strict_int(record.get(f)) if f in brute.INTS else brute.iso(brute.strict_date(record.get(f))) if f == "joining_date" else record.get(f) or None
                  for f in brute.FIELDS[:-1]}
        if usable["id"] is not None:
            own = want.setdefault(usable["id"], {})
            first.setdefault(usable["id"], {f for f, v in usable.items() if v is not None})
            for f, v in usable.items():
                own.setdefault(f, v) if v is not None else None
    want = {i: (*(v.get(f) for f in brute.FIELDS[:-1]), [f for f in brute.FIELDS[:-1] if f in v and f not in first[i]])
            for i, v in want.items() if {"age", "salary", "experience_years"} <= v.keys()}
    found = {r.id: tuple(r) for r in repair_jobs.fill_missing_values(spark, data_dir).collect()}
    assert found == want and any(r[-1] for r in want.values())
    assert {r.id for r in message_jobs.dedup_first_seen(spark, data_dir).select("id").collect()} <= set(found)


def test_catch_up_sends_what_no_message_carries(spark, data_dir):
    valid = messages.valid_records(read_table(spark, data_dir, "topic_messages"))
    delivered = {(r.id, r.record_timestamp) for r in valid.select("id", "record_timestamp").collect()}
    source = read_table(spark, data_dir, "employee_data")
    want = {tuple(r) for r in source.collect() if r.timestamp and r.timestamp > dt.datetime(1970, 1, 1)
            and None not in (r.id, r.age, r.salary, r.experience_years) and (r.id, r.timestamp) not in delivered}
    sent = repair_jobs.topic_catch_up(spark, data_dir)
    rows = list(map(tuple, sent.collect()))
    assert set(rows) == want and len(rows) == len(want) > 0
    again = valid.select("id", "record_timestamp").union(sent.select("id", "timestamp"))
    assert repair_jobs.undelivered(source, again).count() == 0
