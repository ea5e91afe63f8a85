"""Operators on small rows built here: ordered windows under a hot key, upserts, cursors."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import extract, keyed
from tidemark.operators.cursor import cursor_history, cursor_state, load_cursor
from tidemark.sources.jdbc import balanced_predicates
from tidemark.sources.tables import read_table
from tidemark.operators.ordered import with_neighbour, with_rank, with_running_max_before


def hot_key_rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if i % 3 else rnd.randint(2, 20)   # key 1 holds two thirds of the rows
        rows.append((key, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5), microseconds=i), rnd.randint(0, 9)))
    return rows


def test_ordered_windows_match_sorting_per_key(spark):
    rows = hot_key_rows()
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, v bigint")
    prev = {(r.k, r.ts): r.p for r in with_neighbour(df, "k", ["ts"], ["v"], "p", "previous")
            .select("k", "ts", F.col("p.v").alias("p")).collect()}
    nxt = {(r.k, r.ts): r.n for r in with_neighbour(df, "k", ["ts"], ["ts"], "n", "next")
           .select("k", "ts", F.col("n.ts").alias("n")).collect()}
    rmax = {(r.k, r.ts): r.m for r in with_running_max_before(df, "k", ["ts"], "v", "m").collect()}
    rank = {(r.k, r.ts): r.r for r in with_rank(df, "k", ["ts"], "r").collect()}
    by_key = {}
    for k, ts, v in rows:
        by_key.setdefault(k, []).append((ts, v))
    for k, items in by_key.items():
        items.sort()
        for i, (ts, v) in enumerate(items):
            assert prev[(k, ts)] == (items[i - 1][1] if i else None)
            assert nxt[(k, ts)] == (items[i + 1][0] if i + 1 < len(items) else None)
            assert rmax[(k, ts)] == (max(x[1] for x in items[:i]) if i else None)
            assert rank[(k, ts)] == i + 1


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, salary bigint")
    batch = spark.createDataFrame([(2, None, 25), (3, "c", 30)], "id bigint, name string, salary bigint")
    once = keyed.upsert(target, batch)
    twice = keyed.upsert(once, batch)
    expected = {(1, "a", 10), (2, None, 25), (3, "c", 30)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_first_and_last_per_key_ignore_row_order(spark):
    rows = [(1, dt.datetime(2025, 1, 2), 0, 5, "late"), (1, dt.datetime(2025, 1, 1), 1, 9, "early"),
            (1, dt.datetime(2025, 1, 1), 0, 9, "earliest"), (2, None, 0, 1, "only")]
    df = spark.createDataFrame(rows, "id bigint, t timestamp_ntz, p int, o bigint, name string")
    first = {r.id: r.name for r in keyed.first_per_key(df, "id", ["t", "p", "o"], ["id", "name"]).collect()}
    last = {r.id: r.name for r in keyed.last_per_key(df, "id", ["t", "p", "o"], ["id", "name"]).collect()}
    assert first == {1: "earliest", 2: "only"}
    assert last == {1: "late", 2: "only"}


def test_cursor_state_rewinds_and_defaults(spark):
    log = spark.createDataFrame([
        (1, "employee_data", "2025-01-16 10:13:41", dt.datetime(2025, 1, 16, 10, 15)),
        (2, "employee_data", "", dt.datetime(2025, 1, 17)),
        (3, "employee_data", "2025-01-10 00:00:00\n", dt.datetime(2025, 1, 18)),
        (4, "other", "garbage", dt.datetime(2025, 1, 18))],
        "run_id bigint, table_name string, cursor_text string, saved_at timestamp_ntz")
    assert load_cursor(log) == dt.datetime(2025, 1, 10)
    assert load_cursor(log, "other") == dt.datetime(1970, 1, 1)
    assert load_cursor(log, "missing") == dt.datetime(1970, 1, 1)
    hist = {r.run_id: (r.readable, r.rewind) for r in cursor_history(log).collect()}
    assert hist == {1: (True, False), 2: (False, False), 3: (True, True), 4: (False, False)}
    state = {r.table_name: r.effective_cursor for r in cursor_state(log).collect()}
    assert state == {"employee_data": dt.datetime(2025, 1, 10), "other": dt.datetime(1970, 1, 1)}


def test_increments_are_disjoint_and_cover_eligible_rows(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i)) for i in range(50)] + [(99, None), (98, dt.datetime(1970, 1, 1))]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz")
    cursors = [dt.datetime(1970, 1, 1), base + dt.timedelta(hours=10), base + dt.timedelta(hours=30)]
    seen = []
    for a, b in zip(cursors, cursors[1:] + [dt.datetime(2030, 1, 1)]):
        seen += [r.id for r in extract.newer_than(df, a).where(F.col("timestamp") <= F.lit(b)).collect()]
    assert sorted(seen) == list(range(50))
    summary = extract.increment_summary(df, base + dt.timedelta(hours=100)).first()
    assert summary.exported_rows == 0 and summary.cursor_after == base + dt.timedelta(hours=100)


def test_schedule_replay_matches_a_tick_loop(spark):
    rnd = random.Random(3)
    start = dt.datetime(2025, 1, 1, 0, 2)
    rows = [(rnd.randint(1, 5), start + dt.timedelta(seconds=rnd.randint(-300, 3600), microseconds=rnd.randint(0, 9)))
            for _ in range(200)] + [(7, start), (8, None)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz")
    end = start + dt.timedelta(minutes=40)
    got = {r.tick: (r.rows, r.distinct_ids, r.cursor_after)
           for r in extract.replay_schedule(df, start, end).collect()}
    expected, cursor, tick = {}, dt.datetime(1970, 1, 1), start
    while tick <= end:
        batch = [r for r in rows if r[1] is not None and cursor < r[1] <= tick]
        if batch:
            cursor = max(r[1] for r in batch)
            expected[tick] = (len(batch), len({r[0] for r in batch}), cursor)
        tick += dt.timedelta(minutes=2)
    assert got == expected


def test_cluster_settings_scale_shuffle_partitions_with_input():
    from tidemark.session import cluster_settings
    assert cluster_settings(10**9)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(2**40)["spark.sql.shuffle.partitions"] == "4096"
    assert cluster_settings(100 * 2**40)["spark.sql.shuffle.partitions"] == "409600"


def test_reexports_after_a_rewind_in_history_and_for_the_next_run(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz")
    h = lambda n: base + dt.timedelta(hours=n)
    # Runs: up to hour 10, rewound to hour 4, then on to hour 12, then rewound to hour 6.
    runs = spark.createDataFrame([
        (1, h(10) + dt.timedelta(minutes=1), dt.datetime(1970, 1, 1), h(10)),
        (2, h(11), h(10), h(4)),
        (3, h(13), h(4), h(12)),
    ], "run_id bigint, saved_at timestamp_ntz, range_start timestamp_ntz, range_end timestamp_ntz")
    got = {r.run_id: (r.reexport_from, r.reexport_to, r.reexported_rows)
           for r in extract.reexports(df, runs, next_cursor=h(6)).collect()}
    # Run 3 sends hours 5..10 again; the next run (from hour 6) sends hours 7..12 again.
    assert got == {3: (h(4), h(10), 6), None: (h(6), h(12), 6)}


def test_late_commits(spark):
    t = dt.datetime(2025, 1, 1, 12)
    minute = dt.timedelta(minutes=1)
    commits = [(1, t, t), (2, t, t + 3 * minute), (3, t + minute, t + 3 * minute), (4, None, t + 3 * minute)]
    log = spark.createDataFrame([(i, 10 + i, ts, at) for i, ts, at in commits],
                                "log_position bigint, id bigint, timestamp timestamp_ntz, committed_at timestamp_ntz")
    runs = spark.createDataFrame([(7, t + 2 * minute, dt.datetime(1970, 1, 1), t)],
                                 "run_id bigint, saved_at timestamp_ntz, range_start timestamp_ntz, range_end timestamp_ntz")
    assert [(r.id, r.run_id) for r in extract.late_commits(log, runs).collect()] == [(12, 7)]


def test_slices_of_a_table_with_a_hot_key(spark, data_dir):
    df = read_table(spark, data_dir, "employee_data")
    slices = balanced_predicates(df, "id", "timestamp", 30)
    counts = df.select(*[F.count(F.when(F.expr(p), 1)).alias(str(n)) for n, p in enumerate(slices)]).first()
    total = df.count()
    assert sum(counts) == total and max(counts) < 2.5 * total / 30 and sum("id = 1000" in p for p in slices) > 1
    odd = spark.createDataFrame([(None, None), (5, None), (5, None), (5, None), (6, None)], "id bigint, timestamp timestamp_ntz")
    for rows in (odd, odd.limit(0)):
        parts = balanced_predicates(rows, "id", "timestamp", 4)
        assert sum(rows.where(p).count() for p in parts) == rows.count()
