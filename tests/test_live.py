"""Streams that run until stopped, targets that change in place, and runs stopped half-way."""

import datetime as dt
import os
import re
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tidemark.plans import extract_jobs, scheduled_jobs
from tidemark.schema import EMPLOYEE_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks import csv_batches, keyed_table
from tidemark.sinks.partitioned_target import PartitionedTarget
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import live_sync, message_stream

NOON = dt.datetime(2025, 1, 1, 12)


def employees(spark, rows):
    """Source rows made up for the tests: (id, age, hours after noon)."""
    return spark.createDataFrame([(i, "n", age, None, "Ops", "Lead", 5, None, 1, NOON + dt.timedelta(hours=h)) for i, age, h in rows], EMPLOYEE_SCHEMA)


def test_a_run_stopped_after_any_write_is_made_good_by_the_next(spark, monkeypatch):
    source = employees(spark, [(1, 30, 0), (1, 31, 1), (2, None, 0), (3, 40, 2)])
    writes, stop_after = [], None

    def counted(write):
        def run(self, *args, **kwargs):
            if stop_after is not None and len(writes) == stop_after:
                raise InterruptedError
            write(self, *args, **kwargs)
            writes.append(args)
        return run

    for name in ("parquet", "csv"):
        monkeypatch.setattr(DataFrameWriter, name, counted(getattr(DataFrameWriter, name)))

    def loaded(root):
        return sorted((r.id, r.age) for r in scheduled_jobs.stored(spark, f"{root}/target", scheduled_jobs.LOADED).collect())

    whole = run_folder(spark, "test_whole_run")
    scheduled_jobs.sync_run(spark, source, whole, NOON)
    total = len(writes)
    assert total == 7 and loaded(whole) == [(1, 30), (3, 40)]
    for stop_after in range(total):
        root = run_folder(spark, "test_stopped_run")
        writes.clear()
        with pytest.raises(InterruptedError):
            scheduled_jobs.sync_run(spark, source, root, NOON)
        stop_at, stop_after = stop_after, None
        scheduled_jobs.sync_run(spark, source, root, NOON)
        assert loaded(root) == loaded(whole), f"stopped after {stop_at} writes"


def test_labels_do_not_depend_on_the_time_zone(spark):
    instants = [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 11, 2, 1, 30, 0, 120_000), dt.datetime(1970, 1, 1)]
    df = spark.createDataFrame([(i,) for i in instants], "at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there on the first day
    try:
        assert [r[0] for r in df.select(csv_batches.label_of(F.col("at"))).collect()] == [csv_batches.batch_label(i) for i in instants]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_earlier_load_stays_readable(spark, sf0001, monkeypatch):
    folder = run_folder(spark, "test_loads")
    monkeypatch.setattr(message_stream, "state_folder", lambda *_: folder)
    first = message_stream.message_load_stream(spark, sf0001)
    rows = set(map(tuple, first.collect()))
    second = message_stream.message_load_stream(spark, sf0001)
    assert set(map(tuple, first.collect())) == rows == set(map(tuple, second.collect()))
    assert keyed_table.latest_version(spark, f"{folder}/target") == 1


def changes(spark, rows):
    """Items made up for the tests: (id, name, version)."""
    return spark.createDataFrame([(i, n, 1, None, None, None, 1, None, 1, v) for i, n, v in rows], live_sync.ITEM_SCHEMA)


def test_only_changed_partitions_are_rewritten(spark):
    target = PartitionedTarget(spark, run_folder(spark, "test_target"), live_sync.ITEM_SCHEMA, partitions=8)
    target.start_from(changes(spark, [(i, "old", 5) for i in range(100)]))
    before = set(target.read().inputFiles())
    assert target.merge(changes(spark, [(3, "new", 7), (3, "newest", 9), (3, "older", 2), (500, "added", 1)]), 1) == 2
    after, touched = set(target.read().inputFiles()), {r[0] for r in changes(spark, [(3, "", 0), (500, "", 0)]).select(target.part()).collect()}
    assert len(before - after) == len(touched) < 8 and all(f"part={p}/" in " ".join(before - after) for p in touched)
    rows = {r.id: (r.name, r.version) for r in target.read().collect()}
    assert rows == {i: ("old", None) for i in range(100)} | {3: ("newest", 9), 500: ("added", 1)}
    # Merged again, as after a stop, the same rows; later, older and repeated changes write nothing.
    assert target.merge(changes(spark, [(3, "newest", 9), (500, "added", 1)]), 1) == 2
    assert target.merge(changes(spark, [(3, "newest", 9), (3, "late", 8), (500, "late", 0)]), 2) == 0
    assert {r.id: (r.name, r.version) for r in target.read().collect()} == rows


class Store:
    """Records conditional writes in a folder, one file for each, as a key-value store's client would send them."""

    def __init__(self, folder):
        self.folder = folder

    def put_newer(self, items, order):
        for item in items:
            with open(os.path.join(self.folder, f"{item['id']}-{item[order]}"), "a") as file:
                file.write("put\n")


def messages_of(spark, ids):
    """One made-up message for each id, an hour apart."""
    value = '{{"id":"{}","age":"1","salary":"1","experience_years":"1"}}'
    return spark.createDataFrame([(value.format(i).encode(), 0, n, NOON + dt.timedelta(hours=n)) for n, i in enumerate(ids)],
                                 "value binary, partition int, offset long, timestamp timestamp_ntz")


def test_micro_batches_reach_the_key_value_store(spark, tmp_path):
    folder = str(tmp_path)
    target = PartitionedTarget(spark, run_folder(spark, "test_puts"), live_sync.ITEM_SCHEMA)

    def put(rows):
        keyed_table.put_items(rows, "id", lambda: Store(folder), order="version")

    first, second = changes(spark, [(1, "a", 1), (2, "a", 2), (1, "b", 4)]), changes(spark, [(1, "late", 3), (2, "b", 5)])
    for rows, commit in ((first, 1), (first, 1), (second, 2)):  # the first is replayed
        target.merge(rows, commit, put)
    assert sorted(os.listdir(folder)) == ["1-4", "2-2", "2-5"]
    loaded = []
    loader = message_stream.first_seen_loader(run_folder(spark, "test_first_puts"))
    loader.put = lambda rows: loaded.append(sorted(r.id for r in rows.collect()))
    topic = messages_of(spark, [7, 8, 7, 9])
    loader(topic.where("offset < 2"), 0)
    loader(topic.where("offset >= 2"), 1)
    assert loaded == [[7, 8], [9]]


def test_a_batch_reads_only_the_partitions_of_its_keys(spark, sf0001, monkeypatch):
    loader = message_stream.first_seen_loader(run_folder(spark, "test_pruned"))
    topic, plans = read_table(spark, sf0001, "topic_messages"), []
    loader(topic, 0)
    write = loader._write
    monkeypatch.setattr(loader, "_write", lambda rows, folder: (plans.append(rows._jdf.queryExecution().toString()), write(rows, folder)))
    loader(messages_of(spark, [7]), 1)
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", plans[0])


def test_live_sync_in_any_split_of_the_log(spark, data_dir):
    found = {r.id: tuple(r) for r in live_sync.live_target_sync(spark, data_dir).collect()}
    want = {r.id: (*r, None) for r in read_table(spark, data_dir, "target_items").collect()}
    for r in read_table(spark, data_dir, "commit_log").orderBy("log_position").collect():
        if None not in (r.id, r.age, r.salary, r.experience_years):
            want[r.id] = (r.id, r.name, r.age, r.gender, r.department, r.position, r.salary, r.joining_date and str(r.joining_date), r.experience_years, r.log_position)
    assert found == want
    run, log = run_folder(spark, "test_split_log"), read_table(spark, data_dir, "commit_log")
    for part in (2, 0, 1):
        log.where(F.pmod("log_position", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{run}/log")
        stream = message_stream.read_table_stream(spark, f"{run}/log", schema=log.schema)
        out = live_sync.sync_changes(stream, read_table(spark, data_dir, "target_items"), run)
    assert {r.id: tuple(r) for r in out.collect()} == want
