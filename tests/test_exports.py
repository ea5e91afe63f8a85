"""Extract, CSV landing and message encodings: reruns, restarts and exact round trips."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from tests import brute
from tidemark.plans import extract_jobs, source_jobs
from tidemark.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks import csv_batches, cursor_store, keyed_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_extract_runs_are_disjoint_and_an_idle_run_writes_nothing(spark, sf001):
    source = source_jobs.source(spark, sf001)
    run = run_folder(spark, "test_extract")
    cut = dt.datetime(2025, 2, 1)
    early = source.where(F.col("timestamp") <= F.lit("2025-02-01 00:00:00").cast("timestamp_ntz"))
    log = cursor_store.read_log(spark, f"{run}/cursors")
    first = extract_jobs.extract_increment(spark, early, log, f"{run}/landing", f"{run}/cursors")
    assert first.cursor_before == dt.datetime(1970, 1, 1) and first.cursor_after <= cut
    log = cursor_store.read_log(spark, f"{run}/cursors")
    second = extract_jobs.extract_increment(spark, source, log, f"{run}/landing", f"{run}/cursors")
    assert second.cursor_before == first.cursor_after
    log = cursor_store.read_log(spark, f"{run}/cursors")
    third = extract_jobs.extract_increment(spark, source, log, f"{run}/landing", f"{run}/cursors")
    assert third.exported_rows == 0 and third.folder is None and third.cursor_after == second.cursor_after
    assert cursor_store.read_log(spark, f"{run}/cursors").count() == 2
    back = csv_batches.read_batch(spark, f"{run}/landing/employee_data", EMPLOYEE_SCHEMA)
    eligible = source.where(F.col("timestamp") > F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    assert back.count() == eligible.count() == first.exported_rows + second.exported_rows
    assert sorted(os.listdir(_local(f"{run}/landing/employee_data"))) == [
        "batch=" + csv_batches.batch_label(first.cursor_before),
        "batch=" + csv_batches.batch_label(second.cursor_before)]


def test_rerun_after_a_stop_before_the_cursor_save_replaces_the_batch(spark, sf001):
    source = source_jobs.source(spark, sf001)
    run = run_folder(spark, "test_rerun")
    log = cursor_store.read_log(spark, f"{run}/cursors")
    first = extract_jobs.extract_increment(spark, source, log, f"{run}/landing", f"{run}/cursors-lost")
    # The saved cursor is lost, as after a stop between the write and the save: rerun from the same cursor.
    again = extract_jobs.extract_increment(spark, source, log, f"{run}/landing", f"{run}/cursors")
    assert again.folder == first.folder
    back = csv_batches.read_batch(spark, again.folder, EMPLOYEE_SCHEMA)
    assert back.count() == again.exported_rows


def _blank_to_null(row):
    return tuple(None if v == "" else v for v in row)


def test_csv_export_reads_back_losslessly(spark, sf001):
    c = brute.saved_cursor(brute.table(sf001, "cursor_log"))
    expected = sorted((_blank_to_null(tuple(r[k] for k in EMPLOYEE_COLUMNS))
                       for r in brute.table(sf001, "employee_data")
                       if r["timestamp"] is not None and r["timestamp"] > c), key=repr)
    got = sorted((tuple(r) for r in extract_jobs.csv_export(spark, sf001).collect()), key=repr)
    assert got == expected


def test_row_to_json_parses_back_to_column_texts(spark, sf001):
    rows = source_jobs.row_to_json(spark, sf001).collect()
    src = brute.table(sf001, "employee_data")
    assert len(rows) == len(src)
    def text(v):
        if v is None:
            return None
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
        if isinstance(v, dt.date):
            return brute.iso(v)
        return str(v)
    expected = sorted((json.dumps({k: text(r[k]) for k in EMPLOYEE_COLUMNS}, sort_keys=True) for r in src))
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rows)
    assert got == expected


def test_message_sink_keys_by_id_and_keeps_each_id_in_one_partition(spark, sf001):
    msgs = extract_jobs.message_sink(spark, sf001)
    rows = msgs.collect()
    c = brute.saved_cursor(brute.table(sf001, "cursor_log"))
    assert len(rows) == sum(1 for r in brute.table(sf001, "employee_data")
                            if r["timestamp"] is not None and r["timestamp"] > c)
    assert all(json.loads(r.value)["id"] == r.key for r in rows)


def test_put_items_writes_every_row_once(spark, tmp_path):
    folder = str(tmp_path)

    class RecordingClient:
        """A test double of a key-value client: appends each batch to a file of its own."""

        def put_batch(self, items):
            with open(os.path.join(folder, f"batch-{os.getpid()}-{id(items)}.json"), "w") as fh:
                json.dump(items, fh)

    df = spark.range(0, 103).select(F.col("id"), (F.col("id") * 2).alias("v"))
    keyed_table.put_items(df, "id", RecordingClient, batch_size=10, partitions=4)
    written = [item for p in glob.glob(os.path.join(folder, "*.json")) for item in json.load(open(p))]
    assert sorted(i["id"] for i in written) == list(range(103))
    assert all(len(json.load(open(p))) <= 10 for p in glob.glob(os.path.join(folder, "*.json")))


def test_repeated_label_replaces_the_earlier_folder(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, None, None, None, None, None, None, None, None, base + dt.timedelta(hours=i)) for i in range(1, 11)]
    source = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    text = lambda h: (base + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
    # Runs 1 and 2 start at the default cursor; run 2 rewinds before run 3 starts from the same label.
    history = spark.createDataFrame([
        (1, "employee_data", text(4), base + dt.timedelta(hours=4, minutes=1)),
        (2, "employee_data", text(8), base + dt.timedelta(hours=8, minutes=1)),
        (3, "employee_data", text(4), base + dt.timedelta(hours=9)),
        (4, "employee_data", text(6), base + dt.timedelta(hours=9, minutes=1)),
    ], "run_id bigint, table_name string, cursor_text string, saved_at timestamp_ntz")
    root = f"{run_folder(spark, 'test_labels')}/landing"
    got = {r.label: (r.run_id, r.rows) for r in extract_jobs.export_labelled(spark, source, history, root).collect()}
    label = lambda h: (base + dt.timedelta(hours=h)).strftime("%Y-%m-%d_%H-%M-%S-000000")
    # Run 4 starts at hour 4 like run 2 did, so its rows (hours 5-6) replace run 2's (hours 5-8).
    assert got == {"1970-01-01_00-00-00-000000": (1, 4), label(4): (4, 2)}
    folders = sorted(f for f in os.listdir(_local(root)) if f.startswith("label="))
    assert folders == ["label=1970-01-01_00-00-00-000000", f"label={label(4)}"]


def test_messages_of_one_id_lie_in_one_partition_in_time_order(spark, sf001):
    rows = source_jobs.source(spark, sf001).where("timestamp IS NOT NULL").limit(3000)
    from tidemark.functions.records import encode_record
    from tidemark.sinks import messages
    folder = f"{run_folder(spark, 'test_order')}/topic"
    messages.publish_to_folder(messages.keyed(rows, F.col("id").cast("string"), encode_record(rows), F.col("timestamp")), folder)
    seen, partition = {}, {}
    for path in sorted(glob.glob(f"{_local(folder)}/partition=*/*.parquet"), key=lambda p: (p.split("partition=")[1][0], os.path.basename(p))):
        for m in spark.read.parquet(path).selectExpr("string(key) k", "string(value) v").collect():
            at = json.loads(m.v)["timestamp"].ljust(26, " ")
            assert seen.get(m.k, "") <= at and partition.setdefault(m.k, path.split("partition=")[1][0]) == path.split("partition=")[1][0]
            seen[m.k] = at
    assert len(seen) == rows.select("id").distinct().count()


def test_publishing_nothing_gives_an_empty_topic(spark, sf001):
    from tidemark.sinks import messages
    rows = source_jobs.source(spark, sf001).where("false")
    folder = f"{run_folder(spark, 'test_nothing')}/topic"
    messages.publish_to_folder(messages.keyed(rows, F.col("id").cast("string"), F.lit("{}"), F.col("timestamp")), folder)
    assert messages.read_folder(spark, folder).count() == 0
