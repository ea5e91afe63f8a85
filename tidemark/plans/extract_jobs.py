"""Jobs that export, publish and load: the incremental change-capture chain in batch.

Each job writes below a fresh run folder of ``spark.checkpoint.dir``:
``landing/`` (CSV batches), ``topic/`` (keyed messages), ``rejects/``,
``target/`` (keyed snapshots) and ``cursors/`` (the appended cursor log).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import encode_record, encode_text_record
from tidemark.operators import cursor as cursors
from tidemark.operators import extract, keyed, messages
from pyspark.sql import types as T

from tidemark.schema import (
    DEFAULT_CURSOR, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, INTEGER_FIELDS, RECORD_SCHEMA, SOURCE_TABLE,
)
from tidemark.session import run_folder, state_folder
from tidemark.sinks import csv_batches, cursor_store, keyed_table
from tidemark.sinks import messages as message_sink_io
from tidemark.sources.tables import read_table


@dataclass
class Extract:
    """Outcome of one extract run."""
    rows: DataFrame
    cursor_before: dt.datetime
    cursor_after: dt.datetime
    exported_rows: int
    folder: str | None


def extract_increment(spark: SparkSession, source: DataFrame, log: DataFrame, landing_root: str,
                      cursor_folder: str, table: str = SOURCE_TABLE, note: Callable[[str], None] | None = None) -> Extract:
    """Export rows past the saved cursor as one CSV batch, then save the new cursor.

    The count and the new cursor come from one aggregate. The batch is bounded
    above by that cursor, so rows committed meanwhile wait for the next run. It is
    written to a folder labelled by the starting cursor, so a rerun from the same
    cursor replaces its own folder. The cursor is saved only after the write; with
    nothing new, nothing is written and the cursor stays. ``note`` gets the batch's
    folder in between, to record it while a rerun would still write it again.
    """
    start = cursors.load_cursor(log, table)
    summary = extract.increment_summary(source, start).first()
    end = summary["cursor_after"]
    rows = extract.newer_than(source, start).where(F.col("timestamp") <= cursors.ntz_literal(end))
    if summary["exported_rows"] == 0:
        return Extract(rows, start, start, 0, None)
    folder = f"{landing_root}/{table}/batch={csv_batches.batch_label(start)}"
    csv_batches.write_batch(rows, folder)
    if note:
        note(folder)
    cursor_store.save(spark, cursor_folder, log, table, end)
    return Extract(rows, start, end, int(summary["exported_rows"]), folder)


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, SOURCE_TABLE), read_table(spark, data_dir, "cursor_log")


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the extract exported, as selected from the source; with a state folder, each run goes on from the last."""
    source, history = _inputs(spark, data_dir)
    run = state_folder(spark, "incremental_extract")
    log = cursor_store.read_log(spark, f"{run}/cursors", history)
    return extract_increment(spark, source, log, f"{run}/landing", f"{run}/cursors").rows


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows past the saved cursor written as CSV and read back with their types."""
    source, history = _inputs(spark, data_dir)
    start = cursors.load_cursor(history)
    folder = f"{run_folder(spark, 'csv_export')}/batch"
    csv_batches.write_batch(extract.newer_than(source, start), folder)
    return csv_batches.read_batch(spark, folder, EMPLOYEE_SCHEMA)


def export_labelled(spark: SparkSession, source: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Each run's rows in a folder named by its starting cursor; a repeated label replaces.

    Replaying runs in order leaves, per label, the rows of the last run with that
    label that had any rows. That final state is written in one partitioned job
    with dynamic partition overwrite, which replaces each label folder whole.
    Returns one row per label: label, run_id whose rows remain, rows read back.
    """
    ranges = cursors.run_ranges(history)
    label = csv_batches.label_of(F.col("range_start"))
    counted = extract.rows_by_run(source, ranges).where(F.col("rows") > 0).join(
        ranges.select("run_id", "saved_at"), "run_id")
    winners = (counted.groupBy(label.alias("label"))
               .agg(F.max(F.struct("saved_at", "run_id")).alias("w"))
               .select("label", F.col("w.run_id").alias("run_id")))
    chosen = ranges.join(winners.select("run_id"), "run_id")
    rows = (extract.rows_in_ranges(source, chosen).join(winners, "run_id")
            .select(*EMPLOYEE_COLUMNS, "label"))
    (rows.hint("rebalance", "label").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("label")
     .options(**csv_batches.WRITE_OPTIONS).csv(root))
    labelled = T.StructType(EMPLOYEE_SCHEMA.fields + [T.StructField("label", T.StringType())])
    back = spark.read.schema(labelled).options(
        **{k: v for k, v in csv_batches.READ_OPTIONS.items() if k != "recursiveFileLookup"}).csv(root)
    counts = back.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return winners.join(counts, "label").select("label", "run_id", "rows")


def labelled_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract run's rows exported to a folder labelled by its starting cursor."""
    source, history = _inputs(spark, data_dir)
    return export_labelled(spark, source, history, f"{run_folder(spark, 'labelled_export')}/landing")


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows past the saved cursor published as keyed JSON messages, read back as text."""
    source, history = _inputs(spark, data_dir)
    rows = extract.newer_than(source, cursors.load_cursor(history))
    msgs = message_sink_io.keyed(rows, F.col("id").cast("string"), encode_record(rows), F.col("timestamp"))
    folder = f"{run_folder(spark, 'message_sink')}/topic"
    message_sink_io.publish_to_folder(msgs, folder)
    return message_sink_io.read_folder(spark, folder).select("key", "value")


def _valid_typed(rows: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in INTEGER_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok)


def initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load from the default cursor: each id's earliest valid row, into an empty target.

    Empty text becomes NULL, as it would after the CSV hop.
    """
    source = read_table(spark, data_dir, SOURCE_TABLE)
    end = extract.increment_summary(source, DEFAULT_CURSOR).first()["cursor_after"]
    rows = extract.newer_than(source, DEFAULT_CURSOR).where(F.col("timestamp") <= cursors.ntz_literal(end))  # later ones wait for the next run
    first = keyed.first_per_key(_valid_typed(rows), "id", ["timestamp"], EMPLOYEE_COLUMNS)
    texts = {c: F.nullif(F.col(c), F.lit("")) for c in ["name", "gender", "department", "position"]}
    out = keyed.as_target_rows(first.withColumns(texts))
    run = run_folder(spark, "initial_backfill")
    keyed_table.write(out, f"{run}/target", 0)
    log = cursor_store.read_log(spark, f"{run}/cursors")
    cursor_store.save(spark, f"{run}/cursors", log, SOURCE_TABLE, end)
    return keyed_table.read(spark, f"{run}/target")


def source_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid new version of each id past the saved cursor merged into the target."""
    source, history = _inputs(spark, data_dir)
    rows = _valid_typed(extract.newer_than(source, cursors.load_cursor(history)))
    latest = keyed.as_target_rows(keyed.last_per_key(rows, "id", ["timestamp"], EMPLOYEE_COLUMNS))
    merged = keyed.upsert(read_table(spark, data_dir, "target_items"), latest)
    root = f"{run_folder(spark, 'source_merge_upsert')}/target"
    keyed_table.write(merged, root, 1)
    return keyed_table.read(spark, root)


def sync_batch(spark: SparkSession, source: DataFrame, history: DataFrame, run: str) -> DataFrame:
    """One end-to-end batch: extract to CSV, relay as keyed JSON, validate, load first-seen.

    Steps, in order: CSV landing batch labelled by the starting cursor; one keyed
    message per landed record; invalid records to ``rejects/``; the first valid
    version per id (smallest record timestamp) as target version 0; and the new
    cursor saved last.
    """
    log = cursor_store.read_log(spark, f"{run}/cursors", history)
    start = cursors.load_cursor(log)
    summary = extract.increment_summary(source, start).first()
    end = summary["cursor_after"]
    empty_target = spark.createDataFrame([], keyed.as_target_rows(source.limit(0)).schema)
    if summary["exported_rows"] == 0:
        keyed_table.write(empty_target, f"{run}/target", 0)
        return keyed_table.read(spark, f"{run}/target")
    rows = extract.newer_than(source, start).where(F.col("timestamp") <= cursors.ntz_literal(end))
    folder = f"{run}/landing/{SOURCE_TABLE}/batch={csv_batches.batch_label(start)}"
    csv_batches.write_batch(rows, folder)
    landed = csv_batches.read_batch(spark, folder, RECORD_SCHEMA)
    msgs = message_sink_io.keyed(landed, F.col("id"), encode_text_record(EMPLOYEE_COLUMNS), F.col("timestamp"))
    message_sink_io.publish_to_folder(msgs, f"{run}/topic")
    topic = (spark.read.parquet(f"{run}/topic")
             .select("key", "value", F.lit("records").alias("topic"), "partition",
                     F.lit(0).cast("bigint").alias("offset"),
                     F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(0).alias("timestampType")))
    messages.rejects(topic).write.mode("overwrite").parquet(f"{run}/rejects")
    valid = messages.valid_records(topic)
    first = keyed.first_per_key(valid, "id", ["record_timestamp"], EMPLOYEE_COLUMNS[:-1])
    keyed_table.write(keyed.as_target_rows(first), f"{run}/target", 0)
    cursor_store.save(spark, f"{run}/cursors", log, SOURCE_TABLE, end)
    return keyed_table.read(spark, f"{run}/target")


def employee_sync_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    source, history = _inputs(spark, data_dir)
    return sync_batch(spark, source, history, run_folder(spark, "employee_sync_batch"))

