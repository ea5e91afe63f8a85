"""The capture chain run after run, each resuming from the state that the last one saved."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.records import encode_text_record
from tidemark.operators import keyed, messages
from tidemark.operators.cursor import ntz_literal
from tidemark.plans.extract_jobs import extract_increment
from tidemark.schema import EMPLOYEE_COLUMNS, RECORD_SCHEMA, TARGET_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks import csv_batches, cursor_store
from tidemark.sinks import messages as message_sink
from tidemark.sources.tables import read_table

LOADED = T.StructType(TARGET_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())])
RUNS = [dt.datetime(2025, month, 1) for month in (2, 3, 4, 5)]


def stored(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The table in ``folder``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def sync_run(spark: SparkSession, source: DataFrame, root: str, at: dt.datetime) -> None:
    """One run: export the rows past the saved cursor, relay new batches, load ids not loaded before.

    State lives below ``root``, a folder that stays the same from run to run:
    ``cursors/``, ``landing/`` (one CSV batch for each cursor), ``relayed/`` (the batches
    published so far), ``topic/``, ``rejects/`` and ``target/`` (rows appended as they are
    loaded). A batch is written, then noted in ``batches/``, and only then is the cursor
    saved; it is noted as relayed after it is loaded. So a run that stops anywhere is made
    good by the next: it writes the batch again, or finds it noted and not yet relayed.
    """
    log = cursor_store.read_log(spark, f"{root}/cursors")

    def note(folder: str) -> None:
        spark.createDataFrame([(folder,)], "batch string").write.mode("append").parquet(f"{root}/batches")

    extract_increment(spark, source, log, f"{root}/landing", f"{root}/cursors", note=note)
    batches, relayed = (stored(spark, f"{root}/{name}", "batch string") for name in ("batches", "relayed"))
    for (folder,) in sorted(batches.join(relayed, "batch", "left_anti").distinct().collect()):
        name = folder.rsplit("=", 1)[-1]
        landed = csv_batches.read_batch(spark, folder, RECORD_SCHEMA)
        topic = f"{root}/topic/batch={name}"
        message_sink.publish_to_folder(
            message_sink.keyed(landed, F.col("id"), encode_text_record(EMPLOYEE_COLUMNS), F.col("timestamp")), topic)
        published = message_sink.read_folder(spark, topic).select(
            F.col("value").cast("binary").alias("value"), "partition", F.lit(0).cast("bigint").alias("offset"),
            F.lit(None).cast("timestamp_ntz").alias("timestamp"))
        messages.rejects(published).write.mode("overwrite").parquet(f"{root}/rejects/batch={name}")
        first = keyed.first_per_key(messages.valid_records(published), "id", ["record_timestamp"], EMPLOYEE_COLUMNS[:-1])
        new = first.join(stored(spark, f"{root}/target", LOADED).select("id"), "id", "left_anti")
        keyed.as_target_rows(new).withColumn("loaded_at", ntz_literal(at)).write.mode("append").parquet(f"{root}/target")
        spark.createDataFrame([(folder,)], "batch string").write.mode("append").parquet(f"{root}/relayed")


def scheduled_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs over the source as it had been committed by then; the last run is repeated and finds nothing."""
    root, commits = run_folder(spark, "scheduled_sync"), read_table(spark, data_dir, "commit_log")
    for at in [*RUNS, RUNS[-1]]:
        sync_run(spark, commits.where(F.col("committed_at") <= ntz_literal(at)).select(EMPLOYEE_COLUMNS), root, at)
    return stored(spark, f"{root}/target", LOADED)
