"""Streaming jobs over the message topic.

The topic is read from its earliest offsets under a checkpoint; here a folder of
Parquet files in the Kafka layout stands in for the broker (``sources.topic``
has the Kafka reader). Every job runs with ``availableNow`` and returns its final
output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed, messages
from tidemark.operators.messages import MESSAGE_ORDER
from tidemark.operators.rowwise import spread
from tidemark.schema import ATTRIBUTE_COLUMNS, TARGET_SCHEMA
from tidemark.session import run_folder, state_folder
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.topic import read_file_topic_stream, read_table_stream
from tidemark.streaming.keyed_sink import FirstSeenLoader, run_available

TOPIC_TABLE = "topic_messages"
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def copy_topic(stream: DataFrame, output: str, checkpoint: str) -> list[dict]:
    """Append every message to a Parquet folder; the file sink's log makes it exactly once.

    Returns each micro-batch's delivery totals (messages, and values that are NULL
    or empty), observed on the stream and read from the query's progress.
    """
    value = F.col("value")
    counted = stream.select(*MESSAGE_COLUMNS).observe(
        "delivered", F.count(F.lit(1)).alias("messages"),
        F.count_if(value.isNull() | (F.length(value) == 0)).alias("null_values"))
    q = (counted.writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    q.awaitTermination()
    return [{"batch": p["batchId"], **p["observedMetrics"]["delivered"].asDict()}
            for p in q.recentProgress if "delivered" in (p.get("observedMetrics") or {})]


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic, read as a stream; a restart on the checkpoint adds nothing."""
    run = run_folder(spark, "message_source")
    for _ in range(2):
        copy_topic(read_table_stream(spark, table_path(data_dir, TOPIC_TABLE)), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def validate_messages(batch: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Valid records and quarantined rejects of one micro-batch of messages.

    A micro-batch read from a few large files arrives in few partitions; it is
    spread over all cores first. The two outputs parse the batch separately:
    measured on a 760,000-message batch, caching the parsed rows cost more than
    parsing them twice.
    """
    spread_batch = spread(batch)
    return messages.valid_records(spread_batch), messages.rejects(spread_batch), []


def first_seen_loader(root: str, base: DataFrame | None = None, collect_metrics: bool = False) -> FirstSeenLoader:
    """A first-seen load of employee records in message order into a keyed target."""
    return FirstSeenLoader(root, "id", MESSAGE_ORDER, [c for c in ATTRIBUTE_COLUMNS if c != "id"],
                           validate_messages, keyed.as_target_rows, base, collect_metrics, TARGET_SCHEMA)


def load_topic(spark: SparkSession, topic_path: str, run: str,
               base: DataFrame | None = None, restarts: int = 1) -> DataFrame:
    """Stream the topic table into a first-seen keyed target; optionally restart on the checkpoint.

    Batches append their new keys; the target is compacted into one snapshot at the end.
    """
    loader = first_seen_loader(run, base)
    for _ in range(1 + restarts):
        run_available(read_table_stream(spark, topic_path), loader, f"{run}/checkpoint")
    return loader.snapshot(spark)


def microbatch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen records written per micro-batch into a target that starts empty."""
    return load_topic(spark, table_path(data_dir, TOPIC_TABLE), run_folder(spark, "microbatch_sink"))


def message_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job: first-seen records upserted into the existing keyed target."""
    base = read_table(spark, data_dir, "target_items")
    return load_topic(spark, table_path(data_dir, TOPIC_TABLE), state_folder(spark, "message_load_stream"), base)


def replay_folder(spark: SparkSession, source_folder: str, run: str, write_wave, waves: list[int]) -> DataFrame:
    """Feed ``waves`` in turn into ``source_folder`` and run each to completion on one checkpoint.

    ``write_wave(wave, folder)`` appends one wave's messages as new files. Returns
    one row per run: run, wave, input_rows, emitted_rows (counted in the files
    of first-seen rows) and target_rows, the target's size afterwards:
    the target starts empty and only gains keys.
    """
    loader = first_seen_loader(run, collect_metrics=True)
    out, target_rows = [], 0
    for i, wave in enumerate(waves, start=1):
        write_wave(wave, source_folder)
        before = len(loader.metrics)
        q = (read_file_topic_stream(spark, source_folder).writeStream.outputMode("update").foreachBatch(loader)
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
        q.awaitTermination()
        input_rows = sum(m["input_rows"] for m in loader.metrics[before:])
        emitted = sum(m["emitted_rows"] for m in loader.metrics[before:])
        target_rows += emitted
        out.append((i, wave, input_rows, emitted, target_rows))
    return spark.createDataFrame(out, "run int, wave int, input_rows bigint, emitted_rows bigint, target_rows bigint")
