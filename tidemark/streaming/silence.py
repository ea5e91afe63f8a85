"""Watches the topic for stretches of silence between bursts of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import HOUR_MICROS, micros_since_epoch, truncate_to
from tidemark.operators import messages
from tidemark.session import run_folder
from tidemark.sources.tables import table_path
from tidemark.sources.topic import read_table_stream
from tidemark.streaming.message_stream import TOPIC_TABLE

#: The longest silence, in seconds, that the extract and relay schedules explain.
ALLOWED_SILENCE = 180
MINUTE_MICROS = HOUR_MICROS // 60


def per_minute(batch: DataFrame) -> DataFrame:
    """First and last message time, messages and rejected messages of each minute.

    A minute holds no silence worth reporting, so these rows are all that later steps need.
    """
    rejected = messages.rejects(batch).select(F.col("msg_timestamp").alias("timestamp"), F.lit(0).alias("messages"), F.lit(1).alias("rejected"))
    counted = batch.select("timestamp", F.lit(1).alias("messages"), F.lit(0).alias("rejected")).unionByName(rejected)
    return counted.groupBy(truncate_to(F.col("timestamp"), MINUTE_MICROS).alias("minute")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"))


def bursts(minutes: DataFrame, allowed: int = ALLOWED_SILENCE) -> DataFrame:
    """Bursts of messages and the silence before each, from rows of :func:`per_minute` in any number and order.

    The windows run over one row a minute, whatever the number of messages.
    """
    merged = minutes.groupBy("minute").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"))
    in_time = Window.orderBy("started_at")
    silence = (micros_since_epoch(F.col("started_at")) - micros_since_epoch(F.lag("ended_at").over(in_time))) / F.lit(1_000_000.0)
    gaps = merged.withColumn("silence", silence)
    starts = F.coalesce(F.col("silence") > allowed, F.lit(True))
    numbered = gaps.withColumn("burst", F.sum(starts.cast("int")).over(in_time)).withColumn("silence", F.when(starts, F.col("silence")))
    return numbered.groupBy("burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages"),
        F.sum("rejected").alias("rejected"), F.max("silence").alias("silent_seconds")).drop("burst")


def watch(stream: DataFrame, root: str) -> None:
    """Summarise everything available now below ``root``; each batch rewrites its own folder when replayed."""
    def summarise(batch: DataFrame, epoch: int) -> None:
        per_minute(batch).write.mode("overwrite").parquet(f"{root}/minutes/epoch={epoch}")

    q = stream.writeStream.foreachBatch(summarise).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()


def topic_silence_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every burst of messages and the silence before it; a second run on the checkpoint changes nothing."""
    root = run_folder(spark, "topic_silence_monitor")
    for _ in range(2):
        watch(read_table_stream(spark, table_path(data_dir, TOPIC_TABLE)), root)
    return bursts(spark.read.parquet(f"{root}/minutes"))
