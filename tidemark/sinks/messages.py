"""Keyed JSON messages: one message per row, key = the record id as text.

On a cluster the topic is Kafka; a Parquet folder in the same column layout
(partitioned by ``partition``) stands in elsewhere. Rows of one key go to one
topic partition, sorted by the record's change time, so a consumer sees each id's
versions in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PARTITIONS = 4


def keyed(df: DataFrame, key: Column, value: Column, order: Column | None = None,
          partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``key, value`` (text), the topic ``partition`` each message goes to, and its ``_order`` within the key."""
    return df.select(key.alias("key"), value.alias("value"),
                    F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
                    (order if order is not None else F.lit(None)).alias("_order"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a Parquet topic folder, one subfolder per topic partition.

    Files hold ranges of (key, order) and are named in that order, so a key with very
    many messages is split over several files and still reads in sequence.
    """
    order = ["partition", "key", "_order"]
    (messages.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     "partition")
     .write.mode("append").partitionBy("partition").parquet(folder))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish to Kafka from the executors, each key in order by one task; a failed send fails the task and the job."""
    ordered = messages.repartition("key").sortWithinPartitions("key", "_order")
    (ordered.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a Parquet topic folder with key and value as text."""
    m = spark.read.schema("key binary, value binary, partition int").parquet(folder)
    return m.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                    "partition")
