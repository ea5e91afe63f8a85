"""The keyed target kept current from the source's commit log.

A timestamp cursor misses rows that are committed late. The commit log has every row in
the order of commits, so a stream over it misses none: each micro-batch puts the latest
change of every id that it touches. ``log_position`` is stored with the item, and an older
or replayed change never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import date_text
from tidemark.schema import EMPLOYEE_COLUMNS, TARGET_COLUMNS, TARGET_SCHEMA
from tidemark.session import state_folder
from tidemark.sinks.partitioned_target import PartitionedTarget
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.topic import read_table_stream
from tidemark.streaming import running

ITEM_SCHEMA = T.StructType([*TARGET_SCHEMA.fields, T.StructField("version", T.LongType())])
#: Integers that every item must have.
REQUIRED = ["id", "age", "salary", "experience_years"]


def items_of(changes: DataFrame) -> DataFrame:
    """Changes as items of the target, with their place in the commit log as ``version``."""
    return changes.select(*[date_text(F.col(c)).alias(c) if c == "joining_date" else F.col(c) for c in TARGET_COLUMNS],
                          F.col("log_position").alias("version"))


def apply_changes(target: PartitionedTarget, root: str, put: Callable[[DataFrame], None] | None = None):
    """The ``foreachBatch`` function: quarantine changes without a required integer, merge the others.

    ``put`` also gets the items that changed, for a key-value store (see ``keyed_table.put_items``).
    """
    complete = F.coalesce(*[F.when(F.col(c).isNull(), F.lit("bad_" + c)) for c in REQUIRED])

    def step(batch: DataFrame, epoch: int) -> None:
        checked = batch.withColumn("reject_reason", complete)
        (checked.where("reject_reason IS NOT NULL").select("log_position", "committed_at", *EMPLOYEE_COLUMNS, "reject_reason")
         .write.mode("overwrite").parquet(f"{root}/rejects/epoch={epoch}"))
        target.merge(items_of(checked.where("reject_reason IS NULL")), epoch + 1, put)
    return step


def sync_changes(stream: DataFrame, base: DataFrame, root: str, put: Callable[[DataFrame], None] | None = None, **how) -> DataFrame:
    """Apply a stream of commit log rows to the target below ``root``, which starts as ``base``.

    Runs through the changes there are, or on until stopped (see ``running.run``). Returns
    the target: one row per id, with the ``version`` that wrote it, null for rows of ``base``.
    """
    target = PartitionedTarget(stream.sparkSession, f"{root}/target", ITEM_SCHEMA)
    target.start_from(base)
    running.run(stream.writeStream.foreachBatch(apply_changes(target, root, put)).option("checkpointLocation", f"{root}/checkpoint"), **how)
    return target.read()


def live_target_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the commit log until nothing more arrives; with a state folder, the next run goes on from there."""
    path = table_path(data_dir, "commit_log")
    stream = read_table_stream(spark, path, schema=spark.read.parquet(path).schema)
    return sync_changes(stream, read_table(spark, data_dir, "target_items"), state_folder(spark, "live_target_sync"),
                        stop=running.caught_up, every="1 second")
