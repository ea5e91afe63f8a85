"""A first-seen keyed load for ``foreachBatch``, safe to replay and to restart.

The earliest row of each key in a stated order wins, whatever batch it comes in. Per
micro-batch: reduce the batch to the first row per key, drop those that an earlier
batch has beaten, and write the rest. State lives in files below ``root``:

* ``seen/epoch=<n>``    the keys' rows that were the earliest so far in batch n
* ``compact/upto=<n>``  one row per key for all batches before n, every COMPACT_EVERY batches
  (both in partitions by a hash of the key, of which a batch reads only those of its keys)
* ``rejects/epoch=<n>`` records that failed validation in batch n

The keyed target is the base table with the earliest row of each key in place:
``upsert(base, seen)``. Each batch writes only rows that change it, never the whole
target; :meth:`FirstSeenLoader.snapshot` writes a compacted copy when one is wanted.
Batch n reads only state written by batches before n, from a bounded number of folders,
and rewrites its own folders whole, so a batch that Spark replays after a failure
produces the same files again. The in-batch reduction is a partial aggregation, so a
hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.operators.keyed import first_per_key, upsert
from tidemark.sinks import keyed_table
from tidemark.streaming import running


#: Batches after which the seen log is written anew with one row per key.
COMPACT_EVERY = 20
#: Partitions of the seen log; with hundreds of millions of keys, a few thousand keep each small.
PARTITIONS = 16


class FirstSeenLoader:
    """The ``foreachBatch`` function of a first-seen load.

    ``prepare(batch) -> (valid, rejects, kept)`` validates a micro-batch; ``valid``
    must hold ``key``, the ``order`` columns and ``values``; ``kept`` lists
    DataFrames persisted for the batch, released when it is done.
    ``to_target(rows)`` maps first-seen rows to target rows. ``base`` is the
    target before the first batch (empty when None), and ``schema`` the target's
    layout, used when nothing at all was loaded. With ``collect_metrics``,
    ``metrics`` gets each batch's input rows and its emitted rows (new keys, and keys
    for which an earlier row turned up), the latter counted in the files written.
    ``put``, if given, gets each batch's emitted rows as target rows, to write them to a
    key-value store as well (see ``keyed_table.put_items``); a replayed batch gives the
    same rows again.
    """

    def __init__(self, root: str, key: str, order: list[str], values: list[str],
                 prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None, list[DataFrame]]],
                 to_target: Callable[[DataFrame], DataFrame],
                 base: DataFrame | None = None, collect_metrics: bool = False,
                 schema: StructType | None = None, put: Callable[[DataFrame], None] | None = None,
                 partitions: int = PARTITIONS):
        self.root, self.key, self.order, self.values = root, key, order, values
        self.schema, self.put, self.partitions = schema, put, partitions
        self.prepare, self.to_target, self.base = prepare, to_target, base
        self.collect_metrics = collect_metrics
        self.metrics: list[dict] = []

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        valid, rejected, kept = self.prepare(batch)
        if rejected is not None:
            rejected.write.mode("overwrite").parquet(f"{self.root}/rejects/epoch={epoch}")
        firsts = self._earliest(valid)
        if epoch and epoch % COMPACT_EVERY == 0:
            self._write(self._earliest(self._seen_before(firsts, epoch, epoch - COMPACT_EVERY)), f"compact/upto={epoch}")
        new = firsts
        if epoch:
            place, firsts = F.struct(*self.order), firsts.persist()
            kept = [*kept, firsts]
            parts = [r[0] for r in firsts.select(self._part()).distinct().collect()]
            log = self._seen_before(firsts, epoch, epoch - epoch % COMPACT_EVERY).where(F.col("part").isin(parts))
            seen = log.groupBy(self.key).agg(F.min(place).alias("_seen"))
            new = firsts.join(seen, self.key, "left").where(F.col("_seen").isNull() | (place < F.col("_seen"))).drop("_seen")
        self._write(new, f"seen/epoch={epoch}")
        emitted = None
        if self.put or self.collect_metrics:
            emitted = spark.read.schema(firsts.schema).parquet(f"{self.root}/seen/epoch={epoch}")
        if self.put:
            self.put(self.to_target(emitted))
        for df in kept:
            df.unpersist()
        if self.collect_metrics:
            self.metrics.append({"epoch": epoch, "input_rows": batch.count(), "emitted_rows": emitted.count()})

    def _earliest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.key, self.order, [self.key, *self.order, *(v for v in self.values if v not in self.order)])

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.partitions)).cast("int").alias("part")

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select("*", self._part()).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/{folder}")

    def _seen_before(self, like: DataFrame, epoch: int, compacted: int) -> DataFrame:
        """The log of the batches before ``epoch``, those before ``compacted`` in their compacted form; columns as ``like``, and ``part``."""
        folders = {"seen": [f"epoch={n}" for n in range(compacted, epoch)], "compact": [f"upto={compacted}"] if compacted else []}
        schema = StructType([*like.schema.fields, StructField("part", IntegerType())])
        logs = [like.sparkSession.read.schema(schema).option("basePath", f"{self.root}/{kind}")
                .parquet(*[f"{self.root}/{kind}/{name}" for name in names]).select(schema.fieldNames())
                for kind, names in folders.items() if names]
        return reduce(DataFrame.union, logs)

    def seen(self, spark: SparkSession) -> DataFrame | None:
        """Target rows of every key loaded so far, one per key."""
        try:
            log = spark.read.parquet(f"{self.root}/seen")
        except AnalysisException:  # no batch yet
            return None
        return self.to_target(self._earliest(log))

    def result(self, spark: SparkSession) -> DataFrame | None:
        """The keyed target: the base table with every loaded key's row in place (``base`` if none)."""
        seen = self.seen(spark)
        if seen is None:
            return self.base
        if self.base is None:
            return seen
        return upsert(self.base, seen, self.key)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Write the current target as one compacted snapshot, under the next free version, and return it.

        Earlier versions stay readable. With no batch and no base, the snapshot is an
        empty table of ``schema``.
        """
        current = self.result(spark)
        if current is None:
            current = spark.createDataFrame([], self.schema)
        latest = keyed_table.latest_version(spark, f"{self.root}/target")
        keyed_table.write(current, f"{self.root}/target", 0 if latest is None else latest + 1)
        return keyed_table.read(spark, f"{self.root}/target")


def run_available(stream: DataFrame, loader: FirstSeenLoader, checkpoint: str, **how) -> None:
    """Process everything available now through ``loader``, or run on until stopped (see ``running.run``)."""
    running.run(stream.writeStream.outputMode("update").foreachBatch(loader).option("checkpointLocation", checkpoint), **how)
