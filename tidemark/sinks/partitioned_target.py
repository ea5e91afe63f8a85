"""A keyed target in partitions by a hash of the key, of which a merge rewrites only those that it changes.

Every commit writes its partitions to ``commit=<n>/part=<p>`` and then notes them in
``commits``. A partition's rows are those of its latest noted commit, so readers never see
half a merge, and a merge that is run again after a stop replaces its own files. A row
carries the place of its change in ``order``; an older or repeated change never replaces
a newer row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.keyed import last_per_key

COMMITS = "commit bigint, part int"


class PartitionedTarget:
    """Rows of ``schema``, unique on ``key``. The number of partitions stays the same for the table's life."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "id", order: str = "version", partitions: int = 64):
        self.spark, self.root, self.schema, self.key, self.order, self.partitions = spark, root, schema, key, order, partitions

    def part(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.partitions)).cast("int")

    def latest(self, before: int | None = None) -> dict[int, int]:
        """The commit (below ``before``) that last wrote each partition; at most one entry a partition."""
        try:
            noted = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")
        except AnalysisException:  # nothing was written yet
            return {}
        noted = noted if before is None else noted.where(F.col("commit") < before)
        return {r.part: r.commit for r in noted.groupBy("part").agg(F.max("commit").alias("commit")).collect()}

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only some of its partitions, as of the latest commit (below ``before``)."""
        latest = self.latest(before)
        folders = [f"{self.root}/commit={latest[p]}/part={p}" for p in (latest if parts is None else parts) if p in latest]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def start_from(self, base: DataFrame) -> None:
        """Fill a table that has no commit yet; the rows' ``order`` is null, so any change replaces them."""
        if not self.latest():
            rows = base.withColumn(self.order, F.lit(None).cast(self.schema[self.order].dataType))
            rows = rows.select(self.schema.fieldNames()).withColumn("part", self.part())
            self._write(rows, 0, [r.part for r in rows.select("part").distinct().collect()])

    def _write(self, rows: DataFrame, commit: int, parts: list[int]) -> None:
        """Write whole partitions, each of which has rows, then note them."""
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/commit={commit}")
        self.spark.createDataFrame([(commit, p) for p in parts], COMMITS).write.mode("append").parquet(f"{self.root}/commits")

    def merge(self, changes: DataFrame, commit: int, put: Callable[[DataFrame], None] | None = None) -> int:
        """Put the latest change of each key in place, unless the table has a later one; returns how many rows changed.

        ``commit`` is 1 or more; merging again under the same number starts from the table
        as it was before. ``put`` gets the rows that changed, to write them elsewhere too;
        after a stop it may get the same rows again.
        """
        best = last_per_key(changes, self.key, [self.order], self.schema.fieldNames()).withColumn("part", self.part()).persist()
        touched = [r.part for r in best.select("part").distinct().collect()]
        held = self.read(touched, before=commit).select(self.key, F.col(self.order).alias("_held"))
        newer = best.join(held, self.key, "left").where(F.col("_held").isNull() | (F.col(self.order) > F.col("_held"))).drop("_held").persist()
        counts = {r.part: r["count"] for r in newer.groupBy("part").count().collect()}
        if counts:
            kept = self.read(counts, before=commit).join(newer.select(self.key), self.key, "left_anti").withColumn("part", self.part())
            if put:
                put(newer.drop("part"))
            self._write(kept.unionByName(newer), commit, list(counts))
        newer.unpersist()
        best.unpersist()
        return sum(counts.values())
