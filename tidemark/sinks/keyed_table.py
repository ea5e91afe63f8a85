"""A keyed target on plain files: one complete Parquet snapshot per version.

A job cannot overwrite the files it is reading, so each load writes the whole new
target to ``<root>/version=<n>`` and readers take the highest complete version.
Rewriting a version with the same inputs gives the same files, which makes a
replayed micro-batch harmless. A table format with ``MERGE INTO`` replaces this on
clusters that have one; :func:`put_items` writes to a key-value store instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Versions recorded in ``<root>/_commits``; a version counts only once committed."""
    try:
        rows = spark.read.parquet(f"{root}/_commits").select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(int(r[0]) for r in rows)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest complete version, optionally only among versions below ``before``."""
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def read(spark: SparkSession, root: str, base: DataFrame | None = None,
         before: int | None = None) -> DataFrame | None:
    """The target as of the latest complete version (below ``before``), else ``base``."""
    v = latest_version(spark, root, before)
    if v is None:
        return base
    return spark.read.parquet(f"{root}/version={v}")


def write(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version``, then record the commit.

    Rewriting a version replaces its files; readers never see a version whose
    write did not finish, because the commit row is appended only afterwards.
    """
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    spark = df.sparkSession
    spark.createDataFrame([(int(version),)], "version bigint").write.mode("append").parquet(f"{root}/_commits")


def put_items(df: DataFrame, key: str, client_factory: Callable[[], object],
              batch_size: int = 25, partitions: int | None = None, order: str | None = None) -> None:
    """Write rows to a key-value store from the executors, in batches per task.

    ``client_factory`` is called once per task and must return an object with a
    ``put_batch(items: list[dict])`` method. Rows are spread by key, so no task
    writes two rows of one key concurrently with another task. With ``order``, a column
    of the rows, the method called is ``put_newer(items, order)``. It must store an item
    only where the store has none of that key, or one with a smaller value of ``order``
    (a conditional write), so that an older or repeated row never replaces a newer one.
    """
    def put(client: object, items: list[dict]) -> None:
        client.put_newer(items, order) if order else client.put_batch(items)

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        batch = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) >= batch_size:
                put(client, batch)
                batch = []
        if batch:
            put(client, batch)

    spread = df.repartition(partitions, key) if partitions else df.repartition(key)
    spread.foreachPartition(write_partition)
