"""Per-key ordered windows that stay balanced when one key holds a large share of rows.

A window partitioned by key alone sorts all of a key's rows in one task; a key that
holds a third of the data would stall the job. These helpers partition by (key,
time bucket) instead, compute the window inside each bucket, and carry values
across bucket edges with a second window over the one-row-per-bucket summary,
whose size per key is bounded by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import micros_since_epoch

HOUR_MICROS = 3_600_000_000


def _bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(micros_since_epoch(ts) / F.lit(bucket_micros))


def with_neighbour(df: DataFrame, key: str, order: list[str], values: list[str],
                   out: str, direction: str = "previous",
                   bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the previous or next row per key.

    ``order`` must be unique within a key and start with a timestamp column, which
    also defines the buckets. ``out`` is NULL for a key's first (or last) row.
    """
    sort = [F.col(c) for c in order]
    b = df.withColumn("_bucket", _bucket(F.col(order[0]), bucket_micros))
    packed = F.struct(*[F.col(v) for v in values])
    if direction == "previous":
        w = Window.partitionBy(key, "_bucket").orderBy(*sort)
        inside = b.withColumn(out, F.lag(packed).over(w))
        edge = b.groupBy(key, "_bucket").agg(F.max_by(packed, F.struct(*sort)).alias("_edge"))
        carried = F.lag("_edge").over(Window.partitionBy(key).orderBy("_bucket"))
    else:
        w = Window.partitionBy(key, "_bucket").orderBy(*sort)
        inside = b.withColumn(out, F.lead(packed).over(w))
        edge = b.groupBy(key, "_bucket").agg(F.min_by(packed, F.struct(*sort)).alias("_edge"))
        carried = F.lead("_edge").over(Window.partitionBy(key).orderBy("_bucket"))
    edges = edge.select(key, "_bucket", carried.alias("_carried"))
    return (inside.join(edges, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carried")))
            .drop("_bucket", "_carried"))


def with_running_max_before(df: DataFrame, key: str, order: list[str], value: str, out: str,
                            bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``out`` = the largest ``value`` among earlier rows of the same key (NULL if none)."""
    sort = [F.col(c) for c in order]
    b = df.withColumn("_bucket", _bucket(F.col(order[0]), bucket_micros))
    w = Window.partitionBy(key, "_bucket").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumn("_inside", F.max(value).over(w))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = per_bucket.select(key, "_bucket", F.max("_bmax").over(wb).alias("_before"))
    return (inside.join(edges, [key, "_bucket"], "left")
            .withColumn(out, F.greatest("_inside", "_before"))
            .drop("_bucket", "_inside", "_before"))


def with_rank(df: DataFrame, key: str, order: list[str], out: str,
              bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... the row's position within its key in ``order``."""
    sort = [F.col(c) for c in order]
    b = df.withColumn("_bucket", _bucket(F.col(order[0]), bucket_micros))
    inside = b.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*sort)))
    per_bucket = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    return (inside.join(edges, [key, "_bucket"], "left")
            .withColumn(out, (F.col("_before") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_before"))
