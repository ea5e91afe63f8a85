"""Keyed results: first seen per key, latest per key, and upserts into a keyed target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import date_text
from tidemark.operators.messages import MESSAGE_ORDER
from tidemark.schema import ATTRIBUTE_COLUMNS, TARGET_COLUMNS


def first_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Per key the row that comes first in ``order``, keeping ``values``.

    A min over a struct led by the order columns: a partial aggregation that
    combines a hot key map-side, where a window would sort it in one task.
    """
    rest = [v for v in values if v not in order and v != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return picked.select(key, *[F.col("_r." + v).alias(v) for v in values if v != key])


def last_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Per key the row that comes last in ``order`` (NULL order values rank lowest)."""
    rest = [v for v in values if v not in order and v != key]
    picked = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return picked.select(key, *[F.col("_r." + v).alias(v) for v in values if v != key])


def first_seen(valid: DataFrame) -> DataFrame:
    """Per id the first valid record in message order (timestamp, partition, offset)."""
    return first_per_key(valid, "id", MESSAGE_ORDER, ATTRIBUTE_COLUMNS)


def latest_version(valid: DataFrame) -> DataFrame:
    """Per id the valid record with the latest record timestamp, ties to the later message."""
    return last_per_key(valid, "id", ["record_timestamp", *MESSAGE_ORDER], ATTRIBUTE_COLUMNS)


def as_target_rows(df: DataFrame) -> DataFrame:
    """The nine target columns, the joining date as ISO text or NULL."""
    return df.select(*[date_text(F.col(c)).alias(c) if c == "joining_date" else F.col(c)
                       for c in TARGET_COLUMNS])


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Replace target rows whose key is in ``batch`` whole, insert new keys, keep the rest.

    ``batch`` must be unique on ``key``. Applying the same batch twice gives the
    same target.
    """
    old = target.select(F.col(key).alias("_old_key"), F.struct(*target.columns).alias("_old"))
    new = batch.select(F.col(key).alias("_new_key"), F.struct(*target.columns).alias("_new"))
    return old.join(new, F.col("_old_key") == F.col("_new_key"), "full").select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")
