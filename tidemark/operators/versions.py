"""Versions of each employee in the source table and the history built from them.

A version is one distinct stored row with a timestamp. An (id, timestamp) pair
stored with different contents is ambiguous and is left out of histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import value_text
from tidemark.operators.cursor import ntz_literal
from tidemark.operators.ordered import with_neighbour
from tidemark.schema import ATTRIBUTE_COLUMNS, EMPLOYEE_COLUMNS

TRACKED = [c for c in ATTRIBUTE_COLUMNS if c != "id"]


def row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows over all ten columns (NULL equal to NULL) with ``copies``."""
    return df.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicates(df: DataFrame) -> DataFrame:
    return row_copies(df).where(F.col("copies") >= 2)


def conflicting_versions(df: DataFrame) -> DataFrame:
    """(id, timestamp) pairs holding two or more different rows."""
    return (row_copies(df.where(F.col("timestamp").isNotNull()))
            .groupBy("id", "timestamp")
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").cast("bigint").alias("rows"))
            .where(F.col("distinct_rows") >= 2))


def clean_versions(df: DataFrame) -> DataFrame:
    """Distinct timestamped rows, without ambiguous (id, timestamp) pairs.

    One aggregation per (id, timestamp): the smallest and largest row (as structs,
    NULL equal to NULL) coincide exactly when the pair holds one distinct row.
    Repeated copies collapse map-side, so a pair stored very many times is cheap.
    """
    others = [c for c in EMPLOYEE_COLUMNS if c not in ("id", "timestamp")]
    row = F.struct(*others)
    g = (df.where(F.col("timestamp").isNotNull()).groupBy("id", "timestamp")
         .agg(F.min(row).alias("lo"), F.max(row).alias("hi")))
    return (g.where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("id", *[F.col("lo." + c).alias(c) for c in others], "timestamp"))


def change_log(df: DataFrame) -> DataFrame:
    """One row per attribute that changed between consecutive versions of an id."""
    types = dict(df.dtypes)
    v = with_neighbour(clean_versions(df), "id", ["timestamp"], TRACKED, "prev", "previous")
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 value_text(F.col("prev." + c), types[c]).alias("old_value"),
                 value_text(F.col(c), types[c]).alias("new_value"),
                 (~F.col("prev." + c).eqNullSafe(F.col(c))).alias("changed"))
        for c in TRACKED])
    return (v.where(F.col("prev").isNotNull())
            .select("id", "timestamp", F.explode(F.filter(changes, lambda s: s["changed"])).alias("c"))
            .select("id", "timestamp", "c.column_name", "c.old_value", "c.new_value"))


def scd2(df: DataFrame) -> DataFrame:
    """Type-2 history: each version valid from its timestamp to the next version's."""
    v = with_neighbour(clean_versions(df), "id", ["timestamp"], ["timestamp"], "next", "next")
    return v.select(*ATTRIBUTE_COLUMNS,
                    F.col("timestamp").alias("valid_from"),
                    F.col("next.timestamp").alias("valid_to"),
                    F.col("next").isNull().alias("is_current"))


def latest_rows(df: DataFrame, at_or_before: dt.datetime | None = None) -> DataFrame:
    """Per id the row with the largest non-NULL timestamp (optionally at or before a time).

    A max over a struct led by the timestamp is a partial aggregation, so an id with
    very many rows is combined map-side instead of sorted in one task. Ties on the
    timestamp resolve by the remaining columns, deterministically.
    """
    rows = df.where(F.col("timestamp").isNotNull())
    if at_or_before is not None:
        rows = rows.where(F.col("timestamp") <= ntz_literal(at_or_before))
    others = [c for c in EMPLOYEE_COLUMNS if c != "timestamp"]
    picked = rows.groupBy("id").agg(F.max(F.struct("timestamp", *others)).alias("r"))
    return picked.select(*[F.col("r." + c).alias(c) for c in EMPLOYEE_COLUMNS])


def version_summary(df: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(ts).alias("versions"),
        F.count_if(ts.isNull()).alias("null_timestamp_rows"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
        F.countDistinct("salary").alias("distinct_salaries"))
