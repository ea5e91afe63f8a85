"""Extract cursors: the saved bookmark of how far a table has been exported.

A cursor log has one row per saved run: ``run_id, table_name, cursor_text, saved_at``.
The text is parsed strictly; unreadable text counts as no cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_cursor
from tidemark.schema import DEFAULT_CURSOR, SOURCE_TABLE


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; folds to a constant, so Parquet filters push down."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def default_cursor() -> Column:
    return ntz_literal(DEFAULT_CURSOR)


def cursor_state(log: DataFrame) -> DataFrame:
    """Per table the cursor in force: the row with the latest saved_at, then larger run_id.

    Columns: table_name, run_id, cursor_text, cursor, effective_cursor.
    """
    latest = log.groupBy("table_name").agg(
        F.max(F.struct("saved_at", "run_id", "cursor_text")).alias("r"))
    return latest.select(
        "table_name",
        F.col("r.run_id").alias("run_id"),
        F.col("r.cursor_text").alias("cursor_text"),
        parse_cursor(F.col("r.cursor_text")).alias("cursor"),
    ).withColumn("effective_cursor", F.coalesce(F.col("cursor"), default_cursor()))


def load_cursor(log: DataFrame, table: str = SOURCE_TABLE) -> dt.datetime:
    """The cursor in force for ``table`` as a value, or the default when none is readable.

    Brings one aggregated row to the driver, so later filters can use a literal.
    """
    row = cursor_state(log.where(F.col("table_name") == table)).select("effective_cursor").first()
    return row[0] if row is not None else DEFAULT_CURSOR


def cursor_history(log: DataFrame) -> DataFrame:
    """Every saved cursor with readability and rewinds against the largest earlier cursor.

    The log holds one row per extract run, so a window per table is small.
    """
    w = (Window.partitionBy("table_name").orderBy("saved_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    parsed = log.withColumn("cursor", parse_cursor(F.col("cursor_text")))
    return (parsed
            .withColumn("readable", F.col("cursor").isNotNull())
            .withColumn("previous_cursor", F.max("cursor").over(w))
            .withColumn("rewind", F.coalesce(F.col("cursor") < F.col("previous_cursor"), F.lit(False)))
            .select("run_id", "table_name", "saved_at", "cursor", "readable", "previous_cursor", "rewind"))


def run_ranges(log: DataFrame, table: str = SOURCE_TABLE) -> DataFrame:
    """Readable runs of ``table`` with the range each covered: (range_start, range_end].

    range_start is the previous readable run's cursor, or the default for the first.
    """
    w = Window.partitionBy("table_name").orderBy("saved_at", "run_id")
    runs = log.where(F.col("table_name") == table) \
              .withColumn("range_end", parse_cursor(F.col("cursor_text"))) \
              .where(F.col("range_end").isNotNull())
    return runs.select(
        "run_id", "saved_at",
        F.coalesce(F.lag("range_end").over(w), default_cursor()).alias("range_start"),
        "range_end")
