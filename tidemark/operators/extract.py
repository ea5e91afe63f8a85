"""Incremental extract: which source rows a timestamp cursor selects, and when.

The comparison is strict (``timestamp > cursor``). NULL timestamps and timestamps at
or before the default cursor are never selected; updates are seen only when they
raise the timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_plus_micros, micros_since_epoch
from tidemark.operators.cursor import default_cursor, ntz_literal

CURSOR_COLUMN = "timestamp"


def newer_than(df: DataFrame, cursor: dt.datetime, column: str = CURSOR_COLUMN) -> DataFrame:
    """Rows strictly newer than ``cursor``; the literal predicate reaches the Parquet scan."""
    return df.where(F.col(column) > ntz_literal(cursor))


def increment_summary(df: DataFrame, cursor: dt.datetime, column: str = CURSOR_COLUMN) -> DataFrame:
    """One row: cursor_before, exported_rows and cursor_after, from one aggregate pass.

    cursor_after is the largest selected timestamp, or the old cursor when nothing
    is new, so it never moves backwards.
    """
    agg = newer_than(df, cursor, column).agg(
        F.count(F.lit(1)).alias("exported_rows"), F.max(column).alias("_max"))
    return agg.select(
        ntz_literal(cursor).alias("cursor_before"),
        "exported_rows",
        F.coalesce(F.col("_max"), ntz_literal(cursor)).alias("cursor_after"))


def uncapturable(df: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Rows no cursor can ever select, with the reason."""
    ts = F.col(column)
    return df.where(ts.isNull() | (ts <= default_cursor())).withColumn(
        "reason", F.when(ts.isNull(), F.lit("null_timestamp")).otherwise(F.lit("at_or_before_default")))


def rows_in_ranges(df: DataFrame, ranges: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Rows of ``df`` paired with every range (range_start, range_end] that covers them.

    Ranges may overlap after a rewind, so this is a range join. Each range is cut
    into the calendar days it touches; rows join those day pieces on the day (an
    equi-join) and then check the exact bounds. Spark picks the
    kind of join by the size of the day table. Adds ``run_id``, ``range_start`` and ``range_end``.
    """
    spans = (ranges.where(F.col("range_end") > F.col("range_start"))
             .select("run_id", "range_start", "range_end",
                     F.explode(F.sequence(F.to_date("range_start"), F.to_date("range_end"))).alias("_day")))
    rows = df.where(F.col(column).isNotNull()).withColumn("_day", F.to_date(column))
    return (rows.join(spans, "_day")
            .where((F.col(column) > F.col("range_start")) & (F.col(column) <= F.col("range_end")))
            .drop("_day"))


def rows_by_run(df: DataFrame, ranges: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Rows and distinct ids per run whose (range_start, range_end] covers them; 0 for none."""
    hits = rows_in_ranges(df.select("id", column), ranges, column)
    counts = hits.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("id").alias("distinct_ids"))
    return (ranges.join(counts, "run_id", "left")
            .select("run_id", "range_start", "range_end",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


def freshness(df: DataFrame, runs: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Per saved run: how far the saved cursor trailed the save time, and what was waiting.

    ``lag_seconds`` = saved_at - cursor; ``waiting_rows`` = rows with a timestamp in
    (cursor, saved_at], changes already made when the run saved its cursor but
    left for the next run. Uses the same day-split range join as ``rows_in_ranges``.
    """
    spans = runs.select("run_id", F.col("range_end").alias("range_start"), F.col("saved_at").alias("range_end"))
    waiting = (rows_in_ranges(df.select("id", column), spans, column).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("waiting_rows")))
    lag = (micros_since_epoch(F.col("saved_at")) - micros_since_epoch(F.col("range_end"))) / F.lit(1_000_000.0)
    return (runs.join(waiting, "run_id", "left")
            .select("run_id", "saved_at", F.col("range_end").alias("cursor"), lag.alias("lag_seconds"),
                    F.coalesce("waiting_rows", F.lit(0)).cast("bigint").alias("waiting_rows")))


def reexports(df: DataFrame, runs: DataFrame, next_cursor: dt.datetime | None = None,
              column: str = CURSOR_COLUMN) -> DataFrame:
    """Per run: rows it exported that an earlier run had already exported (after a rewind).

    Each run's range starts where the previous run's ended, so the ranges of all
    earlier runs together cover exactly (default, largest earlier cursor]. A run
    therefore re-exports its rows at or below that bound, and the count is one
    range join over the clipped ranges. With ``next_cursor`` (the cursor in force),
    the next run is included too, with a NULL run_id: after a rewind it is the run
    that will send rows again.
    """
    last_run = runs.select(F.max("run_id")).scalar()
    if next_cursor is not None:
        pending = (runs.agg(F.max("saved_at").alias("saved_at"), F.max("range_end").alias("_top"),
                            F.max("run_id").alias("_last"))
                   .select((F.col("_last") + 1).alias("run_id"),
                           F.timestamp_add("MICROSECOND", F.lit(1), F.col("saved_at")).alias("saved_at"),
                           ntz_literal(next_cursor).alias("range_start"),
                           F.greatest(F.col("_top"), ntz_literal(next_cursor)).alias("range_end")))
        runs = runs.select("run_id", "saved_at", "range_start", "range_end").unionByName(pending)
    earlier = Window.orderBy("saved_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    clipped = (runs.withColumn("_covered", F.max("range_end").over(earlier))
               .select("run_id", "saved_at", "range_start", "_covered",
                       F.least("range_end", "_covered").alias("range_end"))
               .where(F.col("_covered").isNotNull() & (F.col("range_end") > F.col("range_start"))))
    counts = rows_by_run(df, clipped.select("run_id", "range_start", "range_end"), column)
    return (counts.where(F.col("rows") > 0)
            .select(F.when(F.col("run_id") <= last_run, F.col("run_id")).alias("run_id"),
                    F.col("range_start").alias("reexport_from"), F.col("range_end").alias("reexport_to"),
                    F.col("rows").alias("reexported_rows"), "distinct_ids"))


def late_commits(commits: DataFrame, runs: DataFrame, column: str = CURSOR_COLUMN) -> DataFrame:
    """Committed rows that every extract run missed, because they became visible too late.

    A run exports the rows of its range that are committed by the time it saves its
    cursor. A row whose timestamp lies in the range of a run, or of several after a
    rewind, but which was committed after all of them had saved, is never exported.
    ``run_id`` and ``saved_at`` name the last run that could have taken it, and
    ``late_by`` is the seconds from then to the commit. ``commits`` has ``log_position``
    and ``committed_at`` beside the source's columns.
    """
    saved = runs.select(F.col("run_id").alias("_run"), "saved_at")
    covered = rows_in_ranges(commits.select("log_position", "committed_at", "id", column), runs, column)
    last = (covered.join(saved, F.col("run_id") == F.col("_run")).groupBy("log_position", "committed_at", "id", column)
            .agg(F.max(F.struct("saved_at", "run_id")).alias("last")))
    late = micros_since_epoch(F.col("committed_at")) - micros_since_epoch(F.col("last.saved_at"))
    return last.where(F.col("committed_at") > F.col("last.saved_at")).select(
        "log_position", "id", column, "committed_at", "last.run_id", "last.saved_at", (late / F.lit(1_000_000.0)).alias("late_by"))


def replay_schedule(df: DataFrame, first_tick: dt.datetime, last_tick: dt.datetime,
                    step: dt.timedelta = dt.timedelta(minutes=2),
                    column: str = CURSOR_COLUMN) -> DataFrame:
    """What a fixed-interval extract exports at each tick, carrying the cursor along.

    Each run exports (cursor, tick] and moves the cursor to the largest exported
    timestamp. Because rows become visible at their timestamp, every eligible row
    is exported by the first tick at or after it, so the replay is one grouped
    aggregation instead of a loop over ticks.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    t0 = ntz_literal(first_tick)
    ts = F.col(column)
    eligible = df.where((ts > default_cursor()) & (ts <= ntz_literal(last_tick)))
    d = micros_since_epoch(ts) - micros_since_epoch(t0)
    k = F.when(d <= 0, F.lit(0)).otherwise(F.ceil(d / F.lit(step_us)))
    tick = epoch_plus_micros(micros_since_epoch(t0) + k * F.lit(step_us))
    return (eligible.withColumn("tick", tick)
            .groupBy("tick")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"),
                 F.max(column).alias("cursor_after")))
