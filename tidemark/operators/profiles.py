"""Profiles of the source table: load per hour, skew, headcount, data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import strip_space, truncate_to
from tidemark.operators.cursor import ntz_literal
from tidemark.operators.versions import latest_rows
from tidemark.schema import EMPLOYEE_COLUMNS


def group_key(c: Column) -> Column:
    """Text grouped without regard to case and surrounding spaces; blank is NULL."""
    return F.nullif(F.lower(strip_space(c)), F.lit(""))


def hourly_volume(df: DataFrame) -> DataFrame:
    """Rows, distinct ids and the busiest id's share per hour of change time.

    Counted per (hour, id) first, so a hot id is combined map-side.
    """
    per_id = (df.where(F.col("timestamp").isNotNull())
              .groupBy(truncate_to(F.col("timestamp")).alias("hour"), "id")
              .agg(F.count(F.lit(1)).alias("n")))
    return per_id.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.max("n") / F.sum("n")).alias("hot_share"))


def restated_payroll(commits: DataFrame, reports: list[dt.datetime]) -> DataFrame:
    """Headcount and payroll by department at each report time, as reported then and as restated from all commits since.

    An employee's row at a time is the latest by ``timestamp``, then ``log_position``; the
    reported figures know only rows committed by then. All rows at all times come from one
    aggregation by id, so a hot id is combined map-side.
    """
    row = F.struct("timestamp", "log_position", group_key(F.col("department")).alias("department"), "salary")
    at = {f"{kind}_{n}": (F.col("timestamp") <= ntz_literal(t)) & (F.col("committed_at") <= ntz_literal(t) if kind == "reported" else F.lit(True))
          for n, t in enumerate(reports) for kind in ("reported", "restated")}
    current = commits.groupBy("id").agg(*[F.max(F.when(condition, row)).alias(name) for name, condition in at.items()])
    states = F.array(*[F.struct(ntz_literal(reports[int(name.split("_")[1])]).alias("as_of"), F.lit(name.split("_")[0]).alias("kind"), F.col(name).alias("row"))
                       for name in at])
    rows = current.select(F.explode(states).alias("s")).select("s.*").where("row IS NOT NULL")

    def total(kind: str) -> list[Column]:
        own, salary = F.col("kind") == kind, F.col("row.salary").cast("decimal(38,0)")
        return [F.count(F.when(own, 1)).alias(f"headcount_{kind}"), F.coalesce(F.sum(F.when(own, salary)), F.lit(0).cast("decimal(38,0)")).alias(f"payroll_{kind}")]

    (heads, pay), (heads_now, pay_now) = total("reported"), total("restated")
    return rows.groupBy("as_of", F.col("row.department").alias("department")).agg(heads, heads_now, pay, pay_now)


def hot_keys(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ids by stored rows with their share of the table."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.desc("rows"), F.asc("id")).limit(top)
    w = Window.orderBy(F.desc("rows"), F.asc("id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "id", "rows",
                         (F.col("rows") / total).alias("share"))


def current_by_department(df: DataFrame) -> DataFrame:
    """Each id's latest row with a normalised department key."""
    return latest_rows(df).withColumn("department_key", group_key(F.col("department")))


def headcount(df: DataFrame) -> DataFrame:
    cur = current_by_department(df)
    return cur.groupBy(F.col("department_key").alias("department")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


def salary_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile salary per department from a mergeable sketch.

    ``percentile_approx`` returns actual values with rank error at most n / accuracy,
    well inside one percent of n.
    """
    cur = current_by_department(df).where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (cur.groupBy(F.col("department_key").alias("department"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("department", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_positions(df: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` position keys by current headcount per department key."""
    cur = current_by_department(df).withColumn("position_key", group_key(F.col("position")))
    counts = cur.groupBy("department_key", "position_key").agg(F.count(F.lit(1)).alias("headcount"))
    w = Window.partitionBy("department_key").orderBy(F.desc("headcount"), F.asc_nulls_last("position_key"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("department_key").alias("department"), "rank",
                    F.col("position_key").alias("position"), "headcount"))


def tie_groups(df: DataFrame) -> DataFrame:
    """Timestamps shared by two or more distinct ids."""
    return (df.where(F.col("timestamp").isNotNull()).groupBy("timestamp")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
            .where(F.col("distinct_ids") >= 2))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty texts and texts with surrounding white space.

    One aggregate pass over the table, then unpivoted to one row per column.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in EMPLOYEE_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if types[c] == "string":
            aggs.append(F.count_if(col == "").alias(f"{c}__empty"))
            aggs.append(F.count_if((col != "") & col.rlike(r"^\s|\s\z")).alias(f"{c}__padded"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__empty"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__padded"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__empty").alias("empty_texts"),
                              F.col(f"{c}__padded").alias("padded_texts"))
                     for c in EMPLOYEE_COLUMNS])
    return wide.select(F.inline(rows))
