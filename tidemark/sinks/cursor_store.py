"""The durable cursor log: one appended row per saved extract run.

Rows have the cursor log layout ``run_id, table_name, cursor_text, saved_at``; the
cursor in force is the latest saved row (see ``operators.cursor``). Appending
after the batch write succeeds means a crash in between only repeats the batch,
which then replaces its own labelled folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("cursor_text", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])


def cursor_text(value: dt.datetime) -> str:
    """The saved form of a cursor: microseconds kept, trailing zero fraction dropped."""
    return value.strftime("%Y-%m-%d %H:%M:%S") + (f".{value.microsecond:06d}" if value.microsecond else "")


def read_log(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Saved cursors of ``folder`` together with an earlier ``history`` log, if given."""
    try:
        saved = spark.read.schema(LOG_SCHEMA).parquet(folder)
        saved.limit(1).collect()
    except AnalysisException:
        saved = None
    parts = [p.select(*LOG_SCHEMA.fieldNames()) for p in (history, saved) if p is not None]
    if not parts:
        return spark.createDataFrame([], LOG_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save(spark: SparkSession, folder: str, log: DataFrame, table: str, cursor: dt.datetime) -> None:
    """Append the new cursor for ``table`` with the next run id and the current time."""
    next_id = log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
    row = spark.createDataFrame([(int(next_id), table, cursor_text(cursor))],
                                "run_id bigint, table_name string, cursor_text string")
    row.withColumn("saved_at", F.localtimestamp()).select(*LOG_SCHEMA.fieldNames()) \
       .write.mode("append").parquet(folder)
