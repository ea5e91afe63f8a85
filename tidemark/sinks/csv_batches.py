"""CSV landing batches that round-trip exactly.

Spark's CSV defaults trim text, escape with backslashes and cut timestamps to
milliseconds; these options keep every value. Multi-line fields make a CSV file
unsplittable, so parallelism comes from the number of part files: a batch is
never coalesced into one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
}


def write_batch(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files with a header; an existing folder is replaced whole."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_batch(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a batch folder back with ``schema``; the header must name the same columns."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(folder)


def batch_label(cursor) -> str:
    """A folder label for the batch that starts after ``cursor``: yyyy-MM-dd_HH-mm-ss-ffffff."""
    return cursor.strftime("%Y-%m-%d_%H-%M-%S-%f")


def label_of(cursor: Column) -> Column:
    """``batch_label`` of a zone-less timestamp column, taken from its text so that no time zone shifts it."""
    text = cursor.cast("timestamp_ntz").cast("string")
    return F.concat(F.translate(F.substring(text, 1, 19), " :", "_-"), F.lit("-"), F.rpad(F.substring(text, 21, 6), 6, "0"))
