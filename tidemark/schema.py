"""Column names and types of the employee record at every hand-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The source table's columns, in table order; `timestamp` is the extract cursor column.
EMPLOYEE_COLUMNS = [
    "id", "name", "age", "gender", "department", "position",
    "salary", "joining_date", "experience_years", "timestamp",
]
# The nine attributes a keyed target stores per id, in table order.
ATTRIBUTE_COLUMNS = EMPLOYEE_COLUMNS[:-1]
# Fields that must convert to 64-bit integers before a record may load, in check order.
INTEGER_FIELDS = ["id", "age", "salary", "experience_years"]
# Free-text attributes, copied as they arrive.
TEXT_FIELDS = ["name", "gender", "department", "position"]

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("joining_date", T.DateType()),
    T.StructField("experience_years", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# A record as it travels in CSV files and JSON messages: every field is text.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EMPLOYEE_COLUMNS])

# The keyed target: integers typed, the joining date rendered as ISO text.
TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("joining_date", T.StringType()),
    T.StructField("experience_years", T.LongType()),
])
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# Messages as a Kafka source exposes them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Rows a binaryFile source yields for each file.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The cursor an extract starts from when none has been saved.
DEFAULT_CURSOR = dt.datetime(1970, 1, 1, 0, 0, 0)
SOURCE_TABLE = "employee_data"
