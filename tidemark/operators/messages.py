"""Message handling: decode, parse, type and validate employee records.

Validation happens before any deduplication, so '001' and '1' are one id and a
record that cannot load never hides a later valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_record_timestamp, strict_bigint, strict_date
from tidemark.functions.records import decode, record, record_field, record_is_object
from tidemark.operators.rowwise import evaluate_once
from tidemark.schema import EMPLOYEE_COLUMNS, INTEGER_FIELDS

MESSAGE_ORDER = ["msg_timestamp", "partition", "offset"]


def decoded(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", decode(F.col("value")).alias("value_text"))


def parsed(messages: DataFrame) -> DataFrame:
    """Every message with ``is_object`` and the ten record fields as text.

    Keeps ``partition, offset, msg_timestamp`` and ``value_text`` for later steps.
    """
    text = decode(F.col("value"))
    once = evaluate_once(messages.withColumnRenamed("timestamp", "msg_timestamp"),
                         ["partition", "offset", "msg_timestamp"],
                         [text.alias("value_text"), record(text).alias("record")])
    is_obj = record_is_object(F.col("record"))
    return once.select("partition", "offset", "msg_timestamp", "value_text", is_obj.alias("is_object"),
                       *[F.when(is_obj, record_field(F.col("record"), c)).alias(c) for c in EMPLOYEE_COLUMNS])


def typed(records: DataFrame) -> DataFrame:
    """Object records with integer fields converted and the first failing field named.

    Adds ``<field>_value`` for id, age, salary, experience_years and ``reject_reason``.
    """
    objs = records.where("is_object")
    values = evaluate_once(objs, objs.columns, [strict_bigint(F.col(c)).alias(c + "_value") for c in INTEGER_FIELDS])
    return values.withColumn("reject_reason", first_failing(INTEGER_FIELDS))


def first_failing(fields: list[str]) -> Column:
    """'bad_<field>' for the first field whose ``<field>_value`` is NULL; NULL when none is."""
    reason = F.lit(None).cast("string")
    for name in reversed(fields):
        reason = F.when(F.col(name + "_value").isNull(), F.lit("bad_" + name)).otherwise(reason)
    return reason


def integer_casts(messages: DataFrame) -> DataFrame:
    t = typed(parsed(messages))
    return t.select("partition", "offset", *[F.col(c + "_value").alias(c) for c in INTEGER_FIELDS],
                    "reject_reason")


def joining_dates(messages: DataFrame) -> DataFrame:
    p = parsed(messages).where("is_object")
    return p.select("partition", "offset", F.col("joining_date").alias("joining_date_text"),
                    strict_date(F.col("joining_date")).alias("joining_date"))


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot load, with the raw text and the reason."""
    return rejects_of(parsed(messages))


def rejects_of(p: DataFrame) -> DataFrame:
    """Rejects of already parsed messages (see :func:`parsed`)."""
    values = evaluate_once(p, p.columns, [strict_bigint(F.col(c)).alias(c + "_value") for c in INTEGER_FIELDS])
    reason = F.when(~F.col("is_object"), F.lit("not_json_object")).otherwise(first_failing(INTEGER_FIELDS))
    return (values.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", F.col("value_text").alias("raw"), "reject_reason",
                    "msg_timestamp"))


def rejects_summary(messages: DataFrame) -> DataFrame:
    r = rejects(messages)
    return r.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.col("raw").isNull().cast("int")).alias("_has_null"),
        F.countDistinct("raw").alias("_distinct"),
        F.min("msg_timestamp").alias("first_seen"),
    ).select("reject_reason", "messages",
             (F.col("_distinct") + F.col("_has_null")).cast("bigint").alias("distinct_values"),
             "first_seen")


def valid_records(messages: DataFrame) -> DataFrame:
    """Records that load: typed integers, parsed date, parsed record timestamp, message order.

    Columns: id, name, age, gender, department, position, salary, joining_date (date),
    experience_years, record_timestamp, id_text, msg_timestamp, partition, offset.
    """
    return valid_of(parsed(messages))


def valid_of(p: DataFrame) -> DataFrame:
    """Valid records of already parsed messages (see :func:`parsed`)."""
    t = typed(p).where(F.col("reject_reason").isNull())
    return t.select(
        F.col("id_value").alias("id"), "name", F.col("age_value").alias("age"), "gender",
        "department", "position", F.col("salary_value").alias("salary"),
        strict_date(F.col("joining_date")).alias("joining_date"),
        F.col("experience_years_value").alias("experience_years"),
        parse_record_timestamp(F.col("timestamp")).alias("record_timestamp"),
        F.col("id").alias("id_text"), *MESSAGE_ORDER)

