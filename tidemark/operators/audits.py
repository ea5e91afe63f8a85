"""Audits of the message topic: delivery, gaps, repeats, drift, lag and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import truncate_to

from tidemark.functions.parsing import parse_record_timestamp, strict_bigint, micros_since_epoch
from tidemark.functions.records import decode, members
from tidemark.operators.messages import MESSAGE_ORDER, parsed, valid_records
from tidemark.operators.ordered import with_running_max_before
from tidemark.schema import EMPLOYEE_COLUMNS


def delivery_counts(messages: DataFrame) -> DataFrame:
    value = F.col("value")
    return (messages.groupBy("partition", truncate_to(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(value.isNull() | (F.length(value) == 0)).alias("null_values"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: counts, offset range, missing offsets and the busiest id's share.

    Grouped by (partition, id) first, then by partition, so each step is a
    partial aggregation.
    """
    p = parsed(messages).withColumn("rid", F.when(F.col("is_object"), strict_bigint(F.col("id"))))
    per_id = p.groupBy("partition", "rid").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.min("msg_timestamp").alias("t0"), F.max("msg_timestamp").alias("t1"))
    agg = per_id.groupBy("partition").agg(
        F.sum("n").cast("bigint").alias("messages"), F.min("lo").alias("first_offset"),
        F.max("hi").alias("last_offset"), F.min("t0").alias("first_timestamp"),
        F.max("t1").alias("last_timestamp"),
        F.max(F.when(F.col("rid").isNotNull(), F.col("n"))).alias("top"))
    return agg.select(
        "partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_timestamp", "last_timestamp",
        (F.coalesce(F.col("top"), F.lit(0)) / F.col("messages")).alias("top_id_share"))


def duplicate_values(messages: DataFrame) -> DataFrame:
    """Values carried by two or more messages, compared byte for byte."""
    v = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    g = v.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.max("timestamp").alias("last_timestamp"))
    return g.where(F.col("copies") >= 2).select(
        decode(F.col("value")).alias("value_text"), "copies",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        "last_timestamp")


def id_text_collisions(messages: DataFrame) -> DataFrame:
    p = parsed(messages).where("is_object").withColumn("iid", strict_bigint(F.col("id")))
    return (p.where(F.col("iid").isNotNull()).groupBy(F.col("iid").alias("id"))
            .agg(F.countDistinct("id").alias("texts"), F.count(F.lit(1)).alias("messages"))
            .where(F.col("texts") >= 2))


def member_profile(messages: DataFrame) -> DataFrame:
    """Per top-level member name: messages, JSON nulls, empty strings, expected or not."""
    objs = messages.select(members(decode(F.col("value"))).alias("m")).where(F.col("m").isNotNull())
    kv = objs.select(F.explode("m").alias("member_name", "v"))
    expected = F.col("member_name").isin(*EMPLOYEE_COLUMNS)
    return kv.groupBy("member_name").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(F.col("v") == "").alias("empty_texts")).withColumn("expected", expected)


def publish_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publish day: count, approximate median and 95th percentile, and maximum lag.

    Lag is publish time minus the record's change time, in seconds.
    """
    p = parsed(messages).where("is_object").withColumn(
        "rts", parse_record_timestamp(F.col("timestamp"))).where(F.col("rts").isNotNull())
    lag = (micros_since_epoch(F.col("msg_timestamp")) - micros_since_epoch(F.col("rts"))) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return (p.select(F.to_date("msg_timestamp").alias("day"), lag.alias("lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag"))
            .select("day", "n", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p95_lag"), "max_lag"))


def out_of_order(messages: DataFrame) -> DataFrame:
    """Valid records that arrive after a newer version of the same id."""
    v = valid_records(messages).where(F.col("record_timestamp").isNotNull())
    m = with_running_max_before(v, "id", MESSAGE_ORDER, "record_timestamp", "newer_seen")
    return m.where(F.col("record_timestamp") < F.col("newer_seen")).select(
        "partition", "offset", "id", "record_timestamp", "newer_seen")


def distinct_ids(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid records and HyperLogLog++ distinct ids per day, plus a NULL-day total."""
    v = valid_records(messages).withColumn("day", F.to_date("msg_timestamp"))
    return v.rollup("day").agg(F.count(F.lit(1)).alias("valid_records"),
                               F.approx_count_distinct("id", rsd).alias("approx_ids"))


def state_growth(messages: DataFrame) -> DataFrame:
    """Per message day: messages, valid records, ids first seen, and distinct ids so far."""
    day = F.to_date("timestamp")
    all_days = messages.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    per_id = valid_records(messages).groupBy("id", F.to_date("msg_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("day").over(Window.partitionBy("id"))  # one row per id and day
    per_day = per_id.withColumn("new", (F.col("day") == first).cast("int")).groupBy("day").agg(
        F.sum("n").alias("valid_records"), F.sum("new").alias("new_ids"))
    days = all_days.join(per_day, "day", "left").fillna(0, ["valid_records", "new_ids"])
    # One row per day, so this unpartitioned running sum is over a few hundred rows.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "messages", F.col("valid_records").cast("bigint").alias("valid_records"),
                       F.col("new_ids").cast("bigint").alias("new_ids"),
                       F.sum("new_ids").over(w).cast("bigint").alias("state_size"))

