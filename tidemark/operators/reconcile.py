"""Reconciliations between the source, the landing files, the topic and the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import date_text
from tidemark.functions.records import decode, members
from tidemark.operators.files import landed_versions
from tidemark.operators.cursor import default_cursor
from tidemark.operators.versions import latest_rows
from tidemark.schema import EMPLOYEE_COLUMNS, TARGET_COLUMNS
from tidemark.sources.landing import current_csv_bodies, scan_csv_objects


def daily_versions(source: DataFrame, records: DataFrame, valid: DataFrame) -> DataFrame:
    """Per day: versions in the source, in landing files and on the topic, and the gaps.

    The three version sets are tagged, unioned and grouped once by version, then
    once by day, instead of joined pairwise.
    """
    s = (source.where(F.col("timestamp") > default_cursor())
         .select("id", "timestamp", F.lit(1).alias("s"), F.lit(0).alias("l"), F.lit(0).alias("p")))
    lv = landed_versions(records).select(F.col("vid").alias("id"), F.col("vts").alias("timestamp"),
                                         F.lit(0).alias("s"), F.lit(1).alias("l"), F.lit(0).alias("p"))
    pv = valid.where(F.col("record_timestamp").isNotNull()).select(
        "id", F.col("record_timestamp").alias("timestamp"),
        F.lit(0).alias("s"), F.lit(0).alias("l"), F.lit(1).alias("p"))
    per_version = s.unionByName(lv).unionByName(pv).groupBy("id", "timestamp").agg(
        F.max("s").alias("s"), F.max("l").alias("l"), F.max("p").alias("p"))
    return per_version.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.sum("s").cast("bigint").alias("source_versions"),
        F.sum("l").cast("bigint").alias("landed_versions"),
        F.sum("p").cast("bigint").alias("published_versions"),
        F.count_if((F.col("l") == 1) & (F.col("s") == 0)).alias("landed_not_in_source"),
        F.count_if((F.col("p") == 1) & (F.col("l") == 0)).alias("published_not_landed"))


def orphans(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.join(source.select("id"), "id", "left_anti")


def _differing(before_prefix: str, after_prefix: str, columns: list[str]):
    return F.filter(F.array(*[
        F.when(~F.col(before_prefix + c).eqNullSafe(F.col(after_prefix + c)), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())


def drift(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows that differ from the id's latest source row, with the differing columns."""
    latest = latest_rows(source)
    src = latest.select(*[F.col(c).alias("s_" + c) for c in latest.columns])
    src = src.withColumn("s_joining_date", F.coalesce(date_text(F.col("s_joining_date")), F.lit("None")))
    tgt = target.select(*[F.col(c).alias("t_" + c) for c in TARGET_COLUMNS])
    j = tgt.join(src, F.col("t_id") == F.col("s_id"))
    cols = [c for c in TARGET_COLUMNS if c != "id"]
    out = j.select(F.col("t_id").alias("id"), _differing("t_", "s_", cols).alias("changed_columns"),
                   F.col("s_timestamp").alias("source_timestamp"))
    return out.where(F.size("changed_columns") > 0)


def refresh_diff(before: DataFrame, loaded: DataFrame) -> DataFrame:
    """Classify every id by what upserting ``loaded`` does to it: inserted, untouched, unchanged or replaced."""
    b = before.select(*[F.col(c).alias("b_" + c) for c in TARGET_COLUMNS])
    a = loaded.select(*[F.col(c).alias("a_" + c) for c in TARGET_COLUMNS])
    cols = [c for c in TARGET_COLUMNS if c != "id"]
    diff = _differing("b_", "a_", cols)
    change = (F.when(F.col("b_id").isNull(), "inserted")
              .when(F.col("a_id").isNull(), "untouched")
              .when(F.size(diff) == 0, "unchanged")
              .otherwise("replaced"))
    return a.join(b, F.col("a_id") == F.col("b_id"), "full").select(
        F.coalesce("a_id", "b_id").alias("id"), change.alias("change"),
        F.when(change == "replaced", diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def _content_key(columns) -> Column:
    """One text key over the ten record fields, empty text and NULL alike."""
    return F.to_json(F.struct(*[F.nullif(c, F.lit("")).alias(n) for n, c in columns]),
                     {"ignoreNullFields": "false"})


def relayed_delivery(objects: DataFrame, ledger: DataFrame, topic: DataFrame) -> DataFrame:
    """Per relayed file: records and how many reached the topic not at all, exactly once, or more.

    Records and messages are matched on their ten field texts. A record whose text
    also occurs in other relayed files (archive copies, retried exports) is
    expected once per copy, so ``copies`` relayed records of one text account for
    ``copies`` messages.
    """
    relayed = ledger.select("object_key").distinct()
    recs = scan_csv_objects(current_csv_bodies(objects, relayed))
    recs = recs.withColumn("content", _content_key([(c, F.col(c)) for c in EMPLOYEE_COLUMNS]))
    m = topic.select(members(decode(F.col("value"))).alias("m")).where(F.col("m").isNotNull())
    sent = (m.select(_content_key([(c, F.col("m").getItem(c)) for c in EMPLOYEE_COLUMNS]).alias("content"))
            .groupBy("content").agg(F.count(F.lit(1)).alias("messages")))
    copies = recs.groupBy("content").agg(F.count(F.lit(1)).alias("copies"))
    per_record = recs.join(copies, "content").join(sent, "content", "left").fillna(0, ["messages"])
    return per_record.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("messages") == 0).alias("missing_records"),
        F.count_if(F.col("messages") == F.col("copies")).alias("delivered_once"),
        F.count_if(F.col("messages") > F.col("copies")).alias("delivered_more"),
        F.count_if((F.col("messages") > 0) & (F.col("messages") < F.col("copies"))).alias("delivered_fewer"))
