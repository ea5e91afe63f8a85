"""Jobs that trace, repair and consolidate what the capture chain has delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import date_text, parse_record_timestamp, strict_bigint, strict_date, whole_number_bigint
from tidemark.functions.records import encode_record
from tidemark.operators import files, keyed, messages
from tidemark.operators.cursor import default_cursor
from tidemark.operators.messages import MESSAGE_ORDER
from tidemark.operators.rowwise import evaluate_once
from tidemark.plans import landing_jobs, message_jobs
from tidemark.schema import EMPLOYEE_COLUMNS, INTEGER_FIELDS, TARGET_COLUMNS
from tidemark.session import run_folder
from tidemark.sinks import keyed_table
from tidemark.sinks import messages as message_sink
from tidemark.sources import landing
from tidemark.sources.tables import read_table


def all_of(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def resync_writes(target: DataFrame, source: DataFrame) -> DataFrame:
    """The fewest puts and deletes that bring ``target`` in line with ``source``.

    Wanted is each id's latest row with a timestamp and all its numbers. Where several
    rows share that instant, the item may equal any of them; otherwise one is put. Items
    of ids that the source no longer holds are deleted. Item columns of a delete are NULL.
    """
    usable = source.where(all_of([F.col(c).isNotNull() for c in ("id", "timestamp", *INTEGER_FIELDS)]))
    latest = usable.groupBy("id").agg(F.max("timestamp").alias("timestamp"))
    wanted = keyed.as_target_rows(usable.join(latest, ["id", "timestamp"])).distinct()
    items = target.withColumn("joining_date", F.nullif("joining_date", F.lit("None"))).select(
        F.col("id").alias("_id"), F.struct(*TARGET_COLUMNS).alias("_item"))
    row = F.struct(*TARGET_COLUMNS)
    puts = (wanted.join(items, F.col("id") == F.col("_id"), "left").groupBy("id")
            .agg(F.min(row).alias("row"), F.max(row.eqNullSafe(F.col("_item"))).alias("same"))
            .where(~F.col("same")).select(F.lit("put").alias("action"), "row.*"))
    gone = target.select("id").join(source.select("id"), "id", "left_anti")
    return puts.unionByName(gone.withColumn("action", F.lit("delete")), allowMissingColumns=True)


def apply_writes(target: DataFrame, writes: DataFrame) -> DataFrame:
    puts = writes.where("action = 'put'").drop("action")
    return keyed.upsert(target, puts).join(writes.where("action = 'delete'").select("id"), "id", "left_anti")


def target_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the keyed target from the source with the fewest writes, and return those writes."""
    target, root = message_jobs.target(spark, data_dir), run_folder(spark, "target_resync")
    resync_writes(target, read_table(spark, data_dir, "employee_data")).write.parquet(f"{root}/writes")
    writes = spark.read.parquet(f"{root}/writes")
    keyed_table.write(apply_writes(target, writes), f"{root}/target", 1)
    return writes


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records of all current landing files with the file's last_modified."""
    bodies = landing.current_csv_bodies(landing_jobs.objects(spark, data_dir))
    return landing.records_of(landing.split_objects(bodies), keep=["last_modified"])


def landing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed versions as one typed table by day, each (id, timestamp) kept once, from its latest file.

    Retried exports and archive copies add no rows. Records without a readable id or
    timestamp are set aside, and unreadable files reported, in the job's run folder.
    """
    root = run_folder(spark, "landing_history")
    landed_records(spark, data_dir).withColumn("vid", whole_number_bigint(F.col("id"))).withColumn(
        "vts", parse_record_timestamp(F.col("timestamp"))).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    readable = F.col("vid").isNotNull() & F.col("vts").isNotNull()
    records.where(~readable).drop("vid", "vts").write.parquet(f"{root}/set_aside")
    (files.file_audit(landing_jobs.objects(spark, data_dir)).where(~F.col("status").isin("ok", "header_only"))
     .write.parquet(f"{root}/unreadable"))
    typed = records.where(readable).select(
        "last_modified", "object_key", "record_no", F.col("vid").alias("id"), F.col("vts").alias("timestamp"),
        *("name", "gender", "department", "position"), strict_date(F.col("joining_date")).alias("joining_date"),
        *(whole_number_bigint(F.col(c)).alias(c) for c in ("age", "salary", "experience_years")))
    order = ["last_modified", "object_key", "record_no"]
    latest = keyed.last_per_key(typed.withColumn("version", F.struct("id", "timestamp")), "version", order,
                                [c for c in typed.columns if c != "record_no"])
    history = latest.select(F.to_date("timestamp").alias("day"), *TARGET_COLUMNS, "timestamp", "object_key")
    history.hint("rebalance", "day").write.partitionBy("day").parquet(f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history").select(history.columns)


def change_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each committed version was committed, landed, published and accepted, and the last stage it reached.

    The four sources are tagged, unioned and grouped once by version.
    """
    commits = read_table(spark, data_dir, "commit_log").where(F.col("timestamp") > default_cursor()).select(
        "id", "timestamp", F.col("committed_at"))
    landed = files.landed_versions(landed_records(spark, data_dir)).select(
        F.col("vid").alias("id"), F.col("vts").alias("timestamp"), F.col("last_modified").alias("landed_at"))
    checked = messages.typed(messages.parsed(message_jobs.topic(spark, data_dir)))
    published = files.landed_versions(checked).select(
        F.col("vid").alias("id"), F.col("vts").alias("timestamp"), F.col("msg_timestamp").alias("published_at"),
        F.when(F.col("reject_reason").isNull(), F.col("msg_timestamp")).alias("accepted_at"))
    times = ["committed_at", "landed_at", "published_at", "accepted_at"]
    every = commits.unionByName(landed, allowMissingColumns=True).unionByName(published, allowMissingColumns=True)
    traced = every.groupBy("id", "timestamp").agg(*(F.min(c).alias(c) for c in times)).where("committed_at IS NOT NULL")
    reached = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(c.removesuffix("_at"))) for c in reversed(times)))
    return traced.withColumn("stage", reached)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees that only rejected messages carry, recovered where ``34.0`` can be read as ``34``.

    The rows are inserted into the keyed target where it lacks the id; messages that
    cannot be repaired stay in quarantine.
    """
    root = run_folder(spark, "quarantine_replay")
    checked = messages.typed(messages.parsed(message_jobs.topic(spark, data_dir)))
    repaired = {c: whole_number_bigint(F.col(c)) for c in INTEGER_FIELDS}
    rejected = checked.where("reject_reason IS NOT NULL").withColumns({f"{c}_value": v for c, v in repaired.items()})
    repairable = all_of([F.col(f"{c}_value").isNotNull() for c in INTEGER_FIELDS])
    rejected.where(~repairable).select("partition", "offset", F.col("value_text").alias("raw"), "reject_reason").write.parquet(f"{root}/quarantine")
    rows = rejected.where(repairable).select(*MESSAGE_ORDER, *(
        F.col(f"{c}_value").alias(c) if c in INTEGER_FIELDS else
        date_text(strict_date(F.col(c))).alias(c) if c == "joining_date" else F.col(c) for c in TARGET_COLUMNS))
    loaded = checked.where("reject_reason IS NULL").select(F.col("id_value").alias("id"))
    found = keyed.first_per_key(rows, "id", MESSAGE_ORDER, TARGET_COLUMNS).join(loaded, "id", "left_anti").select(TARGET_COLUMNS)
    found.write.parquet(f"{root}/recovered")
    recovered, target = spark.read.parquet(f"{root}/recovered"), message_jobs.target(spark, data_dir)
    keyed_table.write(target.unionByName(recovered.join(target.select("id"), "id", "left_anti")), f"{root}/target", 1)
    return recovered


def undelivered(source: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct loadable source rows whose version, (id, timestamp), no valid record carries."""
    loadable = source.where(F.col("timestamp") > default_cursor()).where(all_of([F.col(c).isNotNull() for c in INTEGER_FIELDS]))
    delivered = valid.select("id", F.col("record_timestamp").alias("timestamp"))
    return loadable.select(EMPLOYEE_COLUMNS).distinct().join(delivered, ["id", "timestamp"], "left_anti").select(EMPLOYEE_COLUMNS)


def topic_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every loadable source row whose version never reached the topic, whatever the reason, and return those rows.

    Messages are keyed by id, each id's in timestamp order.
    """
    root = run_folder(spark, "topic_catch_up")
    valid = messages.valid_records(message_jobs.topic(spark, data_dir))
    undelivered(read_table(spark, data_dir, "employee_data"), valid).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    message_sink.publish_to_folder(message_sink.keyed(rows, F.col("id").cast("string"), encode_record(rows), F.col("timestamp")), f"{root}/topic")
    return rows


def filled_items(parsed: DataFrame) -> DataFrame:
    """One item per id: each column's first usable value in message order, and which columns a later record filled.

    Ids that lack one of the numbers in all their records are here too, with null there.
    Every column's first value is a minimum, combined before the shuffle.
    """
    usable = {c: strict_bigint(F.col(c)) if c in INTEGER_FIELDS else date_text(strict_date(F.col(c))) if c == "joining_date" else F.nullif(F.col(c), F.lit(""))
              for c in TARGET_COLUMNS}
    values = evaluate_once(parsed.where("is_object"), MESSAGE_ORDER, [value.alias(c) for c, value in usable.items()]).where("id IS NOT NULL")
    place, rest = F.struct(*MESSAGE_ORDER), TARGET_COLUMNS[1:]
    firsts = values.groupBy("id").agg(F.min(place).alias("_first"), *[
        F.min(F.when(F.col(c).isNotNull(), F.struct(place.alias("place"), F.col(c).alias("value")))).alias(c) for c in rest])
    filled = F.array_compact(F.array(*[F.when(F.col(c).place > F.col("_first"), F.lit(c)) for c in rest]))
    return firsts.select("id", *[F.col(c).value.alias(c) for c in rest], filled.alias("filled_columns"))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one complete item per employee, what the first record lacks taken from later ones.

    Ids that stay without an age, salary or experience are set aside in ``incomplete/``.
    """
    root = run_folder(spark, "fill_missing_values")
    filled_items(messages.parsed(message_jobs.topic(spark, data_dir))).write.parquet(f"{root}/items")
    items, complete = spark.read.parquet(f"{root}/items"), all_of([F.col(c).isNotNull() for c in INTEGER_FIELDS])
    items.where(~complete).write.parquet(f"{root}/incomplete")
    keyed_table.write(items.where(complete), f"{root}/target", 0)
    return keyed_table.read(spark, f"{root}/target")
