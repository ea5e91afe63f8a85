"""Jobs over the landing bucket and the relay's file ledger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import encode_text_record
from tidemark.schema import EMPLOYEE_COLUMNS
from tidemark.session import run_folder, state_folder

from tidemark.operators import files, messages, reconcile
from tidemark.operators.rowwise import spread
from tidemark.sources import landing
from tidemark.sources.tables import read_table


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket table, for jobs that parse its bodies."""
    return spread(listing(spark, data_dir))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket table, for jobs that read no bodies."""
    return read_table(spark, data_dir, "landing_objects")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_ledger")


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.discover_csv_objects(listing(spark, data_dir)).select("object_key", "size", "last_modified")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_landing(objects(spark, data_dir))


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_audit(objects(spark, data_dir))


def new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.unprocessed(listing(spark, data_dir), ledger(spark, data_dir))


def rewritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.rewritten(listing(spark, data_dir))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.duplicate_exports(csv_scan(spark, data_dir))


def missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.missed(read_table(spark, data_dir, "employee_data"), csv_scan(spark, data_dir))


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_stats(csv_scan(spark, data_dir))


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.ledger_compaction(ledger(spark, data_dir), listing(spark, data_dir))


def schema_drift_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.drift_union(objects(spark, data_dir))


def relay_new_files(spark: SparkSession, objects_df: DataFrame, ledger_df: DataFrame, root: str) -> DataFrame:
    """Publish every record of unprocessed landing files as a keyed JSON message, then record the files.

    Files are the current CSV objects whose key the ledger lacks; each is split
    into records once for both the report and the messages. Steps, in order:
    a report of unreadable files (``reports/``), one message per record keyed by
    the id text (``topic/``), and one ledger row per handled file, records or not
    (``ledger/``), appended only after the messages are written. A failed write
    fails the run before the ledger moves, so files are relayed at least once and
    never skipped. Returns the messages of this run.
    """
    new = files.unprocessed(objects_df, ledger_df).select("object_key")
    bodies = landing.current_csv_bodies(objects_df, new)
    stamp = run_folder(spark, "file_relay").rsplit("/", 1)[-1]
    split = landing.split_objects(bodies.select("object_key", "size", "body")).persist()
    (files.audit_split(split).where(~F.col("status").isin("ok", "header_only"))
     .write.mode("overwrite").parquet(f"{root}/reports/run={stamp}"))
    msgs = landing.records_of(split).select("object_key", "record_no", F.col("id").alias("key"),
                                            encode_text_record(EMPLOYEE_COLUMNS).alias("value"))
    msgs.write.mode("overwrite").parquet(f"{root}/topic/run={stamp}")
    split.unpersist()
    (new.select("object_key", F.localtimestamp().alias("processed_at"))
     .write.mode("append").parquet(f"{root}/ledger"))
    return spark.read.parquet(f"{root}/topic/run={stamp}")


def relay_ledger(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    """The given ledger plus the files this relay recorded below ``root``."""
    try:
        own = spark.read.parquet(f"{root}/ledger")
    except AnalysisException:
        return history
    return history.select("object_key", "processed_at").unionByName(own)


def file_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of files that no ledger lists; with a state folder, each run goes on from the last."""
    root = state_folder(spark, "file_relay")
    return relay_new_files(spark, objects(spark, data_dir), relay_ledger(spark, root, ledger(spark, data_dir)), root)


def file_message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relayed landing file: records, and how many reached the topic never, once or too often."""
    topic = spread(read_table(spark, data_dir, "topic_messages"))
    return reconcile.relayed_delivery(objects(spark, data_dir), ledger(spark, data_dir), topic)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = messages.valid_records(spread(read_table(spark, data_dir, "topic_messages")))
    return reconcile.daily_versions(read_table(spark, data_dir, "employee_data"), csv_scan(spark, data_dir), valid)


# Reference SQL (DuckDB dialect) over the tables registered as views under their
# names; each states what the job of the same stem returns.

CURRENT_OBJECTS_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) AS rn
    FROM landing_objects) WHERE rn = 1)
"""

FILE_DISCOVERY_SQL = "WITH " + CURRENT_OBJECTS_CTE + """
SELECT object_key, size, last_modified FROM cur WHERE suffix(object_key, '.csv')
"""

NEW_FILES_ONLY_SQL = "WITH " + CURRENT_OBJECTS_CTE + """
SELECT object_key, last_modified FROM cur
WHERE suffix(object_key, '.csv') AND object_key NOT IN (SELECT object_key FROM file_ledger)
"""

REWRITTEN_OBJECTS_SQL = """
SELECT object_key, count(*) AS versions, min(last_modified) AS first_modified, max(last_modified) AS last_modified,
       count(DISTINCT etag) > 1 AS content_changed
FROM landing_objects GROUP BY object_key HAVING count(*) >= 2
"""

LEDGER_COMPACTION_SQL = """
WITH l AS (SELECT object_key, min(processed_at) AS first_processed, count(*) AS times_processed
           FROM file_ledger GROUP BY object_key),
o AS (SELECT object_key, max(last_modified) AS newest FROM landing_objects GROUP BY object_key)
SELECT l.object_key, first_processed, times_processed, o.object_key IS NOT NULL AS in_bucket,
       COALESCE(o.newest > first_processed, false) AS modified_after
FROM l LEFT JOIN o ON l.object_key = o.object_key
"""
