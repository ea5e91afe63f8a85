"""Jobs over the source table and its saved cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import date_text
from tidemark.functions.records import encode_record
from tidemark.operators import cursor as cursors
from tidemark.operators import extract, profiles, reconcile, versions
from tidemark.schema import EMPLOYEE_COLUMNS, SOURCE_TABLE
from tidemark.sources.tables import read_table

# Parameters of the reports below.
BULK_UPDATE_INSTANT = dt.datetime(2025, 3, 1, 9, 0, 0)
SNAPSHOT_INSTANT = dt.datetime(2025, 3, 1, 0, 0, 0)
SCHEDULE_FIRST_TICK = dt.datetime(2025, 1, 1, 0, 2, 0)
SCHEDULE_LAST_TICK = dt.datetime(2025, 4, 1, 0, 0, 0)
SCHEDULE_STEP = dt.timedelta(minutes=2)


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_TABLE)


def cursor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cursor_log")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its types; the Parquet scan splits across all executors."""
    return source(spark, data_dir).select(*EMPLOYEE_COLUMNS)


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows strictly newer than a bulk-update instant shared by many rows."""
    return extract.newer_than(source(spark, data_dir), BULK_UPDATE_INSTANT)


def new_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows past the saved cursor and whether an export should run."""
    c = cursors.load_cursor(cursor_log(spark, data_dir))
    s = extract.increment_summary(source(spark, data_dir), c)
    return s.select(F.col("cursor_before").alias("cursor"), F.col("exported_rows").alias("new_rows"),
                    (F.col("exported_rows") > 0).alias("has_new"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next cursor: the largest timestamp past the saved one, or the saved one."""
    c = cursors.load_cursor(cursor_log(spark, data_dir))
    return extract.increment_summary(source(spark, data_dir), c)


def cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cursors.cursor_state(cursor_log(spark, data_dir))


def cursor_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cursors.cursor_history(cursor_log(spark, data_dir))


def increments_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = cursors.run_ranges(cursor_log(spark, data_dir))
    return extract.rows_by_run(source(spark, data_dir), ranges)


def late_commit_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows committed after every extract run that covers their timestamp, which are never exported."""
    ranges = cursors.run_ranges(cursor_log(spark, data_dir))
    return extract.late_commits(read_table(spark, data_dir, "commit_log"), ranges)


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved extract run: cursor lag behind the save time and rows left waiting."""
    return extract.freshness(source(spark, data_dir), cursors.run_ranges(cursor_log(spark, data_dir)))


def rewind_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run, and for the next run (run_id NULL): rows sent again because a cursor moved back."""
    log = cursor_log(spark, data_dir)
    return extract.reexports(source(spark, data_dir), cursors.run_ranges(log), cursors.load_cursor(log))


def uncapturable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.uncapturable(source(spark, data_dir))


def scheduled_extract_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.replay_schedule(source(spark, data_dir), SCHEDULE_FIRST_TICK, SCHEDULE_LAST_TICK,
                                   SCHEDULE_STEP)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.version_summary(source(spark, data_dir))


def change_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.change_log(source(spark, data_dir))


def scd2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.scd2(source(spark, data_dir))


def as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_rows(source(spark, data_dir), at_or_before=SNAPSHOT_INSTANT)


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.conflicting_versions(source(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.exact_duplicates(source(spark, data_dir))


def hourly_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_volume(source(spark, data_dir))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hot_keys(source(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.headcount(source(spark, data_dir))


def payroll_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end headcount and payroll by department, as reported then and as rows committed since say now."""
    return profiles.restated_payroll(read_table(spark, data_dir, "commit_log"), [dt.datetime(2025, month, 1) for month in (2, 3, 4)])


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.salary_quantiles(source(spark, data_dir))


def top_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_positions(source(spark, data_dir))


def timestamp_tie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tie_groups(source(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(source(spark, data_dir))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    s = source(spark, data_dir)
    return s.select("id", "timestamp", "joining_date", date_text(F.col("joining_date")).alias("joining_date_text"))


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    s = source(spark, data_dir)
    return s.select("id", encode_record(s).alias("value"))


def target_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.orphans(read_table(spark, data_dir, "target_items"), source(spark, data_dir))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.drift(read_table(spark, data_dir, "target_items"), source(spark, data_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their
# names; each states what the job of the same stem returns.

CURSOR_IN_FORCE_CTE = r"""
latest AS (
  SELECT regexp_replace(cursor_text, '^\s+|\s+$', '', 'g') AS t
  FROM cursor_log WHERE table_name = 'employee_data'
  ORDER BY saved_at DESC, run_id DESC LIMIT 1),
cur AS (
  SELECT COALESCE(
    (SELECT CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END FROM latest),
    TIMESTAMP '1970-01-01 00:00:00') AS c)
"""

TABLE_SCAN_SQL = "SELECT * FROM employee_data"

INCREMENTAL_FILTER_SQL = "SELECT * FROM employee_data WHERE timestamp > TIMESTAMP '2025-03-01 09:00:00'"

NEW_ROW_COUNT_SQL = "WITH " + CURSOR_IN_FORCE_CTE + r"""
SELECT c AS cursor, n AS new_rows, n > 0 AS has_new
FROM (SELECT c, (SELECT count(*) FROM employee_data WHERE timestamp > c) AS n FROM cur)
"""

HIGH_WATER_MARK_SQL = "WITH " + CURSOR_IN_FORCE_CTE + r"""
SELECT c AS cursor_before,
       (SELECT count(*) FROM employee_data WHERE timestamp > c) AS exported_rows,
       COALESCE((SELECT max(timestamp) FROM employee_data WHERE timestamp > c), c) AS cursor_after
FROM cur
"""

CURSOR_STATE_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY saved_at DESC, run_id DESC) AS rn
  FROM cursor_log),
parsed AS (
  SELECT table_name, run_id, cursor_text,
         regexp_replace(cursor_text, '^\s+|\s+$', '', 'g') AS t FROM ranked WHERE rn = 1)
SELECT table_name, run_id, cursor_text,
       CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
            THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS cursor,
       COALESCE(CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                     THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END,
                TIMESTAMP '1970-01-01 00:00:00') AS effective_cursor
FROM parsed
"""

CURSOR_HISTORY_AUDIT_SQL = r"""
WITH p AS (
  SELECT run_id, table_name, saved_at,
         CASE WHEN regexp_matches(regexp_replace(cursor_text, '^\s+|\s+$', '', 'g'),
                                  '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN TRY_CAST(replace(regexp_replace(cursor_text, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP)
         END AS cursor
  FROM cursor_log),
w AS (
  SELECT *, max(cursor) OVER (PARTITION BY table_name ORDER BY saved_at, run_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_cursor
  FROM p)
SELECT run_id, table_name, saved_at, cursor, cursor IS NOT NULL AS readable, previous_cursor,
       COALESCE(cursor < previous_cursor, false) AS rewind
FROM w
"""

RUN_RANGES_CTE = r"""
runs AS (
  SELECT run_id, saved_at,
         TRY_CAST(replace(regexp_replace(cursor_text, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) AS range_end
  FROM cursor_log
  WHERE table_name = 'employee_data'
    AND regexp_matches(regexp_replace(cursor_text, '^\s+|\s+$', '', 'g'),
                       '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')),
ranges AS (
  SELECT run_id, saved_at,
         COALESCE(lag(range_end) OVER (ORDER BY saved_at, run_id), TIMESTAMP '1970-01-01 00:00:00') AS range_start,
         range_end
  FROM runs WHERE range_end IS NOT NULL)
"""

INCREMENTS_BY_RUN_SQL = "WITH " + RUN_RANGES_CTE + r"""
SELECT r.run_id, r.range_start, r.range_end,
       count(e.id) AS rows, count(DISTINCT e.id) AS distinct_ids
FROM ranges r LEFT JOIN employee_data e
  ON e.timestamp > r.range_start AND e.timestamp <= r.range_end
GROUP BY r.run_id, r.range_start, r.range_end
"""

EXTRACT_FRESHNESS_SQL = "WITH " + RUN_RANGES_CTE + r"""
SELECT r.run_id, r.saved_at, r.range_end AS cursor,
       (epoch_us(r.saved_at) - epoch_us(r.range_end)) / 1000000.0 AS lag_seconds,
       count(e.id) AS waiting_rows
FROM ranges r LEFT JOIN employee_data e ON e.timestamp > r.range_end AND e.timestamp <= r.saved_at
GROUP BY r.run_id, r.saved_at, r.range_end
"""

REWIND_REEXPORTS_SQL = "WITH " + CURSOR_IN_FORCE_CTE + ", " + RUN_RANGES_CTE + r""",
all_runs AS (
  SELECT run_id, saved_at, range_start, range_end FROM ranges
  UNION ALL
  SELECT NULL, (SELECT max(saved_at) FROM ranges) + INTERVAL 1 MICROSECOND, c,
         greatest((SELECT max(range_end) FROM ranges), c) FROM cur),
bounds AS (
  SELECT *, max(range_end) OVER (ORDER BY saved_at, run_id NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM all_runs),
hits AS (
  SELECT r.run_id, r.saved_at, r.range_start, r.covered, r.range_end, e.id, e.timestamp
  FROM bounds r JOIN employee_data e ON e.timestamp > r.range_start AND e.timestamp <= r.range_end)
SELECT run_id, range_start AS reexport_from, least(range_end, covered) AS reexport_to,
       count(*) AS reexported_rows, count(DISTINCT id) AS distinct_ids
FROM hits h
WHERE EXISTS (SELECT 1 FROM ranges p
              WHERE (p.saved_at < h.saved_at OR (p.saved_at = h.saved_at AND p.run_id < h.run_id)
                     OR h.run_id IS NULL)
                AND h.timestamp > p.range_start AND h.timestamp <= p.range_end)
GROUP BY run_id, range_start, least(range_end, covered)
"""

LATE_COMMIT_DETECTION_SQL = "WITH " + RUN_RANGES_CTE + r"""
, covering AS (
  SELECT c.log_position, c.id, c.timestamp, c.committed_at, r.run_id, r.saved_at,
         row_number() OVER (PARTITION BY c.log_position ORDER BY r.saved_at DESC, r.run_id DESC) AS n
  FROM commit_log c JOIN ranges r ON c.timestamp > r.range_start AND c.timestamp <= r.range_end)
SELECT log_position, id, timestamp, committed_at, run_id, saved_at,
       (epoch_us(committed_at) - epoch_us(saved_at)) / 1000000.0 AS late_by
FROM covering WHERE n = 1 AND committed_at > saved_at
"""

UNCAPTURABLE_ROWS_SQL = r"""
SELECT *, CASE WHEN timestamp IS NULL THEN 'null_timestamp' ELSE 'at_or_before_default' END AS reason
FROM employee_data WHERE timestamp IS NULL OR timestamp <= TIMESTAMP '1970-01-01 00:00:00'
"""

SCHEDULED_EXTRACT_REPLAY_SQL = r"""
WITH e AS (
  SELECT id, timestamp,
         epoch_us(timestamp) - epoch_us(TIMESTAMP '2025-01-01 00:02:00') AS d
  FROM employee_data
  WHERE timestamp > TIMESTAMP '1970-01-01 00:00:00' AND timestamp <= TIMESTAMP '2025-04-01 00:00:00'),
t AS (
  SELECT id, timestamp,
         make_timestamp(epoch_us(TIMESTAMP '2025-01-01 00:02:00')
                        + (CASE WHEN d <= 0 THEN 0 ELSE (d + 119999999) // 120000000 END) * 120000000) AS tick
  FROM e)
SELECT tick, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(timestamp) AS cursor_after
FROM t GROUP BY tick
"""

VERSION_HISTORY_SQL = r"""
SELECT id, count(*) AS rows, count(DISTINCT timestamp) AS versions,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp_rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT salary) AS distinct_salaries
FROM employee_data GROUP BY id
"""

CLEAN_VERSIONS_CTE = r"""
d AS (SELECT DISTINCT * FROM employee_data WHERE timestamp IS NOT NULL),
v AS (SELECT * FROM d WHERE (id, timestamp) NOT IN (
        SELECT (id, timestamp) FROM d GROUP BY id, timestamp HAVING count(*) > 1))
"""

CHANGE_LOG_DIFF_SQL = "WITH " + CLEAN_VERSIONS_CTE + r""",
t AS (
  SELECT id, timestamp,
         name, CAST(age AS VARCHAR) AS age, gender, department, position, CAST(salary AS VARCHAR) AS salary,
         strftime(joining_date, '%Y-%m-%d') AS joining_date, CAST(experience_years AS VARCHAR) AS experience_years,
         row_number() OVER (PARTITION BY id ORDER BY timestamp) AS k
  FROM v),
p AS (
  SELECT cur.id, cur.timestamp, cur.name, cur.age, cur.gender, cur.department, cur.position, cur.salary,
         cur.joining_date, cur.experience_years,
         prv.name AS p_name, prv.age AS p_age, prv.gender AS p_gender, prv.department AS p_department,
         prv.position AS p_position, prv.salary AS p_salary, prv.joining_date AS p_joining_date,
         prv.experience_years AS p_experience_years
  FROM t cur JOIN t prv ON cur.id = prv.id AND cur.k = prv.k + 1)
SELECT id, timestamp, column_name, old_value, new_value FROM (
  SELECT id, timestamp, 'name' AS column_name, p_name AS old_value, name AS new_value FROM p WHERE p_name IS DISTINCT FROM name
  UNION ALL SELECT id, timestamp, 'age', p_age, age FROM p WHERE p_age IS DISTINCT FROM age
  UNION ALL SELECT id, timestamp, 'gender', p_gender, gender FROM p WHERE p_gender IS DISTINCT FROM gender
  UNION ALL SELECT id, timestamp, 'department', p_department, department FROM p WHERE p_department IS DISTINCT FROM department
  UNION ALL SELECT id, timestamp, 'position', p_position, position FROM p WHERE p_position IS DISTINCT FROM position
  UNION ALL SELECT id, timestamp, 'salary', p_salary, salary FROM p WHERE p_salary IS DISTINCT FROM salary
  UNION ALL SELECT id, timestamp, 'joining_date', p_joining_date, joining_date FROM p WHERE p_joining_date IS DISTINCT FROM joining_date
  UNION ALL SELECT id, timestamp, 'experience_years', p_experience_years, experience_years FROM p
    WHERE p_experience_years IS DISTINCT FROM experience_years)
"""

SCD2_DIMENSION_SQL = "WITH " + CLEAN_VERSIONS_CTE + r"""
SELECT id, name, age, gender, department, position, salary, joining_date, experience_years,
       timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS valid_to,
       lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) IS NULL AS is_current
FROM v
"""

CONFLICTING_VERSIONS_SQL = r"""
SELECT id, timestamp, count(*) AS distinct_rows, sum(copies) AS rows FROM (
  SELECT id, timestamp, count(*) AS copies FROM employee_data WHERE timestamp IS NOT NULL
  GROUP BY id, name, age, gender, department, position, salary, joining_date, experience_years, timestamp)
GROUP BY id, timestamp HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = r"""
SELECT *, count(*) AS copies FROM employee_data GROUP BY ALL HAVING count(*) >= 2
"""

HOURLY_CHANGE_VOLUME_SQL = r"""
SELECT hour, sum(n) AS rows, count(*) AS distinct_ids, max(n) / sum(n) AS hot_share FROM (
  SELECT date_trunc('hour', timestamp) AS hour, id, count(*) AS n
  FROM employee_data WHERE timestamp IS NOT NULL GROUP BY 1, 2) GROUP BY hour
"""

HOT_KEY_REPORT_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id) AS INTEGER) AS rank, id, rows,
       rows / (SELECT count(*) FROM employee_data) AS share
FROM (SELECT id, count(*) AS rows FROM employee_data GROUP BY id)
ORDER BY rows DESC, id LIMIT 10
"""

TIMESTAMP_TIE_GROUPS_SQL = r"""
SELECT timestamp, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM employee_data WHERE timestamp IS NOT NULL GROUP BY timestamp HAVING count(DISTINCT id) >= 2
"""

NULL_PROFILE_SQL = r"""
SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, 0 AS empty_texts, 0 AS padded_texts FROM employee_data
UNION ALL SELECT 'name', count(*), count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE name = ''),
  count(*) FILTER (WHERE name <> '' AND regexp_matches(name, '^\s|\s$')) FROM employee_data
UNION ALL SELECT 'age', count(*), count(*) FILTER (WHERE age IS NULL), 0, 0 FROM employee_data
UNION ALL SELECT 'gender', count(*), count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE gender = ''),
  count(*) FILTER (WHERE gender <> '' AND regexp_matches(gender, '^\s|\s$')) FROM employee_data
UNION ALL SELECT 'department', count(*), count(*) FILTER (WHERE department IS NULL), count(*) FILTER (WHERE department = ''),
  count(*) FILTER (WHERE department <> '' AND regexp_matches(department, '^\s|\s$')) FROM employee_data
UNION ALL SELECT 'position', count(*), count(*) FILTER (WHERE position IS NULL), count(*) FILTER (WHERE position = ''),
  count(*) FILTER (WHERE position <> '' AND regexp_matches(position, '^\s|\s$')) FROM employee_data
UNION ALL SELECT 'salary', count(*), count(*) FILTER (WHERE salary IS NULL), 0, 0 FROM employee_data
UNION ALL SELECT 'joining_date', count(*), count(*) FILTER (WHERE joining_date IS NULL), 0, 0 FROM employee_data
UNION ALL SELECT 'experience_years', count(*), count(*) FILTER (WHERE experience_years IS NULL), 0, 0 FROM employee_data
UNION ALL SELECT 'timestamp', count(*), count(*) FILTER (WHERE timestamp IS NULL), 0, 0 FROM employee_data
"""

FORMAT_DATE_SQL = r"""
SELECT id, timestamp, joining_date, strftime(joining_date, '%Y-%m-%d') AS joining_date_text FROM employee_data
"""

TARGET_ORPHANS_SQL = r"""
SELECT * FROM target_items t WHERE NOT EXISTS (SELECT 1 FROM employee_data e WHERE e.id = t.id)
"""

PAYROLL_RESTATEMENT_SQL = r"""
WITH times AS (SELECT unnest([TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01']) AS as_of),
kinds AS (SELECT unnest(['reported', 'restated']) AS kind),
ranked AS (
    SELECT as_of, kind, nullif(lower(regexp_replace(department, '^\s+|\s+$', '', 'g')), '') AS department, salary,
           row_number() OVER (PARTITION BY as_of, kind, id ORDER BY timestamp DESC, log_position DESC) AS place
    FROM commit_log, times, kinds
    WHERE timestamp <= as_of AND (kind = 'restated' OR committed_at <= as_of))
SELECT as_of, department,
       count(*) FILTER (kind = 'reported') AS headcount_reported,
       count(*) FILTER (kind = 'restated') AS headcount_restated,
       coalesce(sum(salary) FILTER (kind = 'reported'), 0) AS payroll_reported,
       coalesce(sum(salary) FILTER (kind = 'restated'), 0) AS payroll_restated
FROM ranked WHERE place = 1 GROUP BY as_of, department
"""
