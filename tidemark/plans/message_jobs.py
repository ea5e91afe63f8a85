"""Jobs over the message topic and the keyed target it loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audits, keyed, messages, reconcile
from tidemark.operators.rowwise import spread
from tidemark.session import run_folder
from tidemark.sinks import keyed_table
from tidemark.schema import EMPLOYEE_COLUMNS
from tidemark.sources.tables import read_table


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table, spread over all cores for JSON parsing when it arrives in few partitions."""
    return spread(read_table(spark, data_dir, "topic_messages"))


def topic_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table as stored, for jobs that do not parse values; a spread would only add a shuffle."""
    return read_table(spark, data_dir, "topic_messages")


def target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_items")


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decoded(topic_as_stored(spark, data_dir))


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parsed(topic(spark, data_dir)).select("partition", "offset", "is_object", *EMPLOYEE_COLUMNS)


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parsed(topic(spark, data_dir)).where("is_object") \
                   .select("partition", "offset", *EMPLOYEE_COLUMNS)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.integer_casts(topic(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.joining_dates(topic(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot load, written to a quarantine table with the raw text and the reason."""
    folder = f"{run_folder(spark, 'message_rejects')}/quarantine"
    messages.rejects(topic(spark, data_dir)).drop("msg_timestamp").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.rejects_summary(topic(spark, data_dir))


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid record per id in message order, over the whole topic."""
    return keyed.first_seen(messages.valid_records(topic(spark, data_dir)))


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load job writes: first-seen records in target layout."""
    return keyed.as_target_rows(dedup_first_seen(spark, data_dir))


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing target with every id's latest valid record applied, written as a new version.

    Each id's winner replaces its row whole; applying the same records again
    writes the same table.
    """
    latest = keyed.as_target_rows(keyed.latest_version(messages.valid_records(topic(spark, data_dir))))
    root = f"{run_folder(spark, 'keyed_upsert')}/target"
    keyed_table.write(keyed.upsert(target(spark, data_dir), latest), root, 1)
    return keyed_table.read(spark, root)


def last_version_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.as_target_rows(keyed.latest_version(messages.valid_records(topic(spark, data_dir))))


def target_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    before = target(spark, data_dir)
    loaded = loaded_rows(spark, data_dir)
    return reconcile.refresh_diff(before, loaded)


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.delivery_counts(topic_as_stored(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.offset_gaps(topic(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_values(topic_as_stored(spark, data_dir))


def id_text_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.id_text_collisions(topic(spark, data_dir))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.member_profile(topic(spark, data_dir))


def publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.publish_lag(topic(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.out_of_order(topic(spark, data_dir))


def distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_ids(topic(spark, data_dir))


def dedup_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.state_growth(topic(spark, data_dir))



# Reference SQL (DuckDB dialect) over the tables registered as views under their
# names; each states what the job of the same stem returns.

PARSED_CTE = r"""
raw AS (
  SELECT "partition", "offset", timestamp AS msg_timestamp, decode(value) AS value_text FROM topic_messages),
obj AS (
  SELECT *, COALESCE(CASE WHEN json_valid(value_text) THEN json_type(value_text) = 'OBJECT' ELSE false END, false) AS is_object FROM raw),
parsed AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.id') END AS id,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.name') END AS name,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.age') END AS age,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.gender') END AS gender,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.department') END AS department,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.position') END AS position,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.salary') END AS salary,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.joining_date') END AS joining_date,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.experience_years') END AS experience_years,
    CASE WHEN is_object THEN json_extract_string(value_text, '$.timestamp') END AS timestamp
  FROM obj),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS i_id,
    CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS BIGINT) END AS i_age,
    CASE WHEN regexp_full_match(regexp_replace(salary, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS BIGINT) END AS i_salary,
    CASE WHEN regexp_full_match(regexp_replace(experience_years, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(experience_years, '^\s+|\s+$', '', 'g') AS BIGINT) END AS i_experience_years,
    CASE WHEN regexp_full_match(joining_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(joining_date AS DATE) END AS d_joining_date,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(timestamp AS TIMESTAMP) END AS record_timestamp
  FROM parsed),
checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not_json_object'
                 WHEN i_id IS NULL THEN 'bad_id' WHEN i_age IS NULL THEN 'bad_age'
                 WHEN i_salary IS NULL THEN 'bad_salary' WHEN i_experience_years IS NULL THEN 'bad_experience_years'
            END AS reason
  FROM typed),
valid AS (SELECT * FROM checked WHERE reason IS NULL)
"""

DECODE_VALUE_SQL = 'SELECT "partition", "offset", decode(value) AS value_text FROM topic_messages'

PARSE_JSON_SQL = "WITH " + PARSED_CTE + """
SELECT "partition", "offset", is_object, id, name, age, gender, department, position, salary,
       joining_date, experience_years, timestamp FROM parsed
"""

FLATTEN_RECORD_SQL = "WITH " + PARSED_CTE + """
SELECT "partition", "offset", id, name, age, gender, department, position, salary,
       joining_date, experience_years, timestamp FROM parsed WHERE is_object
"""

CAST_INTEGERS_SQL = "WITH " + PARSED_CTE + """
SELECT "partition", "offset", i_id AS id, i_age AS age, i_salary AS salary,
       i_experience_years AS experience_years, reason AS reject_reason FROM checked WHERE is_object
"""

PARSE_DATE_SQL = "WITH " + PARSED_CTE + """
SELECT "partition", "offset", joining_date AS joining_date_text, d_joining_date AS joining_date
FROM typed WHERE is_object
"""

MESSAGE_REJECTS_SQL = "WITH " + PARSED_CTE + """
SELECT "partition", "offset", value_text AS raw, reason AS reject_reason FROM checked WHERE reason IS NOT NULL
"""

REJECTS_SUMMARY_SQL = "WITH " + PARSED_CTE + """
SELECT reason AS reject_reason, count(*) AS messages,
       count(DISTINCT value_text) + max(CASE WHEN value_text IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(msg_timestamp) AS first_seen
FROM checked WHERE reason IS NOT NULL GROUP BY reason
"""

FIRST_SEEN_CTE = PARSED_CTE + """,
first_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY i_id ORDER BY msg_timestamp, "partition", "offset") AS rn FROM valid)
  WHERE rn = 1)
"""

DEDUP_FIRST_SEEN_SQL = "WITH " + FIRST_SEEN_CTE + """
SELECT i_id AS id, name, i_age AS age, gender, department, position, i_salary AS salary,
       d_joining_date AS joining_date, i_experience_years AS experience_years FROM first_seen
"""

LATEST_CTE = PARSED_CTE + """,
latest AS (
  SELECT i_id AS id, name, i_age AS age, gender, department, position, i_salary AS salary,
         strftime(d_joining_date, '%Y-%m-%d') AS joining_date, i_experience_years AS experience_years
  FROM (SELECT *, row_number() OVER (PARTITION BY i_id ORDER BY record_timestamp DESC NULLS LAST,
                                     msg_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM valid)
  WHERE rn = 1)
"""

LAST_VERSION_MIRROR_SQL = "WITH " + LATEST_CTE + "SELECT * FROM latest"

KEYED_UPSERT_SQL = "WITH " + LATEST_CTE + """
SELECT * FROM latest
UNION ALL
SELECT * FROM target_items t WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = t.id)
"""

TARGET_REFRESH_DIFF_SQL = "WITH " + FIRST_SEEN_CTE + """,
loaded AS (
  SELECT i_id AS id, name, i_age AS age, gender, department, position, i_salary AS salary,
         strftime(d_joining_date, '%Y-%m-%d') AS joining_date, i_experience_years AS experience_years
  FROM first_seen),
j AS (
  SELECT COALESCE(l.id, b.id) AS id, l.id IS NOT NULL AS is_loaded, b.id IS NOT NULL AS in_before,
    list_filter([
      CASE WHEN l.name IS DISTINCT FROM b.name THEN 'name' END,
      CASE WHEN l.age IS DISTINCT FROM b.age THEN 'age' END,
      CASE WHEN l.gender IS DISTINCT FROM b.gender THEN 'gender' END,
      CASE WHEN l.department IS DISTINCT FROM b.department THEN 'department' END,
      CASE WHEN l.position IS DISTINCT FROM b.position THEN 'position' END,
      CASE WHEN l.salary IS DISTINCT FROM b.salary THEN 'salary' END,
      CASE WHEN l.joining_date IS DISTINCT FROM b.joining_date THEN 'joining_date' END,
      CASE WHEN l.experience_years IS DISTINCT FROM b.experience_years THEN 'experience_years' END],
      lambda x: x IS NOT NULL) AS diff
  FROM loaded l FULL OUTER JOIN target_items b ON l.id = b.id)
SELECT id,
  CASE WHEN NOT in_before THEN 'inserted' WHEN NOT is_loaded THEN 'untouched'
       WHEN len(diff) = 0 THEN 'unchanged' ELSE 'replaced' END AS change,
  CASE WHEN in_before AND is_loaded AND len(diff) > 0 THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""

DELIVERY_COUNTS_SQL = """
SELECT "partition", date_trunc('hour', timestamp) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages GROUP BY 1, 2
"""

OFFSET_GAP_AUDIT_SQL = "WITH " + PARSED_CTE + """,
per_id AS (
  SELECT "partition", CASE WHEN is_object THEN i_id END AS rid, count(*) AS n
  FROM typed GROUP BY 1, 2),
top AS (SELECT "partition", max(n) AS top FROM per_id WHERE rid IS NOT NULL GROUP BY 1)
SELECT m."partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       COALESCE(max(t.top), 0) / count(*) AS top_id_share
FROM topic_messages m LEFT JOIN top t ON m."partition" = t."partition"
GROUP BY m."partition"
"""

DUPLICATE_MESSAGES_SQL = """
SELECT decode(value) AS value_text, count(*) AS copies,
       arg_min("partition", (timestamp, "partition", "offset")) AS first_partition,
       arg_min("offset", (timestamp, "partition", "offset")) AS first_offset,
       max(timestamp) AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

ID_TEXT_COLLISIONS_SQL = "WITH " + PARSED_CTE + """
SELECT i_id AS id, count(DISTINCT id) AS texts, count(*) AS messages
FROM typed WHERE is_object AND i_id IS NOT NULL GROUP BY i_id HAVING count(DISTINCT id) >= 2
"""

OUT_OF_ORDER_VERSIONS_SQL = "WITH " + PARSED_CTE + """,
r AS (
  SELECT "partition", "offset", i_id AS id, record_timestamp,
         max(record_timestamp) OVER (PARTITION BY i_id ORDER BY msg_timestamp, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen
  FROM valid WHERE record_timestamp IS NOT NULL)
SELECT * FROM r WHERE record_timestamp < newer_seen
"""

DEDUP_STATE_GROWTH_SQL = "WITH " + PARSED_CTE + """,
days AS (SELECT CAST(msg_timestamp AS DATE) AS day, count(*) AS messages FROM raw GROUP BY 1),
vd AS (SELECT CAST(msg_timestamp AS DATE) AS day, count(*) AS valid_records FROM valid GROUP BY 1),
firsts AS (
  SELECT CAST(min(msg_timestamp) AS DATE) AS day FROM valid GROUP BY i_id),
nd AS (SELECT day, count(*) AS new_ids FROM firsts GROUP BY 1)
SELECT d.day, d.messages, COALESCE(vd.valid_records, 0) AS valid_records, COALESCE(nd.new_ids, 0) AS new_ids,
       sum(COALESCE(nd.new_ids, 0)) OVER (ORDER BY d.day) AS state_size
FROM days d LEFT JOIN vd ON d.day = vd.day LEFT JOIN nd ON d.day = nd.day
"""
