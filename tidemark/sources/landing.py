"""The landing bucket: object listing, CSV discovery and CSV parsing.

The bucket is given as a table of stored object versions
(``object_key, version_id, last_modified, size, etag, body``). Listing, discovery
and parsing are DataFrame steps, so thousands of objects are read by all executors
at once and no listing is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import csvtext
from tidemark.operators.rowwise import evaluate_once
from tidemark.schema import EMPLOYEE_COLUMNS

# Keys the relay treats as CSV: ending in '.csv' exactly (case-sensitive), at any folder depth.
CSV_SUFFIX = ".csv"
# Objects above this many bytes are parsed by several tasks, each taking runs of so many records.
LARGE_OBJECT_BYTES = 32 << 20
RUN_RECORDS = 50_000


def current_versions(objects: DataFrame) -> DataFrame:
    """The bucket as it stands: per key the version with the latest last_modified.

    Ties go to the larger version_id. Only the small listing columns take part in
    the aggregation (partial, map-side), so a key with very many versions costs
    nothing extra; bodies are fetched afterwards with a join on the unique version_id.
    """
    latest = (objects.groupBy("object_key")
              .agg(F.max(F.struct("last_modified", "version_id")).alias("v"))
              .select("object_key", F.col("v.version_id").alias("version_id")))
    return latest


def is_csv_key(key: Column) -> Column:
    return F.endswith(key, F.lit(CSV_SUFFIX))


def discover_csv_objects(objects: DataFrame) -> DataFrame:
    """Current CSV objects: ``object_key, version_id, size, last_modified``.

    The key filter runs before the aggregation; it is a property of the key, so the
    result is the same and fewer rows are grouped.
    """
    listing = objects.select("object_key", "version_id", "last_modified", "size") \
                     .where(is_csv_key(F.col("object_key")))
    current = current_versions(listing)
    return listing.join(current, ["object_key", "version_id"], "left_semi")


def current_csv_bodies(objects: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current CSV objects with their bytes: ``object_key, last_modified, size, body``.

    ``keys`` (object_key) limits them to some keys. The wanted version ids are worked
    out from the listing alone, so bodies are joined once, and stay where they are read
    while Spark finds the ids small enough to broadcast.
    """
    found = discover_csv_objects(objects)
    wanted = found if keys is None else found.join(keys, "object_key", "left_semi")
    return objects.join(wanted.select("version_id"), "version_id", "left_semi") \
                  .select("object_key", "last_modified", "size", "body")


def split_objects(bodies: DataFrame, expected: list[str] = EMPLOYEE_COLUMNS) -> DataFrame:
    """Decode and split each object once; one row per object.

    Columns added: ``valid_utf8``, ``header`` (array of header names), ``records``
    (array of raw record strings after the header), ``header_ok`` (every expected
    name present), ``extra_names`` (header names beyond the expected ones).
    """
    raw = F.col("body").cast("string")
    valid = F.is_valid_utf8(raw)
    keep = [c for c in bodies.columns if c != "body"]
    once = evaluate_once(bodies, keep, [
        valid.alias("valid_utf8"),
        F.when(valid, csvtext.records(csvtext.without_bom(raw))).alias("all_records")])
    return (bind_header(once, F.get(F.col("all_records"), 0), expected)
            .withColumn("records", F.slice(F.col("all_records"), 2, 1 << 30))
            .drop("all_records"))


def bind_header(df: DataFrame, first: Column, expected: list[str]) -> DataFrame:
    """Add ``header``, ``header_ok`` and ``extra_names`` (see :func:`split_objects`) from each object's first record."""
    wanted = F.array(*[F.lit(n) for n in expected])
    return (df
            .withColumn("header", F.when(F.col("valid_utf8"), F.coalesce(F.transform(
                csvtext.fields(first), lambda f: F.coalesce(csvtext.unquote(f), F.lit(""))), F.array().cast("array<string>"))))
            .withColumn("header_ok", F.forall(wanted, lambda n: F.array_contains(F.col("header"), n)))
            .withColumn("extra_names", F.array_except(F.col("header"), wanted)))


def split_large_objects(bodies: DataFrame, run_records: int = RUN_RECORDS) -> DataFrame:
    """Like :func:`split_objects`, with a row for each run of records, dealt out to all tasks.

    ``before`` is the number of the object's records in earlier runs. The task that reads
    an object only finds where its runs end; objects that are not valid UTF-8 have no rows.
    """
    raw = F.col("body").cast("string")
    valid = F.is_valid_utf8(raw)
    once = evaluate_once(bodies, ["object_key"], [
        valid.alias("valid_utf8"), F.when(valid, csvtext.runs(csvtext.without_bom(raw), run_records)).alias("runs")])
    first = evaluate_once(once, once.columns, [csvtext.first_record(F.get("runs", 0)).alias("first")])
    headed = bind_header(first, F.col("first"), EMPLOYEE_COLUMNS).drop("first")
    # With a number given, adaptive execution leaves the partitions apart: they are small, but slow to parse.
    tasks = int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (headed.select(*[c for c in headed.columns if c != "runs"], F.posexplode("runs").alias("run", "text"))
             .repartition(tasks, "object_key", "run"))
    is_first = F.col("run") == 0
    return evaluate_once(dealt, [c for c in dealt.columns if c not in ("run", "text")], [
        F.when(is_first, F.lit(0)).otherwise(F.col("run").cast("bigint") * run_records - 1).alias("before"),
        F.slice(csvtext.records(F.col("text")), F.when(is_first, 2).otherwise(1), F.lit(1 << 30)).alias("records")])


def exploded_records(split: DataFrame) -> DataFrame:
    """One row per record of readable objects: ``record_no`` from 1, ``fields``, ``field_ok``."""
    rows = (split.where(F.col("valid_utf8") & F.col("header_ok"))
            .select(*[c for c in split.columns if c != "records"],
                    F.posexplode("records").alias("pos", "record")))
    keep = [c for c in rows.columns if c not in ("pos", "record")]
    once = evaluate_once(rows, keep, [(F.col("pos") + 1).cast("bigint").alias("record_no"),
                                      csvtext.unquoted_fields(F.col("record")).alias("fields")])
    return once.withColumn("field_ok", F.size("fields") == F.size("header"))


def bind_by_header(df: DataFrame, names: list[str]) -> list[Column]:
    """Columns for ``names`` taken from ``fields`` by their position in ``header``."""
    return [F.get(F.col("fields"), F.array_position(F.col("header"), n).cast("int") - 1).alias(n)
            for n in names]


def scan_csv_objects(bodies: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Text records of CSV objects, bound by header name.

    Returns ``object_key, record_no`` and the ten fields as text (empty fields
    NULL), plus any ``extra`` header names asked for. Objects that are not valid
    UTF-8 or whose header lacks an expected name give nothing; records whose field
    count differs from the header's are dropped, but still counted in record_no.
    """
    return records_of(split_objects(bodies.select("object_key", "body")), extra)


def scan_large_objects(bodies: DataFrame, run_records: int = RUN_RECORDS) -> DataFrame:
    """The rows of :func:`scan_csv_objects`, with each object parsed by several tasks."""
    rows = records_of(split_large_objects(bodies, run_records), keep=["before"])
    return rows.withColumn("record_no", F.col("record_no") + F.col("before")).drop("before")


def records_of(split: DataFrame, extra: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The records of objects already split by :func:`split_objects` (see :func:`scan_csv_objects`).

    ``keep`` names columns of the object to carry along.
    """
    rows = exploded_records(split).where("field_ok")
    return rows.select("object_key", "record_no", *(keep or []), *bind_by_header(rows, EMPLOYEE_COLUMNS + (extra or [])))


def scan_landing(objects: DataFrame, large: int = LARGE_OBJECT_BYTES, run_records: int = RUN_RECORDS) -> DataFrame:
    """Text records of every current landing CSV object (see :func:`scan_csv_objects`).

    Objects of up to ``large`` bytes are parsed where they are read. Larger ones are cut
    into runs of ``run_records`` records, which several tasks parse. The rows are the same.
    """
    bodies, size = current_csv_bodies(objects), F.col("size")
    return scan_csv_objects(bodies.where((size <= large) | size.isNull())).unionByName(
        scan_large_objects(bodies.where(size > large), run_records))


def extra_header_names(objects: DataFrame) -> DataFrame:
    """Distinct header names beyond the expected ones over readable current objects."""
    split = split_objects(current_csv_bodies(objects).select("object_key", "body"))
    return (split.where(F.col("valid_utf8") & F.col("header_ok"))
            .select(F.explode("extra_names").alias("name")).distinct())
