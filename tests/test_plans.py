"""Physical plans: pushdown, one parse per value, no Python in the data path."""

import contextlib
import io

import pytest

from tidemark.plans import landing_jobs, message_jobs, source_jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cursor_filter_reaches_the_scan(spark, sf001):
    p = plan(source_jobs.incremental_filter(spark, sf001))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in scan


def test_projection_prunes_columns(spark, sf001):
    p = plan(source_jobs.hot_key_report(spark, sf001))
    assert "ReadSchema: struct<id:bigint>" in p


def test_each_message_is_parsed_once(spark, sf001):
    from tidemark.operators import messages
    assert plan(messages.rejects(message_jobs.topic(spark, sf001))).count("from_json") == 1
    assert plan(message_jobs.dedup_first_seen(spark, sf001)).count("from_json") == 1


def test_first_seen_combines_map_side(spark, sf001):
    p = plan(message_jobs.dedup_first_seen(spark, sf001))
    assert "partial_min" in p


@pytest.mark.parametrize("mod", [source_jobs, message_jobs, landing_jobs])
def test_no_python_udfs_in_batch_jobs(spark, sf001, mod):
    for name in dir(mod):
        job = getattr(mod, name)
        if callable(job) and getattr(job, "__module__", "") == mod.__name__ and not name.startswith("_") \
                and name not in {"source", "cursor_log", "topic", "target", "objects", "ledger", "loaded_rows",
                                 "topic_as_stored", "relay_new_files", "relay_ledger", "file_relay",
                                 "message_rejects", "keyed_upsert"}:
            p = plan(job(spark, sf001))
            assert "PythonUDF" not in p and "EvalPython" not in p, name
