"""Run one job from the command line and write its result as Parquet.

    python -m tidemark JOB DATA_DIR OUTPUT [--master local[*]] [--state FOLDER]

JOB is the name of a batch job in ``tidemark.plans`` or a streaming job in
``tidemark.streaming`` that takes ``(spark, data_dir)``; DATA_DIR holds the tables
as ``<name>.parquet``. Jobs that write keep their own files below
``spark.checkpoint.dir``. With ``--state``, incremental_extract, file_relay,
message_load_stream and live_target_sync keep cursors, ledger and checkpoints in FOLDER and go on from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark.session import STATE_FOLDER
from tidemark.plans import extract_jobs, landing_jobs, message_jobs, repair_jobs, scheduled_jobs, source_jobs
from tidemark.streaming import live_sync, message_stream, silence

MODULES = [source_jobs, extract_jobs, landing_jobs, message_jobs, repair_jobs, scheduled_jobs, message_stream, live_sync, silence]
# Helpers that only read one table; not jobs of their own.
READERS = {"source", "cursor_log", "topic", "topic_as_stored", "target", "objects", "listing", "ledger", "landed_records"}


def jobs() -> dict:
    """Public functions of the job modules whose parameters are exactly (spark, data_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in READERS \
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name; 'list' prints the names")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--state", default=None)
    args = parser.parse_args(argv)
    known = jobs()
    if args.job == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder (try 'list')")
    builder = SparkSession.builder.appName(f"tidemark-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.state:
        spark.conf.set(STATE_FOLDER, args.state)
    known[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
