"""The command-line runner."""

import pyarrow.parquet as pq

from tidemark.__main__ import jobs, main


def test_runner_lists_jobs_and_writes_a_result(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "dedup_first_seen" in listed and "topic" not in listed
    assert set(listed) == set(jobs())
    out = str(tmp_path / "hot_keys")
    assert main(["hot_key_report", sf001, out]) == 0
    assert pq.read_table(out).num_rows == 10


def test_runs_with_a_state_folder_go_on_from_the_last(spark, sf0001, tmp_path):
    from tidemark.session import STATE_FOLDER
    try:
        for job in ("incremental_extract", "file_relay"):
            counts = []
            for n in range(2):
                out = str(tmp_path / f"{job}{n}")
                assert main([job, sf0001, out, "--state", str(tmp_path / "state")]) == 0
                counts.append(spark.read.parquet(out).count())
            assert counts[0] > 0 and counts[1] == 0, job
    finally:
        spark.conf.unset(STATE_FOLDER)
