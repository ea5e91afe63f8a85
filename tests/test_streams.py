"""Streaming jobs: resuming on a checkpoint, replayed micro-batches, file streams."""

import os

import pytest
from pyspark.sql import functions as F
from tidemark.operators import keyed, messages
from tidemark.plans import message_jobs
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.streaming import keyed_sink, message_stream


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_replayed_micro_batch_leaves_target_unchanged(spark, sf0001):
    topic = read_table(spark, sf0001, "topic_messages")
    run = run_folder(spark, "test_replay")
    loader = message_stream.first_seen_loader(run)
    loader(topic, 0)
    first = _rows(loader.result(spark))
    loader(topic, 0)
    assert _rows(loader.result(spark)) == first
    loader(topic, 1)
    assert _rows(loader.result(spark)) == first
    assert spark.read.parquet(f"{run}/seen").where("epoch = 1").count() == 0
    rejects = spark.read.parquet(f"{run}/rejects").where("epoch = 0").count()
    assert rejects == messages.rejects(topic).count()


def test_batches_without_new_keys_count_as_zero_emitted_rows(spark, sf0001):
    topic = read_table(spark, sf0001, "topic_messages")
    loader = message_stream.first_seen_loader(run_folder(spark, "test_metrics"), collect_metrics=True)
    for epoch, batch in enumerate([topic, topic, topic.limit(0)]):
        loader(batch, epoch)
    everything, keys = topic.count(), message_jobs.dedup_first_seen(spark, sf0001).count()
    assert [(m["input_rows"], m["emitted_rows"]) for m in loader.metrics] == [(everything, keys), (everything, 0), (0, 0)]


def test_load_stream_keeps_untouched_target_rows(spark, sf0001):
    out = _rows(message_stream.message_load_stream(spark, sf0001))
    batch = _rows(keyed.upsert(read_table(spark, sf0001, "target_items"),
                               keyed.as_target_rows(message_jobs.dedup_first_seen(spark, sf0001))))
    assert out == batch


def _write_files(folder, files):
    for key, body in files.items():
        path = os.path.join(folder, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body)


def test_load_of_an_empty_topic_gives_an_empty_target(spark, sf0001):
    run = run_folder(spark, "test_empty_topic")
    read_table(spark, sf0001, "topic_messages").limit(0).write.parquet(f"{run}/topic.parquet")
    out = message_stream.load_topic(spark, f"{run}/topic.parquet", f"{run}/load")
    assert out.count() == 0
    assert out.columns == ["id", "name", "age", "gender", "department", "position", "salary",
                           "joining_date", "experience_years"]


@pytest.mark.parametrize("compact_every", [20, 2])
def test_the_earliest_message_wins_in_any_batch_order(spark, sf0001, monkeypatch, compact_every):
    monkeypatch.setattr(keyed_sink, "COMPACT_EVERY", compact_every)
    topic = read_table(spark, sf0001, "topic_messages")
    loader = message_stream.first_seen_loader(run_folder(spark, "test_newest_first"))
    cuts = topic.select(F.percentile_approx("timestamp", [0.3, 0.6])).first()[0]
    late, early = F.col("timestamp") > cuts[1], F.col("timestamp") <= cuts[0]
    for epoch, part in enumerate((late, ~late & ~early, early)):
        loader(topic.where(part), epoch)
    assert _rows(loader.result(spark)) == _rows(keyed.as_target_rows(message_jobs.dedup_first_seen(spark, sf0001)))
