"""Classifiers by their accuracy on held-out labels, and the pipeline, on the test tables."""

import random

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import jobs, quality_ranking, toxicity
from tidemark.llm.components import saved
from tidemark.sources.tables import read_table


def balanced_accuracy(df, label):
    rows = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.avg((F.col(label) == F.col("predicted")).cast("int")).alias("right")).collect()
    return sum(r.right for r in rows) / len(rows)


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    quality = jobs.document_quality(spark, sf001)
    assert quality.count() == read_table(spark, sf001, "documents").count()
    assert balanced_accuracy(quality.join(labels, "doc_id").where("held_out"), "quality") > 0.9
    assert balanced_accuracy(jobs.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out"), "toxic") > 0.75


def test_quality_threshold_does_not_depend_on_the_sample(spark, monkeypatch):
    draw = random.Random(8)
    rows = []
    for i in range(12_000):  # one in eight is poor, with more capitals, but many good ones have as many
        good = i % 8 > 0
        capitals = draw.gauss(0.35 if good else 0.5, 0.12)
        rows.append((i, " ".join("WORD" if draw.random() < capitals else "word" for _ in range(80)), int(good)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for most in (4000, 700):
        monkeypatch.setattr(quality_ranking, "EXAMPLES", most)
        model = quality_ranking.fit(df.select("doc_id", "text"), df.select("doc_id", "quality"))
        rejected = df.where(quality_ranking.score(F.col("text"), model) < quality_ranking.AT_THRESHOLD).count() / len(rows)
        assert 0.08 < rejected < 0.18, most
    x = np.random.default_rng(1).standard_normal(50)
    assert np.isclose(quality_ranking.weighted_quantile(x, np.ones(50), 0.14), np.quantile(x, 0.14))


def graded_texts():
    """Made-up texts (doc_id, text, quality): one in five is poor, with more capitals and repeats."""
    draw = random.Random(3)
    rows = []
    for i in range(900):
        good = i % 5 > 0
        words = [f"{'WORD' if draw.random() < (0.3 if good else 0.5) else 'word'}{draw.randrange(90 if good else 40)}" for _ in range(60)]
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_quality_stage_drops_as_many_documents_as_labels_reject(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(graded_texts(), "doc_id long, text string, quality int")
    df.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    for most in (4000, 50):
        monkeypatch.setattr(quality_ranking, "EXAMPLES", most)
        assert corpus_pipeline.keep_good(spark, df.select("doc_id", "text"), str(tmp_path)).count() == 720, most


def test_quality_model_compares_all_labelled_documents(spark, monkeypatch):
    rows = graded_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    good = np.array([r[2] == 1 for r in rows])
    for most in (4000, 50):
        monkeypatch.setattr(quality_ranking, "EXAMPLES", most)
        model = quality_ranking.fit(df.select("doc_id", "text"), df.select("doc_id", "quality"))
        steps = model.steps(quality_ranking.style(pa.array([r[1] for r in rows]))).astype(float)
        rank = steps @ model.weights
        assert (rank < model.threshold).sum() == (rank < np.quantile(rank, 0.2)).sum(), most
        miss = 1 / (1 + np.exp(rank[good][:, None] - rank[~good]))
        slope = (miss.mean(axis=0) @ steps[~good] / (~good).sum() - miss.mean(axis=1) @ steps[good] / good.sum()) + 1e-3 * model.weights
        assert np.abs(slope).max() < 1e-4, most  # the loss over all 129,600 pairs is at its lowest


def test_toxicity_model_learns_from_every_document(spark):
    draw = random.Random(5)
    rows = []
    for i in range(9000):  # made-up words; one text in three is toxic and holds one of 100 stand-ins for insults
        words = [f"w{''.join(draw.choices('abcdefgh', k=4))}" for _ in range(12)]
        rows.append((i, " ".join(words + [f"x{''.join(chr(97 + int(d)) for d in str(draw.randrange(100, 200)))}"] * (i % 3 == 0)), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = []
    for shift in (0, 1_000_000):  # other ids, so that no choice of documents by id could give the same model
        ids = df.withColumn("doc_id", F.col("doc_id") + shift)
        models.append(toxicity.fit_labels(ids.select("doc_id", "text"), ids.select("doc_id", "toxic")))
    assert np.array_equal(models[0].known, models[1].known)
    assert np.allclose(models[0].weights, models[1].weights, atol=1e-3)
    right = df.where((toxicity.score(F.col("text"), models[0]) >= toxicity.TOXIC).cast("int") == F.col("toxic")).count()
    assert right > 8900


def test_texts_without_a_confirmed_id_are_dropped_before_a_shuffle(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
    docs = docs.union(docs.where("doc_id = 10"))
    confirmed = docs.select("doc_id").where("doc_id % 10 = 0").distinct()
    kept = toxicity.perhaps_among(docs, confirmed)
    assert kept.columns == docs.columns
    assert kept.count() < 2100
    assert kept.join(confirmed, "doc_id", "left_semi").count() == 2000  # all 1,999, one of them twice
    assert toxicity.perhaps_among(docs, confirmed.limit(0)).count() == 0


def test_steps_of_the_toxicity_model_shuffle_nothing(spark, tmp_path):
    sets = [([0], 60, 50), ([1], 300, 10), ([0, 1], 20, 15), ([], 620, 0)]
    rows = saved(spark.createDataFrame(sets, "marks array<int>, n long, toxic long").repartition(4), str(tmp_path / "marks"))
    spark.sparkContext.setJobGroup("steps", "fit of a small model")
    try:
        weights, _ = toxicity.fit_weights(rows, 2, 0.1, steps=20)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("steps") for stage in tracker.getJobInfo(job).stageIds]
    assert 20 <= len(stages) <= 25  # one for each step, and those that count the texts
    assert weights[0] > weights[1] >= 0


def test_models_without_labels_reject_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, ""), (1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_ranking.fit(docs, none) is None
    assert docs.where(quality_ranking.score(F.col("text"), None) >= quality_ranking.AT_THRESHOLD).count() == 4
    model = toxicity.fit_labels(docs, none)
    scores = [r[0] for r in docs.select(toxicity.score(F.col("text"), model)).collect()]
    assert len(scores) == 4 and max(scores) < toxicity.TOXIC


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs, labels = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "labels")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
    kept = corpus_pipeline.run(spark, sf0001)
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha256"))
    assert kept.join(texts, "doc_id").where("decoded_sha256 = sha256").count() == kept.count()
    clean = labels.where("quality = 1 AND toxic = 0")
    assert kept.join(clean, "doc_id").count() > 0.7 * clean.count()
