"""Cleans a corpus for language-model training, stage by stage.

Every stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last returns token ids and a digest of what they decode to. Labels and benchmark passages come
from the tables ``labels`` and ``benchmark`` in the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontamination, minhash_dedup, quality_ranking, toxicity
from tidemark.llm.components import saved
from tidemark.llm.corpus import documents
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts stay; without labels, all do."""
    model = toxicity.fit_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.TOXIC)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model puts at or above its threshold; all, where labels are of one kind only."""
    model = quality_ranking.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_ranking.score(F.col("text"), model) >= quality_ranking.AT_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose sets of five-word shingles are at least 80 % alike.

    Documents without an id, or without words, stay. Rows that share an id stay or go together.
    """
    groups = minhash_dedup.near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where("id <> component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage, whole or slightly edited. Each row goes by its own text, not its id."""
    return decontamination.uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the text's byte-level BPE ids as ``token_ids``, their number ``n_tokens``, and ``decoded_sha256`` of the text decoded from them."""
    tokens = byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("both")).select(
        "doc_id", F.col("both.ids").alias("token_ids"), F.size("both.ids").alias("n_tokens"), F.sha2("both.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet to the shared folder and read again by the next."""
    folder, docs = run_folder(spark, "corpus"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
