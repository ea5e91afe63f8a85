"""Jobs that apply the operators to a folder of ``<table>.parquet`` files.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Tokenizer files are read
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, decontamination, labelled, license_scan, minhash_dedup, quality_ranking, sharding,
                          token_files, toxicity, vector_dedup, web_archive, whitening)
from tidemark.llm.corpus import documents
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

#: The id that ends every document in token files.
END_ID = 2


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode the ids again."""
    tokens = byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    docs = documents(spark, data_dir)
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("both")).select("doc_id", "both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's word-level BPE ids to flat token files, then read each document back from them."""
    with open(byte_bpe.vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), folder, definition, END_ID)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model that saw no label of the held-out quarter."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = quality_ranking.fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_ranking.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality_ranking.AT_THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read its capture back from them."""
    folder = run_folder(spark, "web_archive")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_captures(spark, folder).select(
        "page_id", "response.payload_bytes", "response.payload_digest",
        F.col("response.kind").alias("record_type"), F.col("revisits").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80 % alike, and keep the first of each group."""
    groups = minhash_dedup.near_duplicates(documents(spark, data_dir), width=2, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that saw no label of the held-out fifth."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = labelled.fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_labels(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label whose cosine is at least 0.93, and keep the first of each group."""
    groups = vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.licensed(documents(spark, data_dir))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark passages, whole or slightly edited."""
    return decontamination.contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight leading principal components of all, in steps of 1/1024."""
    x = whitening.quantised(F.col("embedding"), steps=1024, offset=100_000)
    return whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", x.alias("x")), components=8).withColumnRenamed("id", "vec_id")
