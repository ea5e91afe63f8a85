"""Token codecs and token files against the tokenizer libraries, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, token_files
from tidemark.session import run_folder

LETTERS = list("aàbéHIK 'stЅ12３ \n\t\r\x1c\x1f\x85\xa0 　ñ漢字🎉.,!$%<|≯̸̱́̇ΣΑİ") + [
    "<|endoftext|>", " the", " ", "  ", "'ll"]


def odd_texts(n=3000):
    draw = random.Random(3)
    return ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(n)] + ["", "a" * 3000, "!?" * 2000]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def definition():
    with open(byte_bpe.vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_byte_bpe_equals_the_rank_encoder(tokens):
    texts, codec = odd_texts(), byte_bpe.ByteBpe(tokens)
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encoder.encode_ordinary(t) for t in texts]
    assert codec.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_columns_take_nulls_and_keep_other_columns(spark, tokens):
    df = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, ids string")
    out = df.withColumn("token_ids", byte_bpe.encode(F.col("text"), tokens)).withColumn("back", byte_bpe.decode(F.col("token_ids"), tokens))
    rows = {r.doc_id: r for r in out.collect()}
    assert bytes(rows[1].back) == b"Hello there" and rows[1].ids == "x"
    assert rows[2].token_ids == rows[3].token_ids == [] and bytes(rows[2].back) == b""
    assert df.limit(0).withColumn("t", byte_bpe.encode(F.col("text"), tokens)).count() == 0


def test_token_files_hold_what_the_library_encodes(spark, definition):
    texts = dict(enumerate(odd_texts(400))) | {-5: None, 10 ** 12: "last one"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    folder = run_folder(spark, "test_token_files")
    token_files.write_token_files(df, folder, definition, end_id=2)
    library, start = Tokenizer.from_str(definition), 0
    library.encode_special_tokens = True
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_nothing_and_of_rows_without_an_id(spark, definition):
    for rows, want in (([], []), ([(None, "a"), (4, "a"), (4, "a")], [None, 4, 4])):
        folder = run_folder(spark, "test_token_files")
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, definition, end_id=2)
        assert [r.doc_id for r in token_files.read_token_files(spark, folder).orderBy("start").collect()] == want
