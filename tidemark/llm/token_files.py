"""Flat token files: every document's ids in one run of unsigned integers, with 64-bit offsets.

Documents are written in the order of their ids, one set of files for each part of the
range: ``.ids`` (16-bit integers where the vocabulary allows, else 32-bit), ``.offsets``
(where each document starts, and the end) and ``.docs`` (the documents' ids), all
little-endian and ready to be memory-mapped. The manifest, a small Parquet table, lists
the files that count. A task that is run again writes under a new name, and the files of
a lost attempt are in no manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.word_cache import WordCache, ends_letters, is_letter, slices

MANIFEST = "file string, first_doc long, docs long, ids long, width int"
#: How a document without an id is stored.
NO_ID = -(1 << 63)


def word_ends(text: np.ndarray) -> np.ndarray:
    """Places between words for tokenizers that drop white space: around blanks and before punctuation after a letter."""
    blank = (text == 0x20) | (text == 0x0A)
    return np.flatnonzero(blank[1:] | blank[:-1] | ends_letters(text)) + 1


def lower_ascii(text: np.ndarray) -> np.ndarray:
    """``A-Z`` in lower case, but not before other scripts' bytes, where an accent may join the letter."""
    upper = is_letter(text) & (text < 0x61)
    upper[:-1] &= text[1:] < 0x80
    return text | (upper.astype(np.uint8) << 5)


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and never merges across white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = Tokenizer(self.tokenizer.model)  # lower-case ASCII letters pass every other step unchanged
        self.dtype = "uint16" if self.tokenizer.get_vocab_size() <= 1 << 16 else "uint32"
        self.words = WordCache(self._encode_words, word_ends, self.dtype, lower_ascii)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        plain = [w.isascii() and w.isalpha() for w in words]
        letters = iter(self.model.encode_batch_fast([w for w, own in zip(words, plain) if own], add_special_tokens=False))
        others = iter(self.tokenizer.encode_batch_fast([w for w, own in zip(words, plain) if not own], add_special_tokens=False))
        return [next(letters if own else others).ids for own in plain]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of ids, and the number of ids of each text in them, ``end_id`` after each text."""
        for part in slices(texts):
            ids, counts = self.words.encode(part)
            yield np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_part(rows: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes rows of (id, text) as one set of files and returns its line of the manifest."""
    words, name = tokenizer(definition), uuid.uuid4().hex
    store, path = fs.FileSystem.from_uri(folder)
    docs, lengths, total = [], [], 0
    with store.open_output_stream(f"{path}/{name}.ids") as out:
        for batch in rows:
            docs.append(batch.column(0).fill_null(NO_ID).to_numpy())
            for ids, counts in words.encode(batch.column(1), end_id):
                out.write(ids.astype(f"<u{ids.itemsize}", copy=False))
                lengths.append(counts)
    if not docs:
        store.delete_file(f"{path}/{name}.ids")
        return
    offsets, docs = np.concatenate([[0], *lengths]).cumsum(), np.concatenate(docs)
    for kind, values in (("offsets", offsets), ("docs", docs)):
        with store.open_output_stream(f"{path}/{name}.{kind}") as out:
            out.write(values.astype("<i8", copy=False))
    line = [name, int(docs[0]), len(docs), int(offsets[-1]), np.dtype(words.dtype).itemsize]
    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in line[:4]] + [pa.array([line[4]], pa.int32())],
                                     names=["file", "first_doc", "docs", "ids", "width"])


def write_token_files(df: DataFrame, folder: str, definition: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text and write the ids into ``folder``, in ascending order of ``id_col``.

    ``folder`` must be new and shared by the cluster, ``definition`` is a tokenizer's
    JSON text. A null text counts as empty, so its document holds ``end_id`` alone;
    a document without an id comes first. Rows that share an id are kept, next to
    each other in no set order. Other columns are not read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id")
    parts.mapInArrow(lambda batches: write_part(batches, folder, definition, end_id), MANIFEST) \
         .write.parquet(f"{folder}/manifest")


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file of numbers, memory-mapped where the store is a local or mounted file system."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_part(folder: str, name: str, width: int, base: int, most_ids: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The documents of one set of files, some at a time."""
    store, path = fs.FileSystem.from_uri(folder)
    ids, offsets, docs = (mapped(store, f"{path}/{name}.{kind}", dtype)
                          for kind, dtype in (("ids", f"<u{width}"), ("offsets", "<i8"), ("docs", "<i8")))
    start = 0
    while start < len(docs):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_ids, "right")) - 1)
        ends = offsets[start:stop + 1]
        flat = ids[ends[0]:ends[-1]].astype("<u4")
        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - start, [None, pa.py_buffer((ends - ends[0]) * 4), pa.py_buffer(flat)])
        own = docs[start:stop]
        yield pa.RecordBatch.from_arrays([pa.array(own, mask=own == NO_ID), pa.array(ends[:-1] + base), pa.array(np.diff(ends)), tokens.cast(pa.binary())],
                                         names=["doc_id", "start", "n_tokens", "tokens"])
        start = stop


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. A file's first
    position is the prefix sum of the ids in the files before it, taken over the manifest.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    parts = manifest.withColumn("base", F.coalesce(before, F.lit(0))).repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from read_part(folder, part["file"], part["width"], part["base"])

    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
