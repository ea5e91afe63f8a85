"""Byte-level BPE through sentencepiece: encode texts to token ids and decode them back.

A vocabulary of byte strings with merge ranks is written out as a sentencepiece BPE
model: every byte becomes one letter, every token a piece scored by its negative rank,
and nothing is normalised. Sentencepiece then merges the best-ranked pair first, as
rank-based byte-level encoders do. Texts are first split by the vocabulary's pattern,
and each match is encoded by itself. No special tokens are made or recognised.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.word_cache import WordCache, ends_letters, ragged, slices

#: How the texts behind these rank files are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def as_letters(token: bytes) -> str:
    """Each byte as the character with its code; the byte 0, which ends strings, as the one after them."""
    return token.decode("latin-1").replace("\0", "\u0100")


def piece_model(tokens: list[bytes]) -> bytes:
    """The tokens as a serialised sentencepiece BPE model; the id of a piece is its rank.

    Written in the protocol buffer wire format: field 1 of the model holds a piece
    (1 text, 2 score, 3 type), field 2 the trainer's settings (3 model type, 2 for BPE),
    field 3 the normaliser's (1 name, then three switches for changes to white space).
    """
    def field(number: int, body: bytes) -> bytes:
        size, n = b"", len(body)
        while n > 127:
            size, n = size + bytes([n & 127 | 128]), n >> 7
        return bytes([number << 3 | 2]) + size + bytes([n]) + body

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    normal, unknown = 1, 2
    pieces = [piece(as_letters(t), -rank, normal) for rank, t in enumerate(tokens)]
    pieces.append(piece("<unk>", 0, unknown))
    return b"".join(pieces) + field(2, b"\x18\x02") + field(3, field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places where the split pattern always starts a new match.

    These are spaces before a character that is not white space, and punctuation after
    a letter. Bytes 0xC2 and 0xE1 to 0xE3 may begin other white space, so no cut is
    made at a space before those.
    """
    cut = ends_letters(text)
    cut[:-1] |= (text[1:-1] == 0x20) & (text[2:] > 0x20) & (text[2:] != 0xC2) & ((text[2:] - np.uint8(0xE1)) > 2)
    return np.flatnonzero(cut) + 1


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, regex.compile(pattern)
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))
        self.words = WordCache(self._encode_words, word_starts, "int32")
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """A match that is a token as a whole is that token; others are merged."""
        split = [(w,) if w.removeprefix(" ").isalpha() else self.pattern.findall(w) for w in words]
        matches = [m.encode() for own in split for m in own]
        merged = self.pieces.encode([as_letters(m) for m in matches], num_threads=1)
        ids = iter([ids if (rank := self.rank.get(m)) is None else (rank,) for m, ids in zip(matches, merged)])
        return [next(ids) if len(own) == 1 else [i for _ in own for i in next(ids)] for own in split]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        parts = [self.words.encode(part) for part in slices(texts)]
        return lists([ids for ids, _ in parts], [n for _, n in parts], pa.int32())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        at = ids.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(self.lengths[at])))[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        text = self.flat[ragged(self.starts[at], self.lengths[at])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(text)])


def lists(values: list[np.ndarray], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list array from the rows' values one after the other and their number in each row."""
    offsets = np.concatenate([[0], *counts]).cumsum().astype("int32")
    flat = np.concatenate(values) if values else np.zeros(0, "int32")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, kind))


@lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(list(tokens), pattern)


def encode(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text column, an array of integers; none for a null or empty text.

    ``tokens`` is the vocabulary by rank and must hold all 256 single bytes.
    """
    vocabulary = tuple(tokens)
    ids = F.arrow_udf(lambda texts: codec(vocabulary, pattern).encode(texts), "array<int>")
    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of token ids stands for; empty for a null list. The inverse of ``encode``."""
    vocabulary = tuple(tokens)
    text = F.arrow_udf(lambda rows: codec(vocabulary, pattern).decode(rows).cast(pa.binary()), "binary")
    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` as ``encode`` gives them and ``decoded``, the bytes that ``decode`` makes of them, in one pass."""
    vocabulary = tuple(tokens)

    def both(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary, pattern)
        ids = own.encode(texts)
        return pa.StructArray.from_arrays([ids, own.decode(ids).cast(pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded binary")(F.coalesce(text, F.lit("")))
