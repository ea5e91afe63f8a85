"""Token ids for batches of text, computed once per distinct word.

Sub-word tokenizers never merge across the space between two words, so a text's ids
are its words' ids in order. Texts are cut before spaces without copying, Arrow finds
the distinct words of a batch, and only words not met lately go through the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: Words held at once, a power of two. Each takes about 25 bytes and its ids.
CACHED_WORDS = 1 << 20
#: A random number for each byte, and an odd multiplier for the places in a word.
BYTES = np.random.default_rng(20240302).integers(0, 1 << 64, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string array without nulls."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``most`` bytes; a longer text is a run of its own."""
    _, ends = utf8(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, none of them 0. No word is empty."""
    flat, ends = utf8(words)
    if not len(flat):
        return np.zeros(0, np.uint64)
    lengths = np.diff(ends)
    place = np.arange(len(flat)) - np.repeat(ends[:-1], lengths)
    keys = np.add.reduceat(BYTES[flat] * np.cumprod(np.full(int(lengths.max()), STEP))[place], ends[:-1])
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(29))) | np.uint64(1)


class WordTable:
    """Where the ids of each word lie in one shared array, by the word's hash.

    A word stands in the first free place from the one that its hash names. The table
    starts anew when half of it is full, so it never takes more than a fixed amount of memory.
    """

    def __init__(self, dtype: np.dtype):
        self.dtype = dtype
        self.clear(1 << 16)

    def clear(self, places: int) -> None:
        self.keys, self.index = np.zeros(places, np.uint64), np.zeros(places, np.int32)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for one that is not there."""
        at = (keys >> np.uint64(20)).astype(np.int64) & (len(self.keys) - 1)
        open_ = np.arange(len(keys))
        while len(open_):
            held = self.keys[at[open_]]
            open_ = open_[(held != keys[open_]) & (held != 0)]
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.index[at], -1)

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """New words, each with as many of ``ids`` as its length."""
        known = len(self.starts) - 1
        self.ids = np.concatenate((self.ids, ids))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        if 2 * (known + len(keys)) > len(self.keys):
            size = 1 << (2 * (known + len(keys))).bit_length()
            held = self.keys != 0
            old_keys, old_index = self.keys[held], self.index[held]
            self.keys, self.index = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._place(old_keys, old_index)
        self._place(keys, np.arange(known, known + len(keys), dtype=np.int32))

    def _place(self, keys: np.ndarray, index: np.ndarray) -> None:
        at = (keys >> np.uint64(20)).astype(np.int64) & (len(self.keys) - 1)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]  # of several words for one place the last gets it
            placed = self.keys[at] == keys
            self.index[at[placed]] = index[placed]
            keys, index, at = keys[~placed], index[~placed], (at[~placed] + 1) & (len(self.keys) - 1)


class WordCache:
    """Encodes whole texts through ``encode_words``, which takes words and returns their ids.

    ``cuts`` takes the UTF-8 bytes of several texts, each ended by the start of the
    next, and returns the places where one word may end and the next begin. The ids
    of the words in order must be those of the text. ``fold``, if given, rewrites
    bytes in ways that change no id, so that fewer words are distinct.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
                 cuts: Callable[[np.ndarray], np.ndarray], dtype: str,
                 fold: Callable[[np.ndarray], np.ndarray] = lambda text: text):
        self.encode_words, self.cuts, self.dtype, self.fold = encode_words, cuts, np.dtype(dtype), fold
        self.known = WordTable(self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        flat, ends = utf8(texts)
        if not len(flat):
            return np.zeros(0, self.dtype), np.zeros(len(texts), np.int64)
        starts_word = np.zeros(len(flat) + 1, bool)
        starts_word[self.cuts(flat)] = True
        starts_word[ends] = True
        bounds = np.flatnonzero(starts_word)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.fold(flat))).dictionary_encode()
        at = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self.known.starts[at]
        each = self.known.starts[at + 1] - starts
        before = np.concatenate(([0], np.cumsum(each)))[np.searchsorted(bounds, ends)]
        return self.known.ids[ragged(starts, each)], np.diff(before)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The number of each distinct word in the table, which learns those that it lacks."""
        keys = word_keys(words)
        found = self.known.find(keys)
        new = np.flatnonzero(found < 0)
        if len(self.known.starts) + len(new) > CACHED_WORDS:
            self.known.clear(1 << 16)
            new = np.arange(len(keys))
        if len(new):
            ids = self.encode_words(words.take(pa.array(new)).to_pylist())
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.known.add(keys[new], np.fromiter(chain.from_iterable(ids), self.dtype, int(lengths.sum())), lengths)
            found = self.known.find(keys)
        return found


def is_letter(text: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters."""
    return ((text | 0x20) - np.uint8(97)) < 26


def ends_letters(text: np.ndarray) -> np.ndarray:
    """Where an ASCII letter is followed by ASCII punctuation other than an apostrophe."""
    after = text[1:]
    mark = (after > 0x20) & (after < 0x7F) & (after != 0x27) & ~is_letter(after) & ((after - np.uint8(48)) > 9)
    return is_letter(text[:-1]) & mark
