"""Sets of hashed word shingles and their minwise signatures, for batches of texts.

Words are runs of characters other than ASCII white space, with ``A-Z`` in lower case.
A text's shingles are its runs of ``width`` words; a shorter text is one shingle, and a
text without words has none. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.word_cache import is_letter, slices, utf8

_random = np.random.default_rng(20240229)
#: A random number for each byte, and odd multipliers for the places in a word or shingle.
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, STEP))


def hash_words(texts: pa.Array, letters_only: bool = False, beginnings: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of every word, and where each text's words start and end among them.

    With ``letters_only``, words are runs of letters (any byte beyond ASCII counts as
    one). ``beginnings`` asks for more hashes of each word, of its first n bytes.
    """
    flat, ends = utf8(texts)
    text = np.append(flat, np.uint8(0x20))
    letter = is_letter(text)
    word = letter | (text > 0x7F) if letters_only else (text != 0x20) & ((text - np.uint8(9)) > 4)
    text = text | ((letter & (text < 0x61)).astype(np.uint8) << 5)
    edge = np.zeros(len(text), bool)
    edge[0] = True
    np.not_equal(word[1:], word[:-1], out=edge[1:])
    edge[ends] = True  # a word never runs on into the next text
    bounds = np.flatnonzero(edge)
    lengths = np.diff(np.append(bounds, len(text)))
    place = np.arange(len(text)) - np.repeat(bounds, lengths)
    values = BYTES[text] * powers(int(lengths.max()))[place]
    kept = word[bounds]
    hashes = [mix(np.add.reduceat(values, bounds)[kept])]
    hashes += [mix(np.add.reduceat(values * (place < n), bounds)[kept] + np.uint64(n)) for n in beginnings]
    return hashes, np.searchsorted(bounds[kept], ends)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's shingles in order, repeats included, and where each text's start and end."""
    (words,), ends = hash_words(texts)
    counts = np.diff(ends)
    weights = powers(width)
    padded = np.append(words, np.zeros(width, np.uint64))
    runs = sum(padded[j:j + len(words)] * weights[j] for j in range(width)) if len(words) else words
    left = np.repeat(ends[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    whole = left >= width
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        own = words[ends[i]:ends[i + 1]]
        runs[ends[i]] = (own * weights[:len(own)]).sum() + np.uint64(len(own))
        whole[ends[i]] = True
    return mix(runs[whole]), np.concatenate(([0], np.cumsum(np.where(counts >= width, counts - width + 1, counts > 0))))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for part in slices(texts, 2 << 20):
        hashes, ends = shingle_hashes(part, width)
        for start, end in zip(ends[:-1], ends[1:]):
            own = np.sort(hashes[start:end])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


class MinHash:
    """Minima of random universal hashes ``a * x + b`` over a set, in bands of several rows.

    Sets of similarity s agree in all rows of some band with probability
    ``1 - (1 - s ** rows) ** bands``: above 0.99999 at 0.8 for 40 bands of 6 rows.
    """

    def __init__(self, bands: int = 40, rows: int = 6, seed: int = 11):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.a = random.integers(0, 1 << 31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = random.integers(0, 1 << 32, bands * rows).astype(np.uint32)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of minima for each set, none of which is empty."""
        out = np.empty((len(sets), len(self.a)), np.uint32)
        sizes = np.cumsum([len(s) for s in sets])
        start = 0
        while start < len(sets):  # some thousand shingles at a time stay in the processor's cache
            base = sizes[start] - len(sets[start])
            stop = max(start + 1, int(np.searchsorted(sizes, base + 16_384, "right")))
            x = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
            at = np.append(0, sizes[start:stop - 1] - base)
            for k, (a, b) in enumerate(zip(self.a, self.b)):
                out[start:stop, k] = np.minimum.reduceat(x * a + b, at)
            start = stop
        return out

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """A 64-bit key for each set and band; equal keys mean equal minima in that band."""
        grouped = signatures.reshape(len(signatures), self.bands, self.rows).astype(np.uint64)
        keys = (grouped * powers(self.rows)).sum(axis=2) + np.arange(self.bands, dtype=np.uint64)
        return mix(keys).view(np.int64)
