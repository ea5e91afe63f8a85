"""Document fingerprints from closed syncmers, with positions, for finding what two texts share.

A run of K characters is an anchor if the smallest of its inner runs of S characters
stands at its start or end. That depends on the run alone, not on what surrounds it, so
a passage has the same anchors in every text, and no stretch of K - S runs is without one.
A fingerprint lists a text's anchors in order, each as a distance from the last and a
hash, so it also tells which parts of two texts are alike.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.shingles import STEP, mix, powers
from tidemark.llm.word_cache import slices

K = 24
S = 8
#: An anchor's hash takes the low bits of a 32-bit number, its distance from the anchor before the rest.
HASH_BITS = 24
#: Bytes of text hashed at once.
AT_ONCE = 1 << 19


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling the runs."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least


def run_sums(letters: np.ndarray, width: int) -> np.ndarray:
    """A polynomial of each run of ``width`` values, put together from those of its halves."""
    if width == 1:
        return letters
    half = width // 2
    left = run_sums(letters, half)
    whole = left[:-half] * powers(half)[-1] + left[half:]
    return whole if width % 2 == 0 else whole[:-1] * STEP + letters[width - 1:]


def run_hashes(letters: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` code points."""
    return mix(run_sums(letters, width)) if len(letters) >= width else np.zeros(0, np.uint64)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts as numbers, spread over 64 bits, and where each text starts and ends."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return mix(letters + np.uint64(1)), np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))


def anchors(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of each text's anchors. A text too short for any is one anchor as a whole, an empty one has none."""
    letters, ends = code_points(texts)
    inner, whole = run_hashes(letters, S), run_hashes(letters, K)
    least = smallest(inner, K - S + 1)[:len(whole)]
    chosen = np.flatnonzero((inner[:len(whole)] == least) | (inner[K - S:K - S + len(whole)] == least)) if len(whole) else np.zeros(0, np.int64)
    first = np.searchsorted(chosen, ends[:-1])
    last = np.maximum(first, np.searchsorted(chosen, ends[1:] - K, "right"))  # runs over a text's end are none of its own
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        at = chosen[first[i]:last[i]]
        if len(at) or start == end:
            yield at - start, whole[at]
        else:
            yield np.zeros(1, np.int64), run_hashes(letters[start:end], end - start)


def written(at: np.ndarray, hashes: np.ndarray) -> str:
    """Anchors as base64 of one 32-bit number each."""
    gaps = np.diff(at, prepend=0)
    numbers = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.uint32) | gaps.astype(np.uint32) << np.uint32(HASH_BITS)
    return base64.b64encode(numbers.astype("<u4")).decode()


def read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a fingerprint's anchors."""
    numbers = np.frombuffer(base64.b64decode(fingerprint), "<u4")
    return np.cumsum(numbers >> np.uint32(HASH_BITS), dtype=np.int64), numbers & np.uint32((1 << HASH_BITS) - 1)


def covered(at: np.ndarray) -> int:
    """How many characters the runs that start at these positions cover."""
    return int(np.minimum(np.diff(at), K).sum()) + K if len(at) else 0


@lru_cache(maxsize=1)
def marks() -> np.ndarray:
    """A mark for every hash, none set."""
    return np.zeros(1 << HASH_BITS, bool)


def held(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the hashes are among the others."""
    marked = marks()
    marked[others] = True
    found = marked[hashes]
    marked[others] = False
    return found


def alike(a: str, b: str) -> float:
    """The share of two texts, by their fingerprints, that lies in runs of characters that both hold."""
    if a == b:
        return 1.0
    (at_a, a_hashes), (at_b, b_hashes) = read(a), read(b)
    shared = covered(at_a[held(a_hashes, b_hashes)]) + covered(at_b[held(b_hashes, a_hashes)])
    return shared / (covered(at_a) + covered(at_b))


def shared_passages(a: str, b: str) -> list[tuple[int, int, int]]:
    """Passages that two fingerprinted texts share: start in a, start in b, and length.

    Anchors that both texts hold once are matched. Matches at one distance from each other
    and within K characters of the last are one passage, which may reach a little further
    at either end.
    """
    (at_a, a_hashes), (at_b, b_hashes) = read(a), read(b)

    def once(at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, first, count = np.unique(hashes, return_index=True, return_counts=True)
        return own[count == 1], at[first[count == 1]]

    (a_hashes, at_a), (b_hashes, at_b) = once(at_a, a_hashes), once(at_b, b_hashes)
    _, i, j = np.intersect1d(a_hashes, b_hashes, assume_unique=True, return_indices=True)
    if not len(i):
        return []
    i, j = at_a[i], at_b[j]
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(j - i) != 0) | (np.diff(i) > K))))
    ends = np.append(new[1:], len(i)) - 1
    return sorted(zip(i[new].tolist(), j[new].tolist(), (i[ends] - i[new] + K).tolist()))


def describe(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    return pa.array([written(*own) for part in slices(texts, AT_ONCE) for own in anchors(part.to_pylist())], pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column. Equal texts have equal ones; that of a null or empty text is empty."""
    return F.arrow_udf(lambda texts: describe(texts), "string")(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprinted texts is the same, from 0 to 1; null counts as the fingerprint of an empty text."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(alike, left.to_pylist(), right.to_pylist()), pa.float64())

    return F.arrow_udf(compare, "double")(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def compared(text: Column, **others: Column) -> Column:
    """Fingerprints and likeness of several texts in one pass over them.

    A struct of ``fingerprint`` and, for each other text by its name, ``<name>_fingerprint``
    and ``near_<name>``, its likeness to the first.
    """
    fields = ["fingerprint string", *(f"{name}_fingerprint string, near_{name} double" for name in others)]

    def compare(own: pa.Array, *rest: pa.Array) -> pa.Array:
        prints = describe(own)
        columns, first = [prints], prints.to_pylist()
        for texts in rest:
            prints = describe(texts)
            columns += [prints, pa.array(map(alike, first, prints.to_pylist()), pa.float64())]
        return pa.StructArray.from_arrays(columns, [field.split()[0] for field in ", ".join(fields).split(", ")])

    return F.arrow_udf(compare, ", ".join(fields))(*(F.coalesce(t, F.lit("")) for t in (text, *others.values())))
