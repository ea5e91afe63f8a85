"""Benchmark passages inside documents, found by shared q-grams and banded alignment.

A passage of m characters that occurs with at most k edits shares at least
``m + 1 - q * (k + 1)`` of its q-grams with the place, all on diagonals at most k apart.
Shared q-grams are therefore counted in overlapping bands of diagonals, and only bands
that reach the bound are aligned. Texts are compared in lower case (``A-Z``) with runs of
white space as one space; characters are counted as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_cache import is_letter, ragged, slices, utf8

Q = 8
#: Edits allowed for each character of a passage.
EDITS = 0.08
#: Bytes of passages searched for in one pass over the documents.
PASS_BYTES = 8 << 20
#: Pairs of a document's q-gram and a passage that has it, held at once.
HITS = 1 << 21
#: Bytes of text that are aligned with passages at once.
ALIGNED = 1 << 20
#: Stands for characters before and after a text.
OUTSIDE = np.int16(-1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts as they are compared."""
    flat, ends = utf8(texts)
    blank = (flat == 0x20) | ((flat - np.uint8(9)) < 5)
    text = np.where(blank, np.uint8(0x20), flat | ((is_letter(flat) & (flat < 0x61)).astype(np.uint8) << 5))
    keep = np.ones(len(flat), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[ends[:-1][np.diff(ends) > 0]] = True
    return text[keep], np.concatenate(([0], np.cumsum(keep)))[ends]


def grams(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on, as one integer."""
    whole = np.ascontiguousarray(text)
    return np.ndarray((max(0, len(whole) - Q + 1),), "<u8", whole, strides=(1,)).copy() if len(whole) >= Q else np.zeros(0, "<u8")


def align(passages: np.ndarray, lengths: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a piece of its text, and where that piece ends.

    Passages and texts are rows; a passage ends at its length. Only diagonals 0 to
    ``width`` count: byte i of a passage lies at i to i + width.
    """
    place = np.arange(width + 1, dtype=np.int32)
    size = passages.shape[1]
    padded = np.pad(texts, ((0, 0), (0, max(0, size + width + 1 - texts.shape[1]))), constant_values=OUTSIDE)
    row = np.zeros((len(passages), width + 1), np.int32)
    for i in range(size):
        step = row + (padded[:, i:i + width + 1] != passages[:, i:i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        row = np.where((i < lengths)[:, None], np.minimum.accumulate(step - place, axis=1) + place, row)
    end = row.argmin(axis=1)
    return row.min(axis=1), np.minimum(texts.shape[1], lengths + end)


class Passages:
    """An index of passages by their q-grams."""

    def __init__(self, texts: list[str]):
        flat, ends = normal(pa.array(texts, pa.string()))
        self.texts = [flat[s:e] for s, e in zip(ends[:-1], ends[1:])]
        sizes = np.diff(ends)
        self.budget = np.minimum((sizes * EDITS).astype(int), sizes // Q - 1)  # below zero: too short to search for inside a text
        self.bound = sizes + 1 - Q * (self.budget + 1)
        codes = [grams(t) for t in self.texts]
        every = np.concatenate(codes) if codes else np.zeros(0, "<u8")
        order = np.argsort(every, kind="stable")
        self.codes, self.starts, self.counts = np.unique(every[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.offset = np.concatenate([np.arange(len(c)) for c in codes] or [[]]).astype(int)[order]
        self.short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < Q)):
            self.short.setdefault(self.texts[i].tobytes().strip(), []).append(int(i))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.codes * SPREAD >> np.uint64(42)] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of every place found."""
        base = 0
        for part in slices(texts, 2 << 20):
            flat, ends = normal(part)
            for text, *place in self._find(flat, ends):
                yield base + text, *place
            for text in np.flatnonzero(np.diff(ends) < Q + 2) if self.short else ():
                whole = flat[ends[text]:ends[text + 1]].tobytes()
                start = len(whole) - len(whole.lstrip())
                for i in self.short.get(whole.strip(), ()):
                    yield base + int(text), i, start, start + len(whole.strip()), 0
            base += len(part)

    def _bands(self, at: np.ndarray, entry: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """Text, passage and band of diagonals of each hit, as one number; a band holds two steps of diagonals, so each hit is in two."""
        each = self.counts[entry]
        hits = ragged(self.starts[entry], each)
        at, item = np.repeat(at, each), self.item[hits]
        text = np.searchsorted(ends, at, "right") - 1
        band = (at - self.offset[hits] + size) // np.maximum(self.budget[item] + 1, 1)
        keys = (text * len(self.texts) + item) << 32 | band
        return np.concatenate((keys, keys - 1))

    def _find(self, flat: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        codes = grams(flat)
        at = np.flatnonzero(self.maybe[codes * SPREAD >> np.uint64(42)])
        if not len(at):
            return
        entry = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[entry] == codes[at]
        at, entry = at[same], entry[same]
        if not len(at):
            return
        bands, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        pieces = np.cumsum(self.counts[entry]) // HITS
        for piece in np.unique(pieces):
            own = pieces == piece
            keys = self._bands(at[own], entry[own], ends, len(flat))
            bands, place = np.unique(np.concatenate((bands, keys)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, np.ones(len(keys), np.int64)))).astype(np.int64)
            item, text = (bands >> 32) % len(self.texts), (bands >> 32) // len(self.texts)
            enough = (counts >= self.bound[item]) & (self.budget[item] >= 0)
            keep = enough | (text == text.max(initial=0))  # only the last text may get more hits
            bands, counts, item, text, enough = bands[keep], counts[keep], item[keep], text[keep], enough[keep]
        found = set()
        for t, i, first, place, edits, end in self._aligned(flat, ends, text[enough], item[enough], bands[enough] & 0xFFFFFFFF):
            budget, passage, begin, stop = int(self.budget[i]), self.texts[i], int(ends[t]), int(ends[t + 1])
            back = np.concatenate((np.full(budget, OUTSIDE), place[:end][::-1]))
            (_,), (size,) = align(passage[None, ::-1], np.array([len(passage)]), back[None], 2 * budget)
            start, end = max(first + end - (int(size) - budget) - begin, 0), min(first + end, stop) - begin
            if (t, i, start) not in found:
                found.add((t, i, start))
                yield t, i, start, end, edits

    def _aligned(self, flat: np.ndarray, ends: np.ndarray, text: np.ndarray, item: np.ndarray, band: np.ndarray) -> Iterator[tuple]:
        """The candidates within their budget of edits: text, passage, where the aligned piece begins, its bytes, edits and end.

        Candidates are aligned together, so that thousands of passages with a phrase in
        common cost little more than one.
        """
        budgets = self.budget[item]
        for budget in np.unique(budgets):
            same = np.flatnonzero(budgets == budget)
            same = same[np.argsort([len(self.texts[i]) for i in item[same]], kind="stable")]
            while len(same):
                room = ALIGNED // (len(self.texts[item[same[-1]]]) + 5 * budget + 2)
                own, same = same[-max(1, room):], same[:-max(1, room)]  # the longest first
                passages = [self.texts[i] for i in item[own]]
                lengths = np.array([len(p) for p in passages])
                letters = np.stack([np.pad(p, (0, lengths.max() - len(p))) for p in passages])
                first = band[own] * (budget + 1) - len(flat) - budget  # edits at the edges may lie outside the band
                at = first[:, None] + np.arange(lengths.max() + 5 * budget + 2)
                inside = (at >= ends[text[own], None]) & (at < ends[text[own] + 1, None])
                places = np.where(inside, flat[np.clip(at, 0, len(flat) - 1)], OUTSIDE)
                edits, stops = align(letters, lengths, places, 4 * int(budget) + 1)
                for n in np.flatnonzero(edits <= budget):
                    yield int(text[own[n]]), int(item[own[n]]), int(first[n]), places[n], int(edits[n]), int(stops[n])


def indexed(benchmark: DataFrame) -> Iterator[tuple[list, Passages]]:
    """The items' ids and an index of their texts, for each pass over the documents."""
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id").collect()
        yield [row.item_id for row in chosen], Passages([row.text for row in chosen])


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text holds no passage that ``contaminated`` finds, whatever their ids."""
    def clean(passages: Passages) -> Column:
        def search(texts: pa.Array) -> pa.Array:
            out = np.ones(len(texts), bool)
            out[[text for text, *_ in passages.find(texts)]] = False
            return pa.array(out)

        return F.arrow_udf(search, "boolean")(F.coalesce("text", F.lit("")))

    for _, passages in indexed(benchmark):
        docs = docs.where(clean(passages))
    return docs


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where passages of ``benchmark`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` in the compared text, and
    ``edits``. A passage may differ in EDITS of its characters. One below Q bytes says too
    little to be looked for inside other text; it matches documents that hold nothing else.
    Null or empty passages and null texts match nothing. Repeated rows are reported each.
    The passages are searched for in passes of about PASS_BYTES, each of which reads
    all documents.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = benchmark.schema["item_id"].dataType
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def search(names: list, passages: Passages) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(passages.find(batch.column(1)))
                text, item, *place = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array([names[i] for i in item], item_type),
                     *(pa.array(column, pa.int64()) for column in place)], names=["doc_id", "item_id", "start", "end", "edits"])

        item_type = pa.int64() if own.typeName() == "long" else pa.int32() if own.typeName() == "integer" else pa.string()
        return texts.mapInArrow(find, f"doc_id {kind}, item_id {own.simpleString()}, start long, end long, edits long")

    return reduce(DataFrame.union, starmap(search, indexed(benchmark)))
