"""License notices, file headers and whole license texts inside documents, retrieved by MinHash over text windows.

Documents are read through overlapping windows at least twice as long as a template, so
that every template lies whole in one of them. A window and a template that it holds have
a similarity of about 0.2 or more, and of HASHES bands of one minimum each, one agrees with
a probability of ``1 - 0.8 ** HASHES``, above 0.9998. Each template so retrieved is then
compared shingle by shingle with the window.

Words are runs of letters and digits: punctuation and comment marks around or between
them do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import MinHash, hash_words, shingle_hashes, shingle_sets
from tidemark.llm.word_cache import is_letter, slices, utf8

WIDTH, HASHES = 5, 40
HASH = MinHash(bands=HASHES, rows=1, seed=23)
#: Whole license texts and the headers put above source files, each named by its SPDX identifier.
TEMPLATES = Path(__file__).with_name("licenses")

_bytes = np.arange(256, dtype=np.uint8)
#: Every byte, with a blank for ASCII characters other than letters and digits.
BARE = np.where(is_letter(_bytes) | ((_bytes - np.uint8(48)) < 10) | (_bytes > 0x7F), _bytes, np.uint8(0x20))

#: Short notices as they are put above a work, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def read_templates(folder: str | Path = TEMPLATES) -> list[tuple[str, str]]:
    """Identifier and text of every ``<identifier>.txt`` in a folder and the folders below it."""
    return [(path.stem, path.read_text("utf-8")) for path in sorted(Path(folder).rglob("*.txt"))]


def bare(texts: pa.Array) -> pa.Array:
    """The texts with blanks for punctuation: ASCII's, and the marks in U+0080 to U+00BF and U+2000 to U+203F."""
    flat, ends = utf8(texts)
    flat = BARE[flat]
    latin, general = np.flatnonzero(flat == 0xC2), np.flatnonzero(flat == 0xE2)
    general = general[flat[general + 1] == 0x80]
    flat[np.concatenate((latin, latin + 1, general, general + 1, general + 2))] = 0x20
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(ends)), pa.py_buffer(flat))


class Templates:
    """Templates with shingles of one width, given as (identifier, sorted distinct shingles)."""

    def __init__(self, width: int, own: list[tuple[str, np.ndarray]]):
        self.width, self.names, self.sets = width, *map(list, zip(*own))
        self.minima = HASH.signatures(self.sets)
        self.lengths: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.sets):
            self.lengths.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(i)

    def find(self, texts: pa.Array, contained: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(text, template, first word of the window, which of the template's shingles it holds) of each template retrieved and confirmed."""
        hashes, ends = shingle_hashes(texts, self.width)
        if not len(hashes):
            return
        for template in self.lengths.get(1, []):  # a single shingle is looked up as it is
            at = np.flatnonzero(hashes == self.sets[template][0])
            found, first = np.unique(np.searchsorted(ends, at, "right") - 1, return_index=True)
            for t, start in zip(found, at[first]):
                yield int(t), template, int(start - ends[t]), np.ones(1, bool)
        for length, template, t, start in self.retrieve(hashes, ends):
            held = np.isin(self.sets[template], hashes[start:min(start + 2 * length, ends[t + 1])])
            if held.mean() >= contained:
                yield int(t), template, int(start - ends[t]), held

    def retrieve(self, hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(length, template, text, first shingle) of each window of two blocks that shares a minimum with a template of its length."""
        levels, before, size = [], ends, 1
        for length in sorted(self.lengths.keys() - {1}):
            counts = -(-np.diff(ends) // length)
            bounds = np.concatenate(([0], np.cumsum(counts)))
            text = np.repeat(np.arange(len(counts)), counts)
            block = np.arange(len(text)) - bounds[text]
            follows = np.append(text[1:] == text[:-1], False)  # the next block is in the same text
            levels.append((length, before[text] + block * (length // size), follows, np.zeros((len(self.lengths[length]), len(text)), bool), text, ends[text] + block * length))
            before, size = bounds, length
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(HASH.a, HASH.b)):
            least = short * a + b
            for length, starts, follows, retrieved, _, _ in levels:  # longer blocks are made of shorter ones
                least = np.minimum.reduceat(least, starts)
                window = np.where(follows, np.minimum(least, np.append(least[1:], least[-1])), least)
                for row, template in zip(retrieved, self.lengths[length]):
                    row |= window == self.minima[template, k]
        for length, _, _, retrieved, text, first in levels:
            for row, block in zip(*np.nonzero(retrieved)):
                yield length, self.lengths[length][row], text[block], first[block]


def index(notices: list[tuple[str, str]]) -> list[Templates]:
    """Templates by shingle width; one shorter than WIDTH words is a single shingle of its own width."""
    groups: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, text in notices:
        words = bare(pa.array([text]))
        width = min(WIDTH, int(hash_words(words)[1][-1]))
        if width:
            groups.setdefault(width, []).append((name, next(shingle_sets(words, width))))
    return [Templates(width, own) for width, own in groups.items()]


def mistaken(held: np.ndarray, own: np.ndarray, other_held: np.ndarray, other: np.ndarray) -> bool:
    """Whether a template was found only for the wording that it shares with another one found.

    Licenses of one family differ in a clause or a version number. Of two that are found,
    one is mistaken where the document lacks most of what it alone says, and has more of
    what the other alone says. A template that is all part of the other says nothing alone.
    """
    alone, other_alone = held[~np.isin(own, other)], other_held[~np.isin(other, own)]
    share, other_share = (float(part.mean()) if len(part) else 0.0 for part in (alone, other_alone))
    return share < min(0.5, other_share)


def licensed(docs: DataFrame, notices: list[tuple[str, str]] | None = None, contained: float = 0.8) -> DataFrame:
    """Licenses in ``docs`` (doc_id, text): ``doc_id``, ``license_id``, ``first_word``, ``contained``.

    ``notices`` are templates as (identifier, text); by default NOTICES and all in TEMPLATES.
    A template is found where one window holds at least ``contained`` of its shingles of
    WIDTH words, unless another one fits the same wording better. Each identifier is
    reported once for a document, at its fullest and then first window, which starts at
    ``first_word``. Documents without licenses, null texts and empty ones have no rows;
    repeated rows are reported each.
    """
    groups, kind = index(NOTICES + read_templates() if notices is None else notices), docs.schema["doc_id"].dataType.simpleString()

    def licenses_of(found: dict[tuple[int, int], tuple[float, int, np.ndarray]]) -> dict[str, tuple[float, int]]:
        best: dict[str, tuple[float, int]] = {}
        for (group, i), (share, word, held) in found.items():
            names, sets = groups[group].names, groups[group].sets
            if not any(g == group and names[j] != names[i] and mistaken(held, sets[i], other[2], sets[j]) for (g, j), other in found.items()):
                best[names[i]] = max(best.get(names[i], (0.0, 0)), (share, word))
        return best

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, rows = 0, []
            for part in slices(batch.column(1), 2 << 20):
                words, found = bare(part), {}
                for group, templates in enumerate(groups):
                    for text, template, word, held in templates.find(words, contained):
                        own, share = found.setdefault(text, {}), float(held.mean())
                        if (group, template) not in own or (share, -word) > own[group, template][:2]:
                            own[group, template] = share, -word, held
                rows += [(base + text, name, -word, share) for text, own in found.items() for name, (share, word) in licenses_of(own).items()]
                base += len(part)
            text, name, word, share = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text, pa.int64())), pa.array(name, pa.string()), pa.array(word, pa.int64()), pa.array(share, pa.float64())],
                names=["doc_id", "license_id", "first_word", "contained"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, license_id string, first_word long, contained double")
