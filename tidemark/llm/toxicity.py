"""Toxic documents, learnt from confirmed examples and unlabelled text.

A document is described by the words, and beginnings of words, that occur in it at all,
so one insult counts as much in a long text as in a short one. A logistic classifier is
fitted by non-negative positive-unlabelled learning: unlabelled text stands for clean
text after the share of toxic documents expected in it is taken off, and the clean part
of the risk is never let below zero. Every document takes part: Spark counts the marks of
all texts, then sums the risk up over them at each step of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import saved
from tidemark.llm.shingles import hash_words
from tidemark.llm.whitening import batch_total
from tidemark.llm.word_cache import slices
from tidemark.session import run_folder

BEGINNINGS = (4, 5, 6)
#: The part of the unlabelled texts with a mark that must be toxic, for the mark to be used.
MOST = 0.6
#: A mark must lower the risk by more than this for each unit of weight.
LEAST = 1e-4
#: The score from which a document counts as toxic.
TOXIC = 0.5
#: Rows, of 64 bits each, that tell tasks at most which ids may be confirmed.
ROWS_OF_BITS = 1 << 18


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values of ``x``, sorted."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def marks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the marks of each distinct word, one row for the words and each length of beginnings,
    and pairs of a text's number and a word's place among them, without repeats."""
    base = 0
    for part in slices(texts, 2 << 20):
        hashes, ends = hash_words(part, letters_only=True, beginnings=BEGINNINGS)
        words = pa.array(hashes[0]).dictionary_encode().indices.to_numpy()
        if len(words):
            one = np.zeros(words.max() + 1, np.int64)
            one[words] = np.arange(len(words))  # a place where each word stands
            text, word = np.divmod(distinct(np.repeat(np.arange(len(part)), np.diff(ends)) * len(one) + words), len(one))
            yield np.stack([h[one] for h in hashes]), text + base, word
        base += len(part)


def mark_counts(docs: DataFrame) -> DataFrame:
    """``mark``, and the number ``n`` of texts that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, text, word in marks(batch.column(0)):
                for own in hashes:
                    found, number = np.unique(own, return_inverse=True)
                    n = np.bincount(distinct(text * len(found) + number[word]) % len(found))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["mark", "n"])

    return docs.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Sorted hashes of marks, their weights, and the score's offset before the logistic curve."""

    known: np.ndarray
    weights: np.ndarray
    offset: float

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, mark) of the known marks in each text, without repeats."""
        found = [np.zeros(0, np.int64)]
        for hashes, text, word in marks(texts) if len(self.known) else ():
            for own in hashes:
                at = np.searchsorted(self.known, own)
                same = (self.known[np.minimum(at, len(self.known) - 1)] == own)[word]
                found.append(distinct(text[same] * len(self.known) + at[word[same]]))
        return np.divmod(distinct(np.concatenate(found)), max(1, len(self.known)))

    def score(self, texts: pa.Array) -> np.ndarray:
        text, mark = self.present(texts)
        total = self.offset + np.bincount(text, self.weights[mark], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and a few others.

    Every task gets a table with one bit set for each id, by its hash. The table has a
    fixed size at most; with very many ids, more of the others pass.
    """
    kind = docs.schema["doc_id"].dataType
    row = F.pmod(F.xxhash64("doc_id"), F.lit(ROWS_OF_BITS))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")
    table = ids.select(F.col("doc_id").cast(kind)).groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    found = docs.select("*", row.alias("own_row"), bit.alias("own_bit")).join(
        F.broadcast(table), F.expr("own_row = row AND own_bit & bits != 0"), "left_semi")
    return found.select(docs.columns)


def choose_marks(docs: DataFrame, toxic: DataFrame, prior: float) -> np.ndarray:
    """The marks whose share among confirmed texts most exceeds that among all, in standard errors.

    Of the texts with a mark, the toxic ones expected among them must be most. A mark in
    so few confirmed texts that no weight could lower the risk by LEAST is left out, so
    their number does not grow with that of the documents.
    """
    p, u = max(1, toxic.count()), max(1, docs.count())
    often = mark_counts(toxic).where((F.col("n") >= 2) & (prior * F.col("n") / p > LEAST)).collect()
    known, c = np.array([r.mark for r in often], np.int64).view(np.uint64), np.array([r.n for r in often], float)
    if not len(known):
        return known
    order = np.argsort(known)
    known, c = known[order], c[order]
    blank = Model(known, np.zeros(len(known)), 0.0)
    n = batch_total(docs.select(F.coalesce("text", F.lit(""))),
                    lambda batch: np.bincount(blank.present(batch.column(0))[1], minlength=len(known)), (len(known),), "long")
    share, rest = c / p, (n + 1) / (u + 1)
    return known[((share - rest) / np.sqrt(rest / p) > 3) & (prior * share >= MOST * n / u)]


def described(docs: DataFrame, confirmed: DataFrame, known: np.ndarray) -> DataFrame:
    """Each set of known ``marks`` that texts have, with the number of texts ``n`` that have it and of confirmed ones ``toxic``."""
    blank = Model(known, np.zeros(len(known)), 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, mark = blank.present(batch.column(1))
            ends = np.searchsorted(text, np.arange(len(batch) + 1))
            sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(mark, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "marks"])

    own = docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, marks array<int>")
    return (own.join(confirmed.withColumn("confirmed", F.lit(1)), "doc_id", "left")
            .groupBy("marks").agg(F.count("*").alias("n"), F.count("confirmed").alias("toxic")))


def fit_weights(rows: DataFrame, size: int, prior: float, steps: int = 150, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic classifier under the non-negative risk estimate.

    ``rows`` are as from ``described``, with marks below ``size``; each step sums up all of
    them. The risk is ``prior`` times the confirmed texts' loss as toxic, plus the unlabelled
    texts' loss as clean less ``prior`` times the confirmed texts' loss as clean. Where
    that difference is negative, the model has begun to learn the unlabelled texts by
    heart, and the step goes against it instead. No weight is below zero, and a mark
    that would lower the risk by less than LEAST for each unit of weight gets none:
    words that only share texts with insults explain nothing more.
    """
    u, p = rows.agg(F.sum("n"), F.sum("toxic")).first()

    def risk(w: np.ndarray, b: float):
        """The clean part of the risk, then the slopes of the clean and the toxic part for each weight and the offset."""
        def part(batch: pa.RecordBatch) -> np.ndarray:
            sets, unlabelled, positive = batch.column(0), batch.column(1).to_numpy() / u, prior * batch.column(2).to_numpy() / p
            mark, row = sets.flatten().to_numpy(), np.repeat(np.arange(len(batch)), sets.value_lengths().to_numpy())
            on = b + np.bincount(row, w[mark], len(batch))
            chance = 1 / (1 + np.exp(-on))
            slopes = [np.append(np.bincount(mark, miss[row], size), miss.sum())
                      for miss in ((unlabelled - positive) * chance, positive * (chance - 1))]
            return np.concatenate(([(unlabelled - positive) @ np.logaddexp(0, on)], *slopes))
        return np.split(batch_total(rows, part, (2 * size + 3,), few=True), [1, size + 2])

    w, b = np.zeros(size), np.log(prior / (1 - prior))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        clean, as_clean, as_toxic = risk(w, b)
        slope = as_toxic + as_clean if clean[0] >= 0 else -as_clean
        slope[:-1] += LEAST
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, b = np.maximum(0, w - move[:-1]), b - move[-1]
    return w, float(b)


def fit(docs: DataFrame, confirmed: DataFrame, prior: float) -> Model:
    """A model from ``docs`` (doc_id, text), the ids of ``confirmed`` toxic ones and the share expected in ``docs``.

    Fitted on every document. Without any confirmed text, every document scores 0.5 times the prior.
    """
    confirmed = confirmed.select("doc_id").distinct()
    prior = min(max(prior, 1e-3), 0.5)
    toxic = perhaps_among(docs, confirmed).join(confirmed, "doc_id", "left_semi")  # so that hardly any other texts are shuffled
    known = choose_marks(docs, toxic, prior)
    if not len(known):
        return Model(known, np.zeros(0), float(np.log(prior / (2 - prior))))
    rows = saved(described(docs, confirmed, known), f"{run_folder(docs.sparkSession, 'toxicity')}/marks")
    return Model(known, *fit_weights(rows, len(known), prior))


def fit_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``labels`` (doc_id, toxic): the toxic ones are confirmed, their share among labels is expected in ``docs``."""
    share = labels.agg(F.avg("toxic")).first()[0]
    return fit(docs, labels.where("toxic = 1"), share or 0.0)


def score(text: Column, model: Model) -> Column:
    """How likely a text is toxic, from 0 to 1. A null or empty text has no marks and gets the lowest score."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(F.coalesce(text, F.lit("")))
