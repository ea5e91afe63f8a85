"""Document quality by pairwise ranking.

A document is described by how it is written (capitals, symbols, repeats, word lengths),
not by what it says. A Bradley-Terry model learns from pairs of a preferred and a
rejected document: the chance that one is preferred is the logistic curve of the
difference of their scores. Every preferred document is compared with every rejected one:
Spark sums the documents up by their score, and the sums of two scores stand for all pairs
between them. The threshold between kept and rejected text is a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import saved
from tidemark.llm.shingles import hash_words
from tidemark.llm.whitening import matrix, total
from tidemark.llm.word_cache import is_letter, slices, utf8
from tidemark.session import run_folder

#: Labelled documents that a task sums up at a time; all are used, whatever this is.
EXAMPLES = 4000
#: Steps of the score at which documents are summed up for comparison.
LEVELS = 256
#: The score given to documents right at the threshold.
AT_THRESHOLD = 0.7
#: Each measure is cut at this many quantiles, so that its effect need not be a straight line.
CUTS = 12


def style(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text."""
    return np.concatenate([_style(part) for part in slices(texts, 2 << 20)] or [np.zeros((0, 10))])


def _style(texts: pa.Array) -> np.ndarray:
    flat, ends = utf8(texts)
    letter = is_letter(flat) | (flat > 0x7F)

    def count(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds]).astype(float)

    size, letters = np.maximum(np.diff(ends), 1), np.maximum(count(letter, ends), 1)
    upper = count(is_letter(flat) & (flat < 0x61), ends)
    digits = count((flat - np.uint8(48)) < 10, ends)
    blank = (flat == 0x20) | ((flat - np.uint8(9)) < 5)
    usual = letter | blank | ((flat - np.uint8(48)) < 10) | np.isin(flat, np.frombuffer(b",.'", np.uint8))
    symbols = count(~usual, ends)
    lines = count(flat == 0x0A, ends) + 1
    (words,), bounds = hash_words(texts)
    total = np.maximum(np.diff(bounds), 1)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1])) if len(words) else np.zeros(0, bool)
    order = np.lexsort((words, text))
    own, where = words[order], text[order]
    new = np.append(True, (own[1:] != own[:-1]) | (where[1:] != where[:-1])) if len(own) else np.zeros(0, bool)
    distinct = np.bincount(where[new], minlength=len(texts))
    return np.stack((upper / letters, symbols / size, digits / size, again_share(again, bounds) / total, distinct / total,
                     distinct / np.sqrt(total), size / total, np.log(total), total / lines, letters / size), axis=1)


def again_share(again: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(again)))[bounds])


@dataclass
class Model:
    """Cuts of each measure, a weight for each step over a cut, and the score's scale."""

    cuts: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def steps(self, measures: np.ndarray) -> np.ndarray:
        """For each measure and cut, whether the measure lies above it."""
        return (measures[:, :, None] > self.cuts).reshape(len(measures), -1).astype(np.float32)

    def rank(self, measures: np.ndarray) -> np.ndarray:
        return self.steps(measures) @ self.weights

    def limits(self) -> tuple[float, float]:
        """The lowest and highest rank that any document can have."""
        reached = np.cumsum(self.weights.reshape(self.cuts.shape), axis=1)
        return float(np.minimum(reached.min(axis=1), 0).sum()), float(np.maximum(reached.max(axis=1), 0).sum())

    def score(self, texts: pa.Array) -> np.ndarray:
        rank = self.rank(style(texts))
        z = self.slope * (rank - self.threshold) + np.log(AT_THRESHOLD / (1 - AT_THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def measured(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``x`` for every labelled document: 1 if preferred or 0 if rejected, then its measures."""
    kinds = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("kind")).distinct()
    measures = F.arrow_udf(lambda texts: pa.array(style(texts).tolist(), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", measures(F.coalesce("text", F.lit(""))).alias("measures"))  # measures are short, so these are joined, not texts
    return rows.join(kinds, "doc_id").select(F.concat(F.array("kind"), "measures").alias("x"))


def find_cuts(rows: DataFrame) -> np.ndarray | None:
    """CUTS quantiles of each measure over all ``rows``, where both kinds count alike; None if one is missing.

    Measures are counted by their first ten binary digits.
    """
    kind, value = F.col("kind"), F.col("value")
    unit = F.pow(F.lit(2.0), F.floor(F.log2(value)) - 9)
    counts = (rows.select(F.col("x")[0].alias("kind"), F.posexplode(F.expr("slice(x, 2, size(x) - 1)")).alias("measure", "value"))
              .groupBy("measure", F.coalesce(F.round(value / unit) * unit, F.lit(0.0)).alias("value"))
              .agg(F.sum(kind), F.sum(1 - kind)).collect())
    measure, value, good, poor = np.array(counts, float).reshape(-1, 4).T
    if not good.any() or not poor.any():
        return None
    weights = good * poor[measure == 0].sum() + poor * good[measure == 0].sum()
    shares = np.linspace(0, 1, CUTS + 1)[:-1]
    return np.stack([weighted_quantile(value[measure == m], weights[measure == m], shares) for m in np.unique(measure)])


def fit_ranking(rows: DataFrame, cuts: np.ndarray, decay: float = 1e-3, most: int = 50) -> np.ndarray:
    """Weights under which preferred documents score above rejected ones, by Newton's method.

    The loss is the mean, over all pairs of a preferred and a rejected document, of how
    unlikely the model holds the preference, as a logarithm, plus ``decay`` halves of the
    squared weights. Documents count at the mean score of their level.
    """
    size, examples = cuts.size, EXAMPLES

    def by_level(model: Model, part):
        """The sum of ``part(steps, level)`` over the documents; levels of preferred ones follow those of rejected ones."""
        low, high = model.limits()

        def add(x: np.ndarray) -> np.ndarray:
            out = 0
            for some in np.split(x, range(examples, len(x), examples)):
                steps = model.steps(some[:, 1:])
                level = (steps @ model.weights - low) * (LEVELS / max(high - low, 1e-9))
                out = out + part(steps, np.clip(level.astype(int), 0, LEVELS - 1) + LEVELS * (some[:, 0] > 0))
            return out
        return add

    def sums(steps: np.ndarray, level: np.ndarray) -> np.ndarray:
        order = np.argsort(level, kind="stable")
        found, first = np.unique(level[order], return_index=True)
        out = np.zeros((2 * LEVELS, size + 1), np.int64)
        out[found] = np.add.reduceat(np.insert(steps[order], 0, 1, axis=1), first, axis=0)
        return out

    w, step, least, state = np.zeros(size), np.zeros(size), np.inf, None
    for _ in range(most):
        model = Model(cuts, w + step, 0.0, 1.0)
        found = total(rows, by_level(model, sums), (2, LEVELS, size + 1), "long")
        share = found / found[:, :, 0].sum(axis=1)[:, None, None]
        score = found[:, :, 1:] @ model.weights / np.maximum(found[:, :, 0], 1)
        ahead = score[1][:, None] - score[0]
        loss = share[1, :, 0] @ np.logaddexp(0, -ahead) @ share[0, :, 0] + decay / 2 * model.weights @ model.weights
        if loss > least:  # too far
            step = step / 2
            if np.abs(step).max() < 1e-6:
                break
            continue
        gain, w, least = least - loss, model.weights, loss
        if gain < 1e-7:
            break
        miss = 1 / (1 + np.exp(ahead))
        slope = share[0, :, 1:].T @ (share[1, :, 0] @ miss) - share[1, :, 1:].T @ (miss @ share[0, :, 0]) + decay * w
        bend = miss * (1 - miss)
        weight = np.concatenate((share[1, :, 0] @ bend / found[0, :, 0].sum(), bend @ share[0, :, 0] / found[1, :, 0].sum()))
        own = total(rows, by_level(model, lambda steps, level: (steps * weight[level][:, None]).T @ steps), (size, size))
        between = share[1, :, 1:].T @ bend @ share[0, :, 1:]
        step = -np.linalg.solve(own - between - between.T + decay * np.eye(size), slope)
    return w


def find_threshold(rows: DataFrame, model: Model) -> float:
    """The rank below which as large a share of all ``rows`` lies as was rejected.

    Ranks are counted at 4,096 places, then twice more at as many around the one found.
    The threshold is a trace lower, so that documents that share this very rank are all kept.
    """
    rank = F.arrow_udf(lambda x: pa.array(model.rank(matrix(x)[:, 1:])), "double")
    ranks = rows.select(F.col("x")[0].alias("kind"), rank("x").alias("rank"))
    rejected = 1 - ranks.agg(F.avg("kind")).first()[0]
    low, high = model.limits()
    for _ in range(3):
        unit = max(high - low, 1e-12) / 4096
        place = F.round((F.greatest(F.lit(low), F.least(F.lit(high), "rank")) - low) / unit)
        places, counts = np.array(ranks.groupBy(place).count().collect(), float).T
        found = low + unit * float(weighted_quantile(places, counts, rejected))
        low, high = found - unit, found + unit
    return low


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 preferred, 0 rejected).

    Fitted on every labelled document. The threshold is the quantile of their scores that
    leaves the rejected share below. None when either kind is missing: then nothing can be ranked.
    """
    rows = saved(measured(docs, labels), f"{run_folder(docs.sparkSession, 'quality')}/measures")
    cuts = find_cuts(rows)
    if cuts is None:
        return None
    model = Model(cuts, fit_ranking(rows, cuts), 0.0, 1.0)
    model.threshold = find_threshold(rows, model)
    return model


def weighted_quantile(x: np.ndarray, weights: np.ndarray, share: float | np.ndarray) -> np.ndarray:
    """The quantile at ``share`` of the values ``x``, each repeated as often as its weight says."""
    order = np.argsort(x)
    ends = np.cumsum(weights[order])
    places = np.stack((ends - weights[order], ends - 1), axis=1).ravel()
    return np.interp(share * (ends[-1] - 1), places, np.repeat(x[order], 2))


def score(text: Column, model: Model | None) -> Column:
    """How likely a text is preferred, from 0 to 1; a null text counts as empty. Without a model all are at the threshold."""
    if model is None:
        return F.lit(AT_THRESHOLD)
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(F.coalesce(text, F.lit("")))
