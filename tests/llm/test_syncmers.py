"""Fingerprints of texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import syncmers
from tidemark.llm.syncmers import K, S


def prints(*texts):
    return [syncmers.written(*own) for own in syncmers.anchors(list(texts))]


def babble(draw, n):
    return "".join(draw.choices("abcdefghij klmnopé漢🙂", k=n))


def test_anchors_have_their_smallest_run_at_an_edge():
    draw = random.Random(1)
    texts = [babble(draw, n) for n in (0, 1, K - 1, K, K + 5, 700, 3000)] + ["a" * 200]
    for text, (at, _) in zip(texts, syncmers.anchors(texts)):
        letters, _ = syncmers.code_points([text])
        inner = syncmers.run_hashes(letters, S)
        want = [i for i in range(len(text) - K + 1) if min(inner[i:i + K - S + 1]) in (inner[i], inner[i + K - S])]
        assert at.tolist() == (want or [0] * min(1, len(text)))
        assert len(text) < 2 * K or max(np.diff([-1, *at, len(text) - K + 1])) <= K - S  # no long stretch without one


def test_likeness_and_shared_passages():
    draw = random.Random(2)
    own, other, passage = babble(draw, 2000), babble(draw, 3000), babble(draw, 900)
    a, b, c, nothing, half = prints(own + passage, other + passage + own[:50], other, "", own + passage[:450] + other[:450])
    assert syncmers.alike(a, a) == syncmers.alike(nothing, nothing) == 1 and syncmers.alike(a, nothing) == 0
    assert syncmers.alike(a, c) == 0 and 0.8 < syncmers.alike(a, half) < 0.9 and syncmers.alike(a, b) == syncmers.alike(b, a)
    (start_b, start_a, length), = [s for s in syncmers.shared_passages(b, a) if s[2] > 100]
    assert 3000 <= start_b <= 3000 + K and start_b - start_a == 1000 and 900 - 2 * K <= length <= 900
    assert syncmers.shared_passages(a, nothing) == []


def test_columns_with_odd_texts(spark):
    draw = random.Random(3)
    long = babble(draw, 300_000)
    rows = [(1, None), (2, ""), (3, "x"), (4, long), (5, long), (6, long[1000:]), (7, "x" * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", syncmers.fingerprint(F.col("text")))
    found = {r.doc_id: r.print for r in df.collect()}
    assert found[1] == found[2] == "" and found[4] == found[5] and len(set(found.values())) == 5
    pairs = spark.createDataFrame([(found[4], found[6]), (None, ""), (found[3], None)], "a string, b string")
    close, same, none = (r[0] for r in pairs.select(syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert close > 0.99 and same == 1 and none == 0
    both = spark.createDataFrame([(long, None), (None, None)], "a string, b string").select(syncmers.compared(F.col("a"), other=F.col("b")).alias("both"))
    assert [tuple(r) for r in both.select("both.*").collect()] == [(found[4], "", 0.0), ("", "", 1.0)]
