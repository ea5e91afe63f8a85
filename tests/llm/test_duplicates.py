"""Near duplicates and components against brute force, on rows made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from tidemark.llm import minhash_dedup, vector_dedup
from tidemark.llm.components import connected_components


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    draw = random.Random(1)
    names = list(range(300))
    draw.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(100)] + [(names[150], names[i]) for i in range(151, 220)] + [(5, 5), (None, 3)] * 2
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = groups(names, [(a, b) for a, b in links if a is not None and a != b])
    assert found == {n: c for n, c in want.items() if n in found} and len(found) == 171
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(minhash_dedup, "MEMBERS", 7)  # so that bands are dealt into blocks
    monkeypatch.setattr(minhash_dedup, "SHINGLES", 200)
    draw = random.Random(width)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choices(words, k=draw.randint(1, 80)) for _ in range(40)]
    texts = [" ".join(t) for t in base]
    for own in base[:8]:  # groups of copies with more and more changes
        for _ in range(14):
            copy = list(own)
            for _ in range(draw.randint(0, max(1, len(own) // 8))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append("\n".join(copy).upper() if draw.random() < 0.3 else "  ".join(copy))
    texts += [None, "", " \t\n", "one", "One", "one two", texts[0]]
    draw.shuffle(texts)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = {r.id: (r.n_shingles, r.component_id) for r in minhash_dedup.near_duplicates(df, width=width).collect()}
    sets = [shingles(t, width) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = groups(range(len(texts)), links)
    assert found == {i: (len(sets[i]), want[i]) for i in want}


def test_a_large_group_of_near_copies(spark, monkeypatch):
    """Copies of one text, so varied that many are unlike the first of their band but like some other copy."""
    monkeypatch.setattr(minhash_dedup, "MEMBERS", 50)
    monkeypatch.setattr(minhash_dedup, "SHINGLES", 5000)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(700):
        copy = list(base)
        for at in draw.sample(range(100), draw.choice([1, 3, 5, 7, 9])):
            copy[at] = f"v{draw.randrange(1000)}"
        texts.append(" ".join(copy))
    found = {r.id: r.component_id for r in minhash_dedup.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()}
    sets = [shingles(t, 2) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert found == groups(range(len(texts)), links) and len(set(found.values())) > 20


def test_near_duplicates_of_nothing_and_of_rows_without_an_id(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (1, "A B C")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, minhash_dedup.near_duplicates(df, width=2).collect())) == [(1, 2, 1), (3, 2, 1)]
    assert minhash_dedup.near_duplicates(df.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 25)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 16))
    x = np.concatenate([c + draw.standard_normal((25, 16)) * 0.22 for c in centres] + [np.repeat(centres[:1], 4, axis=0)]).astype(np.float32)
    labels = [int(n) for n in draw.integers(0, 2, len(x))]
    rows = [(i, v, n) for i, (v, n) in enumerate(zip(x.tolist(), labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, x[0].tolist()]
    rows += [(1000 + i, v, None if i == 6 else 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(df).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    want = groups([r[0] for r in rows], zip(*(a.tolist() for a in np.nonzero(near))))
    counts = dict(enumerate(near.sum(axis=1).tolist()))
    assert sum(counts.values()) > 500
    wrong = [i for i in want if found[i] != (counts.get(i, 0), want[i])]
    missed = sum(counts.values()) - sum(n for n, _ in found.values())
    assert 0 <= missed <= 0.01 * sum(counts.values()) and len(wrong) <= 0.05 * len(rows)
    assert vector_dedup.near_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(9)
    rows, want = [], {}
    for length in (8, 9, 1500):
        for x in draw.standard_normal((20, length)):
            first = len(rows)
            rows += [(first, x.tolist(), 1), (first + 1, (x * 2 + 0.001).tolist(), 1)]
            want |= {first: (1, first), first + 1: (1, first)}
    rows += [(900, [0.0] * 2000, 1), (901, [1.0] * 2001, None), (902, [1.0] * 2002, 1)]
    draw.shuffle(order := list(range(len(rows))))
    df = spark.createDataFrame([rows[i] for i in order], "vec_id long, embedding array<float>, label int")
    found = {r.id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(df, threshold=0.98).collect()}
    assert found == want | {i: (0, i) for i in (900, 901, 902)}
