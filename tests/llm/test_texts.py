"""Archives, shards, notices and passages on rows made up for the tests, odd ones included."""

import base64
import hashlib
import random

import pyarrow as pa

from tidemark.llm import decontamination, license_scan, sharding, web_archive
from tidemark.session import run_folder


def test_pages_come_back_from_their_archives(spark):
    pages = [(1, "http://a.example/x?y=1", "<p>ä</p>"), (2, "http://b.example/", "<p>ä</p>"), (3, None, None), (4, "not a\r\nurl [", ""),
             (5, "http://[", "WARC/1.1\r\n\r\nWARC-Type: response\r\n"), (6, "http://a.example", "x" * 300_000), (None, "http://n.example", "only")]
    df = spark.createDataFrame(pages * 2, "page_id long, url string, html string").repartition(3)  # repeated rows are one capture
    folder = run_folder(spark, "test_archive")
    web_archive.write_archives(df, folder)
    found = {r.page_id: r for r in web_archive.read_captures(spark, folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, own = (html or "").encode(), found[page].response
        assert own.payload_bytes == len(payload)
        assert own.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisits = {1: 2, 3: 4}.get(page)
        assert (own.kind, found[page].revisits) == (("revisit", revisits) if revisits else ("response", None))
        assert (own.payload is None) if revisits else bytes(own.payload) == payload
    assert bytes(found[1].request.message).startswith(b"GET /x?y=1 HTTP/1.1\r\nHost: a.example\r\n")
    empty = run_folder(spark, "test_archive")
    web_archive.write_archives(df.limit(0), empty)
    assert web_archive.read_captures(spark, empty).count() == 0


def test_best_fit_fills_bins_tightly():
    assert sharding.pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack([20, 1], 10) == [0, 1]
    draw = random.Random(2)
    sizes = [draw.randint(1, 50) for _ in range(900)]
    totals = [0] * 8
    for size, shard in zip(sizes, sharding.pack_evenly(sizes, 8)):
        totals[shard] += size
    assert max(totals) - min(totals) <= 8


def test_shards_keep_equal_texts_together(spark):
    draw = random.Random(5)
    texts = ["a" * draw.randint(0, 90) + str(draw.randint(0, 150)) for _ in range(400)] + [None, ""] + ["copy"] * 30
    df = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")  # ids twice
    rows = sharding.shard_documents(df, shards=4).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(t or "") + 1 for t in texts)
    shards, homes, bytes_in = {}, {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        homes.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
        bytes_in[r.shard] = bytes_in.get(r.shard, 0) + r["size"]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(home) == 1 for home in homes.values()) and max(bytes_in.values()) - min(bytes_in.values()) < 200
    assert sharding.shard_documents(df.limit(0)).count() == 0


def test_notices_are_found_anywhere(spark):
    words = " ".join(f"word{i}" for i in range(500))
    rows = [(i, f"{words[:i * 37]} {text}\n{words}") for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows += [(100, words), (101, None), (102, ""), (103, "All rights"), (104, license_scan.NOTICES[0][1])]
    df = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = sorted((r.doc_id, r.license_id) for r in license_scan.licensed(df).collect())
    want = [(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)]
    assert found == sorted([want[0], *want, (104, license_scan.NOTICES[0][0])])


def test_whole_license_texts_are_told_apart(spark):
    words = " ".join(f"word{i}" for i in range(700))
    templates = license_scan.read_templates()
    df = spark.createDataFrame([(i, f"{words}\n{text}\n{words}") for i, (_, text) in enumerate(templates)], "doc_id long, text string")
    found = {}
    for r in license_scan.licensed(df).collect():
        found.setdefault(r.doc_id, set()).add(r.license_id)
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} <= {name for name, _ in templates}
    reserved = {"LicenseRef-All-Rights-Reserved"}  # the MPL 1.1 ends in a notice of its own that says so
    assert {i: names - reserved for i, names in found.items()} == {i: {name} for i, (name, _) in enumerate(templates)}
    both = spark.createDataFrame([(1, "\n".join(text for name, text in templates if name.startswith("BSD")))], "doc_id long, text string")
    assert sorted(r.license_id for r in license_scan.licensed(both).collect()) == ["BSD-2-Clause", "BSD-3-Clause"]


def test_punctuation_around_notices_does_not_count(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'
    rows = [("Apache-2.0", apache), ("Apache-2.0", "// " + apache.replace("\n", "\n// ").replace('"License"', "\u201cLicense\u201d")),
            ("MIT", "Released under the MIT License, as is"), ("LicenseRef-All-Rights-Reserved", "\u00a9 2020 Someone. All rights reserved")]
    rows += [(name, text.rstrip(".")) for name, text in license_scan.NOTICES]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license_id) for r in license_scan.licensed(df).collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_passages_are_found_with_edits(spark):
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz     "
    text = lambda n: "".join(draw.choices(letters, k=n))
    passages = [text(draw.randint(60, 400)) for _ in range(20)]
    rows = []
    for i, passage in enumerate(passages):
        edited = list(passage)
        for place in draw.sample(range(len(edited)), int(0.06 * len(edited))):
            edited[place] = draw.choice(["", "#", edited[place] + "#"])
        rows += [(i, text(300) + passage.upper() + text(50)), (100 + i, "".join(edited)), (200 + i, text(900)), (300 + i, passage[:len(passage) // 2])]
    df = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)) + [(50, None), (51, ""), (52, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(df, benchmark).collect()}
    assert found == {(i + base, i) for i in range(20) for base in (0, 100)}
    ids = [None, None, 7, 7]  # rows without an id, and rows that share one
    same = spark.createDataFrame([(n, t) for n, t in zip(ids, [passages[0], text(300), passages[1], text(300)])] + [(8, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in decontamination.uncontaminated(same, benchmark).collect()) == ["7", "8", "None"]
    assert decontamination.contaminated(df, benchmark.limit(0)).count() == decontamination.contaminated(df.limit(0), benchmark).count() == 0


def test_passages_that_share_a_phrase_or_are_very_short(spark, monkeypatch):
    draw = random.Random(5)
    phrase = "what is the correct answer to this question about "
    items = [phrase + "".join(draw.choices("abcdefghij ", k=60)) for _ in range(3000)]
    texts = [None, "", "it says yes.", " Yes ", "yes", *(f"before {items[i]} after" for i in (7, 70, 700)), phrase * 5, " ".join(items[:3])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9000, "YES"), (9001, "")], "item_id long, text string")
    want = {(3, 9000), (4, 9000), (5, 7), (6, 70), (7, 700), (9, 0), (9, 1), (9, 2)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(df, benchmark).collect()} == want
    monkeypatch.setattr(decontamination, "HITS", 20_000)  # the hits of one text no longer fit at once
    passages = decontamination.Passages([*items, "YES", ""])
    assert {(t, i if i < 3000 else 9000) for t, i, *_ in passages.find(pa.array([t or "" for t in texts]))} == want
    assert sorted(r.doc_id for r in decontamination.uncontaminated(df, benchmark).collect()) == [0, 1, 2, 8]
