"""Near-duplicate documents by MinHash banding, exact verification and connected components.

Two documents are linked when their sets of word shingles have a Jaccard similarity of
at least ``percent`` in a hundred. Equal sets are found by fingerprint and stand as one.
Distinct sets that share a band are candidates: each is first compared with the smallest
id of the band, which joins up most groups with one comparison a member. Only where a
band still holds several groups are members of different groups compared with each
other in blocks, by signature and, where that comes close, by their full sets. No link is lost to a group's
size, and no group's pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, saved
from tidemark.llm.shingles import MinHash, shingle_sets
from tidemark.session import run_folder

HASH = MinHash()
#: Signatures agree within this of the similarity, by five standard deviations at 0.8.
MARGIN = 0.13
#: Members of a band, and shingles of their full sets, that are in one block at most (a larger set is a block of its own).
MEMBERS = 1000
SHINGLES = 1 << 20

FEATURES = "id long, n_shingles long, print1 long, print2 long, bands array<long>, signature binary"


def features(docs: DataFrame, width: int) -> DataFrame:
    """Size, fingerprint, band keys and the low bytes of the signature of each text's shingle set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            full = np.array([len(s) > 0 for s in sets], bool)
            filled = [s for s in sets if len(s)]
            prints = np.zeros((2, len(sets)), np.int64)
            bands: list = [None] * len(sets)
            low: list = [None] * len(sets)
            if filled:
                at = np.cumsum([0] + [len(s) for s in filled[:-1]])
                flat = np.concatenate(filled)
                prints[0, full] = np.add.reduceat(flat * (flat >> np.uint64(7) | np.uint64(1)), at).view(np.int64)
                prints[1, full] = np.bitwise_xor.reduceat(flat, at).view(np.int64)
                signatures = HASH.signatures(filled)
                keys, low_bytes = HASH.band_keys(signatures), signatures.astype(np.uint8)
                for row, i in enumerate(np.flatnonzero(full)):
                    bands[i], low[i] = keys[row], low_bytes[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[0]), pa.array(prints[1]),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(low, pa.binary())],
                names=["id", "n_shingles", "print1", "print2", "bands", "signature"])

    return docs.mapInArrow(describe, FEATURES)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and the text's whole shingle set, sorted 64-bit integers."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(describe, "id long, shingles binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((a, b)))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    close = F.arrow_udf(similar, "boolean")
    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return with_b.where(close("set_a", "set_b")).select("a", "b").distinct()


def meetings(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """``members`` of bands (``key``, ``id``, ``component_id``) with ``home`` and ``meet``, so that all who need comparing meet.

    Members of one group need no comparing, and a band's largest group is its home. Home
    and the others are dealt into blocks of ``most`` in ``weight``. Each block of others
    meets every block of home and of others. So the members of home are copied only as
    often as there are blocks of others, once in most bands, and a group's size adds no more.
    """
    groups = members.groupBy("key", "component_id").agg(F.count("*").alias("n"), F.sum(weight).alias("weight"))
    largest = F.struct("n", "component_id")
    bands = groups.groupBy("key").agg(F.max_by("component_id", largest).alias("largest"), F.max_by("weight", largest).alias("own"), F.sum("weight").alias("all")).select(
        "key", "largest", F.ceil(F.col("own") / most).cast("int").alias("homes"), F.ceil((F.col("all") - F.col("own")) / most).cast("int").alias("others"))
    dealt = members.join(bands, "key").withColumn("home", F.col("component_id") == F.col("largest")).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("others"))).cast("int"))

    def place(home: Column, a: Column, b: Column) -> Column:
        return F.struct(home.alias("home"), F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))

    block = F.col("block")
    other_blocks = F.sequence(F.lit(0), F.col("others") - 1)
    at_home = F.transform(other_blocks, lambda other: place(block, other, other))
    abroad = F.concat(F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda home: place(home, block, block)),
                      F.transform(other_blocks, lambda other: place(F.lit(-1), other, block)))
    return dealt.select(*members.columns, "home", F.explode(F.when(F.col("home"), at_home).otherwise(abroad)).alias("meet"))


def encounters(table: pa.Table, groups: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each member that is not of the home group, with those it meets in other groups whose signature comes close.

    ``groups`` may change between the steps.
    """
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)
    home = table["home"].to_numpy()
    guests, homes = np.flatnonzero(~home), np.flatnonzero(home)
    for n, i in enumerate(guests):
        met = homes if len(homes) else guests[n + 1:]
        met = met[groups[met] != groups[i]]
        yield i, met[(signatures[met] == signatures[i]).mean(axis=1) >= percent / 100 - MARGIN] if len(met) else met


def members_near_others(members: DataFrame, percent: int) -> DataFrame:
    """The members (``key``, ``id``) whose signature comes close to one of another group in their band."""
    def compare(table: pa.Table) -> pa.Table:
        near = np.zeros(len(table), bool)
        for i, close in encounters(table, table["component_id"].to_numpy(), percent):
            near[close] = True
            near[i] |= len(close) > 0
        return table.select(["key", "id"]).filter(pa.array(near))

    return meetings(members, F.lit(1), MEMBERS).groupBy("key", "meet").applyInArrow(compare, "key long, id long").distinct()


def links_between_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join up the groups in each band; ``members`` also has the full ``shingles``.

    Groups already joined in a band are not compared again, so a band gives fewer links
    than it has members.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, groups, found = table["id"].to_numpy(), table["component_id"].to_numpy().copy(), []
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        for i, close in encounters(table, groups, percent):
            for j in close:
                if groups[j] != groups[i]:
                    at = np.minimum(np.searchsorted(sets[i], sets[j]), len(sets[i]) - 1)
                    shared = int((sets[i][at] == sets[j]).sum())
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        found.append((ids[i], ids[j]))
                        groups[groups == groups[j]] = groups[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    size = F.octet_length("shingles") / 8
    return meetings(members, size, SHINGLES).groupBy("key", "meet").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(df: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: ``id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that a document reaches over links, itself
    included. Documents with null or empty texts, or only white space, have no shingles
    and link with nothing. Rows without an id are left out. Rows that share an id are
    one document: it has the links of all of them and the size of the largest.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "near_duplicates")
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    described = saved(features(docs, width), f"{folder}/features")
    filled = described.where("n_shingles > 0")

    same = ["n_shingles", "print1", "print2"]
    first = filled.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(filled.select("id", *same).join(first, same).where("id > first").select("id", "first", *same).distinct(), f"{folder}/copies")
    distinct = filled.join(copies, ["id", *same], "left_anti")

    keyed = distinct.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = saved(keyed.join(shared.select("key", "first"), "key"), f"{folder}/bands")
    needed = members.select("id").distinct()
    sets = saved(full_sets(docs.join(needed, "id", "left_semi"), width), f"{folder}/sets")

    stars = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(verified(stars, sets, percent), f"{folder}/links")
    grouped = members.join(connected_components(links), "id", "left").select(
        "key", "id", F.coalesce("component_id", "id").alias("component_id"))
    torn = grouped.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    apart = saved(grouped.join(torn, "key", "left_semi").join(distinct.select("id", "signature"), "id"), f"{folder}/apart")
    near = apart.join(members_near_others(apart, percent), ["key", "id"]).join(sets, "id")
    more = links_between_groups(near, percent)

    found = connected_components(links.union(more).union(copies.select("id", "first")))
    return (described.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
