"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components.

Each table cuts space by random planes through the origin, and vectors on the same side
of all of them meet. Whoever meets is compared by exact cosine in double precision. Links
are counted and joined up where they are found, so no list of pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, saved
from tidemark.session import run_folder

#: The part of the pairs right at the threshold that may be missed.
MISSED = 0.001
#: Vectors that meet in one bucket when they are spread evenly.
TOGETHER = 32
#: Larger buckets are dealt into blocks of about this many vectors, and every two blocks meet.
BLOCK = 1000


def planes_and_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """Planes in each table, growing with the number of vectors, and the tables that find all but MISSED of the closest pairs."""
    planes = max(8, round(math.log2(max(1, vectors) / TOGETHER)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log(1 - together))


def even_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the length of the last column's lists changes."""
    for batch in batches:
        lengths = batch.columns[-1].value_lengths().to_numpy()
        bounds = [0, *np.flatnonzero(lengths[1:] != lengths[:-1]) + 1, len(lengths)]
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if start < stop:
                yield batch.slice(start, stop - start)


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of consecutive rows with the same first column and lists of one length in the last, across batches."""
    held = None
    for batch in even_runs(batches):
        arrays = [np.asarray(c.flatten()).reshape(len(c), -1) if pa.types.is_list(c.type) else c.to_numpy() for c in batch.columns]
        if held and held[-1].shape[1:] != arrays[-1].shape[1:]:
            yield held
            held = None
        if held:
            arrays = [np.concatenate(pair) for pair in zip(held, arrays)]
        bounds = [0, *np.flatnonzero(arrays[0][1:] != arrays[0][:-1]) + 1]
        for start, stop in zip(bounds[:-1], bounds[1:]):
            yield [a[start:stop] for a in arrays]
        held = [a[bounds[-1]:] for a in arrays]
    if held:
        yield held


def linked(adjacent: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    root, before = np.arange(len(adjacent)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(adjacent, root, len(root)).min(axis=1))
        root = root[root]
    return root


def near_vectors(df: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", seed: int = 3) -> DataFrame:
    """Links and group of every vector: ``id``, ``n_links``, ``component_id``.

    Vectors link when their labels and lengths are equal and their cosine is at least
    ``threshold``. ``component_id`` is the smallest id that a vector reaches over links.
    A vector that is null, empty or zero, or holds a null or a number that is not finite,
    links with nothing, nor does one without a label. Equal vectors are compared as one. Rows without an id are left out; rows that repeat an id and its
    vector are one.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "near_vectors")
    rows = df.select(F.col(id_col).cast("long").alias("vec"), F.col(label_col).alias("label"),
                     F.col(vector_col).cast("array<float>").alias("vector")).where("vec is not null").distinct()
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = saved(usable.groupBy("label", "vector").agg(F.min("vec").alias("id"), F.count("*").alias("copies")), f"{folder}/distinct")
    most = distinct.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    planes, tables = planes_and_tables(most, threshold)

    def hash_sides(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), tables), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            x = vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), length).astype(float)
            random, heights = np.random.default_rng(seed), np.zeros((len(own), tables * planes))
            for start in range(0, length, 1024):  # planes for very long vectors are made piece by piece
                part = x[:, start:start + 1024]
                heights += part @ random.standard_normal((part.shape[1], tables * planes))
            codes[own] = (heights > 0).reshape(len(own), tables, planes) @ (1 << np.arange(planes))
        return pa.array(codes.tolist(), pa.list_(pa.int64()))

    coded = saved(distinct.withColumn("codes", F.arrow_udf(hash_sides, "array<long>")("vector")), f"{folder}/coded")
    met = coded.select("label", "id", "copies", "vector", "codes", F.posexplode("codes").alias("table", "code")).withColumn(
        "key", F.xxhash64("label", F.size("vector"), "table", "code"))
    large = saved(met.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), f"{folder}/large")
    dealt = met.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least(o, "block").alias("low"), F.greatest(o, "block").alias("high")))
    meeting = dealt.select("*", F.explode(meetings).alias("meet")).select(
        F.xxhash64("key", "meet.low", "meet.high").alias("meeting"), "id", "copies", "table", "block",
        (F.col("meet.low") == F.col("meet.high")).cast("int").alias("inside"), "codes", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, ids, copies, table, block, inside, codes, vectors in sorted_groups(batches):
            if len(ids) < 2:
                continue
            unit = vectors.astype(float)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, False)
            if not inside[0]:  # pairs within a block are counted where the block meets itself
                near &= block[:, None] != block
            i, j = np.nonzero(np.triu(near))
            if not len(i):
                continue
            new = ~(codes[i, :table[0]] == codes[j, :table[0]]).any(axis=1)  # else counted in an earlier table
            i, j = i[new], j[new]
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            some = near.any(axis=1)
            order = np.argsort(ids)
            root = np.empty(len(ids), np.int64)
            root[order] = ids[order][linked(near[order][:, order])]
            found.append((ids[some], links[some].astype(np.int64), root[some]))
            if len(found) == 1000:
                yield links_batch(found)
                found = []
        if found:
            yield links_batch(found)

    partial = saved(meeting.repartition("meeting").sortWithinPartitions(F.size("vector"), "meeting").mapInArrow(
        compare, "id long, links long, root long"), f"{folder}/links")
    links = partial.groupBy("id").agg(F.sum("links").alias("links"))
    same = usable.join(distinct, ["label", "vector"]).select("vec", "id", (F.col("copies") - 1).alias("others"))
    groups = connected_components(partial.select("id", "root").union(same.select("vec", "id")))
    counted = same.join(links, "id", "left").select("vec", (F.coalesce("links", F.lit(0)) + F.col("others")).alias("n_links"))
    return (rows.select("vec").distinct().join(counted.groupBy("vec").agg(F.max("n_links").alias("n_links")), "vec", "left")
            .join(groups.withColumnRenamed("id", "vec"), "vec", "left")
            .select(F.col("vec").alias("id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id")))


def links_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "links", "root"])
