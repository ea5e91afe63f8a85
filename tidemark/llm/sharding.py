"""Shards of nearly equal size, with equal texts kept together.

Groups of equal texts are packed best-fit-decreasing: the largest first, each into the
shard whose remaining capacity it fills most tightly, found in a balanced tree. Only a
bounded list is packed in one place: the large groups one by one, all others as bundles
that a hash of their text puts them into.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import saved
from tidemark.session import run_folder

#: Bundles of small groups. A group is large from a thousandth of a shard, so there are at most 1,000 a shard.
BUNDLES, LARGE = 4096, 1000
#: Parts of a shard that are numbered side by side.
PARTS = 1024


# A tree of (remaining capacity, bin) in order, balanced by random priorities:
# a node is (item, priority, left, right).
def split(tree, item):
    """The tree's items below ``item``, and the others."""
    if tree is None:
        return None, None
    own, priority, left, right = tree
    if own < item:
        low, high = split(right, item)
        return (own, priority, left, low), high
    low, high = split(left, item)
    return low, (own, priority, high, right)


def merge(low, high):
    """One tree of two, where every item of ``low`` comes before those of ``high``."""
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return low[0], low[1], low[2], merge(low[3], high)
    return high[0], high[1], merge(low, high[2]), high[3]


def pop_first(tree):
    """The first item, and the tree without it."""
    item, priority, left, right = tree
    if left is None:
        return item, right
    first, rest = pop_first(left)
    return first, (item, priority, rest, right)


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, best-fit-decreasing into as few bins of ``capacity`` as that takes.

    A size above the capacity gets a bin of its own.
    """
    priority, bins, tree = random.Random(7), [0] * len(sizes), None
    opened = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        tight, fits = split(tree, (sizes[i], -1))
        if fits is None:
            room, own = capacity, opened
            opened += 1
        else:
            (room, own), fits = pop_first(fits)
        bins[i], left = own, room - sizes[i]
        below, above = split(merge(tight, fits), (left, own))
        tree = merge(merge(below, ((left, own), priority.random(), None, None)), above)
    return bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, under the smallest capacity for which ``shards`` bins suffice.

    A size above an even share has a shard to itself, and the others share the rest.
    """
    order, total, alone = sorted(range(len(sizes)), key=lambda i: -sizes[i]), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > total:
        total -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    own, left = [sizes[i] for i in rest], shards - alone
    low = -(-total // left)
    high = low + max(own, default=0)
    while low < high:
        middle = (low + high) // 2
        if max(pack(own, middle), default=0) < left:
            high = middle
        else:
            low = middle + 1
    out = [0] * len(sizes)
    for shard, i in enumerate(order[:alone]):
        out[i] = shard
    for i, own_bin in zip(rest, pack(own, high)):
        out[i] = alone + own_bin
    return out


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of nearly equal size.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one for the end), ``text_crc32``,
    ``shard`` and ``slot``, the place in the shard from 0. Null and empty texts count as
    equal, with size 1. Rows with equal texts share a shard. Repeated rows are all kept.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             F.md5(text).alias("digest")), f"{run_folder(spark, 'shards')}/rows")
    bundle = F.pmod(F.xxhash64("digest"), F.lit(BUNDLES))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * shards * LARGE >= total).withColumn("bundle", F.lit(None).cast("long"))
    small = groups.where(F.col("size") * shards * LARGE < total).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    items = large.unionByName(small, allowMissingColumns=True).orderBy("size", "digest", "bundle").collect()
    placed = list(zip(items, pack_evenly([i["size"] for i in items], shards)))
    by_digest = spark.createDataFrame([(i.digest, s) for i, s in placed if i.digest], "digest string, own int")
    by_bundle = spark.createDataFrame([(i.bundle, s) for i, s in placed if not i.digest], "bundle long, shared int")
    sharded = (rows.withColumn("bundle", bundle).join(F.broadcast(by_digest), "digest", "left").join(F.broadcast(by_bundle), "bundle", "left")
               .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))

    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", part.alias("part")).agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (sharded.withColumn("part", part).withColumn("within", within).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
