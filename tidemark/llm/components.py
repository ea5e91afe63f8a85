"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table at ``path`` and read back, so that later steps start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours above it to the smallest id around it, then hang each node's parents on the smallest."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    parent = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(parent, "a")
    return small.select("a", F.col("low").alias("b")).union(small.where("b > low").select("b", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it can reach, for every id with a link.

    ``edges`` holds pairs of ids (its first two columns), in any order and number; pairs
    with a null or of an id with itself say nothing. Each step is two grouped minima and
    joins over the links, so a node with very many links is combined before the shuffle,
    and its table is written to the shared folder. The number of steps grows with the
    logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    folder = run_folder(edges.sparkSession, "components")
    now = saved(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), f"{folder}/0")
    before, step = None, 0
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, step = state, step + 1
        now = saved(star(now), f"{folder}/{step}")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(now.select("b", "b").distinct())
