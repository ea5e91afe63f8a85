"""Parallel scans of a relational source table over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """A number or an instant as SQL text that databases and Spark both read."""
    return f"'{value}'" if isinstance(value, dt.datetime) else str(value)


def ranges(column: str, edges: list) -> list[str]:
    """Conditions that together hold for every row once: below the first edge or null, between edges, from the last on."""
    if not edges:
        return ["1 = 1"]
    texts = [literal(e) for e in edges]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts, texts[1:])]
    return [f"({column} < {texts[0]} OR {column} IS NULL)", *between, f"{column} >= {texts[-1]}"]


def quantiles(df: DataFrame, column: str, slices: int) -> list:
    """The values that cut the rows into ``slices`` of about equal size, repeated where one value fills several."""
    if slices < 2:
        return []
    found = df.select(F.percentile_approx(column, [i / slices for i in range(1, slices)], 100 * slices)).first()[0]
    return found or []


def balanced_predicates(df: DataFrame, column: str, then: str, slices: int) -> list[str]:
    """About ``slices`` conditions on a table, each true for about as many rows, and every row in exactly one.

    ``df`` has the table's columns ``column`` (integers) and ``then`` (numbers or instants):
    the table itself, or an earlier copy of it. Ranges of equal width would be uneven where
    one key holds many rows. Such a key gets slices of its own, cut by ``then``.
    """
    cuts = quantiles(df, column, slices)
    hot = sorted({v for v, after in zip(cuts, cuts[1:]) if v == after})
    edges = sorted({*cuts, *hot, *(v + 1 for v in hot)})
    conditions = []
    for condition in ranges(column, edges):
        value = next((v for v in hot if condition == f"{column} >= {v} AND {column} < {v + 1}"), None)
        if value is None:
            conditions.append(condition)
        else:
            own = sorted(set(quantiles(df.where(F.col(column) == value), then, cuts.count(value) + 1)))
            conditions += [f"{column} = {value} AND {part}" for part in ranges(then, own)]
    return conditions


def read_jdbc_slices(spark: SparkSession, url: str, table: str, predicates: list[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in one task for each condition (see ``balanced_predicates``)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str,
                    lower_bound, upper_bound, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` range slices of ``partition_column``.

    Every executor opens its own connection and reads one slice, so the scan is not a
    single query through one process. Filters on the result are pushed into each
    slice's ``WHERE`` clause. The slices are separate queries, so they are not one
    consistent snapshot; an upper bound on the cursor column keeps late commits out
    of the range instead.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
