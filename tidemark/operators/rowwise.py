"""Per-row steps whose costly expressions must run once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Session setting: the number of tasks that parse a small table. Unset on clusters.
PARSE_PARTITIONS = "spark.tidemark.parsePartitions"


def evaluate_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Compute ``columns`` once per row, in a step that later filters are not pushed into.

    Spark pushes a filter below the projection that defines the columns it tests
    and substitutes their definitions, so a costly expression (a JSON parse, a
    regular-expression split of a whole file) that both a filter and the output
    use would run once per reference. Values produced by a one-element ``inline``
    are generator output, which filters stay above, so each runs once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as PARSE_PARTITIONS says, where the session sets it.

    A small table stored as one file is read by one task, and costly parsing would then
    use one core. Tables of many files need no such setting and are left as they are.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
