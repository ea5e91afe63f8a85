"""The table of documents, as the operators on texts read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

#: Whole texts are long, so Python workers get fewer rows at a time than Spark's 10,000.
ROWS_AT_ONCE = 2000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, with the session set to hand its rows to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return read_table(spark, data_dir, "documents")
