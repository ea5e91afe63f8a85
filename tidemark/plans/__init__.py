"""Batch jobs over a data folder of named Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write
(landing batches, messages, targets, cursors) put their files in a fresh folder
below ``spark.checkpoint.dir``.
"""
