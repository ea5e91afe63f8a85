"""Parts of the labelled documents, for fitting and judging classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The part, from 0, that a document falls into: the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")
