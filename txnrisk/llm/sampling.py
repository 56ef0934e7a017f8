"""Repeatable choices of rows by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, kept out of every fit."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def hash_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows, evenly over all ids (all rows if there are no more)."""
    total = df.count()
    if total <= rows:
        return df
    part = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * rows / total)
    return df.where(part)
