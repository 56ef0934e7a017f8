"""Materializing intermediate tables that later stages read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later stages then scan the written table instead of recomputing its
    lineage, and a lost executor does not force a recompute from the source.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
