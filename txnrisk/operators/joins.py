"""Joins of grouped tables on keys that may be NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a grouped table (cuts, bounds, totals) that are broadcast, some 30 MB; beyond this it
# is shuffled, and all rows of a group meet in one task.
BROADCAST_ROWS = 200_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner", size: int | None = None) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per group.

    NULL keys are a group of their own. ``size`` is the number of rows of
    ``groups``, if known: a small table is broadcast, so that rows are not
    shuffled by keys with few values.
    """
    other = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    if size is not None and size <= BROADCAST_ROWS:
        other = F.broadcast(other)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(other, same, how).drop(*[f"_{k}" for k in keys])
