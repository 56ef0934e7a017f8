"""Entropy terms in bits.

Entropy of counts c_1..c_k with total n is log2(n) - sum(c_i*log2(c_i))/n, so
grouped entropies only need sums of counts and of c*log2(c), which aggregate
partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xlog2x(c: Column) -> Column:
    """c*log2(c) with 0*log2(0) = 0."""
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def entropy_from_sums(n: Column, sum_xlog2x: Column) -> Column:
    """Entropy in bits from a total n and the sum of c*log2(c) over its classes."""
    return F.when(n > 0, F.greatest(F.lit(0.0), F.log2(n) - sum_xlog2x / n))
