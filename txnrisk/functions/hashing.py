"""Keyed hashes used for reproducible, layout-independent splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(salt, key: Column | str) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') read as an unsigned 32-bit integer.

    The value depends only on the salt and the key, never on row order or
    partitioning, so a split built on it is reproducible anywhere.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_train_side(salt, key: Column | str, train_share: float) -> Column:
    """True when the keyed hash puts a row on the training side."""
    return F.pmod(keyed_hash(salt, key), F.lit(10000)) < F.lit(float(train_share) * 10000.0)
