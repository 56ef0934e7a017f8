"""Train/test splits.

Keyed splits hash the row key with a salt, so a row's side never depends on
row order, partitioning or re-deliveries. The exact holdout takes exactly
ceil(share*n) rows by the order (hash, key) without a global sort: a histogram of
the upper 16 hash bits, then one of the lower 16 bits inside the bucket that holds
the boundary, find the boundary's hash. Only rows with exactly that hash, about one
in 4 billion, are put in order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import in_train_side, keyed_hash

HASH_BITS = 32
DIGIT_BITS = 16


def hash_split(df: DataFrame, key: str, salt, train_share: float) -> DataFrame:
    """Add ``split`` = 'train' when H(salt, key) mod 10000 < train_share*10000, else 'test'."""
    side = F.when(in_train_side(salt, key, train_share), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


def _ceil_share(share: float, n: int) -> int:
    frac = Fraction(str(share))
    return (n * frac.numerator + frac.denominator - 1) // frac.denominator


def holdout_condition(df: DataFrame, key: str, salt, share: float) -> Column:
    """Condition that is true for exactly ceil(share*n) rows of ``df``: the first
    ones by (H(salt, key), key). ``df`` must hold each key once."""
    h = keyed_hash(salt, key)
    rows = df.select(F.col(key).alias("_key"), h.alias("_h"))
    need, boundary = None, 0
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright("_h", shift)
        counts = rows.groupBy(digit.alias("d")).agg(F.count("*").alias("c")).orderBy("d").collect()
        if need is None:
            n = sum(r["c"] for r in counts)
            need = _ceil_share(share, n)
            if need <= 0:
                return F.lit(False)
            if need >= n:
                return F.lit(True)
        for boundary, c in counts:
            if need <= c:
                break
            need -= c
        rows = rows.where(digit == boundary)
    last = rows.orderBy("_key").limit(need).agg(F.max("_key")).first()[0]
    return (h < boundary) | ((h == boundary) & (F.col(key) <= F.lit(last)))


def exact_holdout(df: DataFrame, key: str, salt=0, share: float = 0.1) -> DataFrame:
    """Add ``split``: 'test' for the first ceil(share*n) rows by (H(salt, key), key)."""
    test = holdout_condition(df, key, salt, share)
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 13241, order_cols=None, names=("train", "test")) -> DataFrame:
    """Seeded split of keyless rows by a uniform draw per row.

    Rows are put in a fixed order inside each partition first, so the same
    input with the same layout gets the same sides on every run.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    ordered = df.sortWithinPartitions(*order_cols) if order_cols else df
    u = F.rand(seed)
    ordered = ordered.withColumn("_u", u)
    side = F.lit(names[-1])
    for name, b in reversed(list(zip(names[:-1], bounds))):
        side = F.when(F.col("_u") < b, F.lit(name)).otherwise(side)
    return ordered.withColumn("split", side).drop("_u")


def split_summary(df: DataFrame, label: str, positive=1) -> DataFrame:
    """Rows, positive rows and unlabelled rows per side, plus a NULL-split total row."""
    return df.rollup("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == positive).alias("n_fraud"),
        F.count_if(F.col(label).isNull()).alias("n_unlabelled"),
    )
