"""What an account did before each of its transfers.

A window over all transfers of an account would put a busy account into one task.
Here an account's time is cut into hours. Sums up to any moment are the sums of the
hours before it, one row per account and hour, plus what came earlier in the same
hour; what happened in a span is the difference between its two ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def sums_before(points: DataFrame, keys: list[str], at: str, weights: list[str]) -> DataFrame:
    """``points`` with ``before_<w>``: the total of w over points of the same keys strictly before ``at`` (microseconds)."""
    points = points.withColumn("_hour", F.floor(F.col(at) / HOUR))
    cut = [*keys, "_hour"]
    earlier = Window.partitionBy(*cut).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(*cut).agg(*[F.sum(w).alias(f"_{w}") for w in weights])
    past = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*cut, *[F.coalesce(F.sum(f"_{w}").over(past), F.lit(0)).alias(f"_{w}") for w in weights])
    inside = points.withColumns({f"before_{w}": F.coalesce(F.sum(w).over(earlier), F.lit(0)) for w in weights})
    return inside.join(hours, cut).select(*[c for c in points.columns if c != "_hour"], *[(F.col(f"before_{w}") + F.col(f"_{w}")).alias(f"before_{w}") for w in weights])


def account_history(transfers: DataFrame, span: int = DAY) -> DataFrame:
    """(txn_id, sender_n, sender_amount, receiver_n, receiver_amount, new_pair) for distinct transfers.

    Numbers and amounts cover the ``span`` microseconds before each transfer, without
    its own moment. Missing amounts add nothing. Without a receiver, all that concerns
    it is NULL.
    """
    at = F.unix_micros("event_time")
    amount = F.coalesce(F.nanvl(F.col("amount"), F.lit(None)).try_cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))

    def point(role: str, first: Column, second: Column, moment: Column, sign: int, counts: bool) -> Column:
        return F.struct(
            F.lit(role).alias("role"), first.alias("first"), second.alias("second"), moment.alias("at"), F.lit(sign).alias("sign"),
            F.lit(int(counts)).cast("long").alias("n"), (amount if counts else F.lit(0).cast("decimal(20,4)")).alias("amount"),
        )

    sender, receiver, nobody = F.col("nameOrig"), F.col("nameDest"), F.lit("")
    points = F.array(
        point("sender", sender, nobody, at, 1, True), point("sender", sender, nobody, at - span, -1, False),
        point("receiver", receiver, nobody, at, 1, True), point("receiver", receiver, nobody, at - span, -1, False),
        point("pair", sender, receiver, at, 1, True),
    )
    known = transfers.select("txn_id", F.inline(points)).where(F.col("first").isNotNull() & F.col("second").isNotNull())
    past = sums_before(known, ["role", "first", "second"], "at", ["n", "amount"])

    def total(role: str, weight: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col("sign") * F.col(f"before_{weight}")))

    def money(role: str) -> Column:
        return F.round(total(role, "amount"), 2).cast("double")

    return past.groupBy("txn_id").agg(
        total("sender", "n").cast("long").alias("sender_n"), money("sender").alias("sender_amount"),
        total("receiver", "n").cast("long").alias("receiver_n"), money("receiver").alias("receiver_amount"),
        (total("pair", "n") == 0).alias("new_pair"),
    )
