"""How far uploaded files lie from the ledger that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.binning import bucket_of
from txnrisk.operators.gain import bin_features, long_features
from txnrisk.operators.joins import join_groups
from txnrisk.operators.materialize import checkpointed
from txnrisk.plans.ingest import typed_uploads
from txnrisk.schema import TRANSFER_SPEC, FeatureSpec
from txnrisk.sources.tables import model_table, read_table

BUCKETS = 10


def feature_drift(rows: DataFrame, group: str, base: DataFrame, spec: FeatureSpec = TRANSFER_SPEC, buckets: int = BUCKETS) -> DataFrame:
    """(group, feature, n, drift): the Jensen-Shannon divergence, in bits, of each group's features from ``base``.

    Categories count as stored, measures in quantile buckets of ``base``; missing values
    are one of them. 0 means equal shares, 1 that no value is shared. A value that only
    ``base`` has adds half its share, so nothing is listed that a group does not hold.
    """
    binned = bin_features(base, [], spec, buckets)
    branch = ["feature", "cat", "bucket"]
    size = base.count()
    shares = checkpointed(binned.stats.groupBy(*branch).agg((F.sum("n") / size).alias("p")))
    numeric = F.col("feature").isin(list(spec.numeric))
    held = join_groups(long_features(rows, spec, [group]), binned.cuts, ["feature"], "left", len(spec.features))
    held = held.withColumn("bucket", F.when(numeric, bucket_of(F.col("cuts"), F.col("num"), buckets)))
    counts = held.groupBy(group, *branch).agg(F.count("*").alias("n"))
    totals = counts.groupBy(group, "feature").agg(F.sum("n").alias("total"))
    both = join_groups(join_groups(counts, totals, [group, "feature"]), shares, branch, "left", shares.count())
    p, q = F.coalesce("p", F.lit(0.0)), F.col("n") / F.col("total")
    term = q * F.log2(2 * q / (p + q)) + F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    drift = (1 - F.sum(p) + F.sum(term)) / 2
    return both.groupBy(group, "feature").agg(F.first("total").cast("long").alias("n"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), drift)).alias("drift"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the six model features of every uploaded file from the ledger."""
    ledger = checkpointed(model_table(read_table(spark, data_dir, "transfers")))
    return feature_drift(typed_uploads(spark, data_dir), "file_name", ledger).select("file_name", "feature", "n", "drift")
