"""Information gain of features about a label, for any number of groups.

Rows are unpivoted to a long (group, feature, value, label) form. Numeric values
are bucketed by exact or approximate quantile cuts fitted per (group, feature), and
rows are counted straight into the buckets; missing values form bucket -1.
Categorical values are branches as stored, NULL being its own branch. The
per-branch label counts then give the conditional entropy and the gain

    gain = H(label) - sum_g (n_g / n) * H(label in g)     (bits)

The same code serves the whole-table ranking (no group), rankings per day or
per type, and every level of tree training (one group per open node).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.entropy import entropy_from_sums, xlog2x
from txnrisk.operators.binning import approx_cuts, bucket_of, exact_cuts
from txnrisk.operators.joins import join_groups
from txnrisk.operators.materialize import checkpointed
from txnrisk.operators.prefix import DEFAULT_BLOCKS
from txnrisk.schema import FeatureSpec

def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def feature_ordinal(spec: FeatureSpec, feature: Column | str = "feature") -> Column:
    feature = F.col(feature) if isinstance(feature, str) else feature
    return F.array_position(F.array(*[F.lit(f) for f in spec.features]), feature).cast("int")


def long_features(df: DataFrame, spec: FeatureSpec, keep_cols: list[str]) -> DataFrame:
    """One row per (input row, feature): keep_cols, feature, num (measures), cat (categories).

    NaN measures become NULL, so NULL and NaN share the missing branch.
    """
    entries = []
    for f in spec.features:
        if f in spec.categorical:
            entries.append(F.struct(F.lit(f).alias("feature"), _null("double").alias("num"), F.col(f).cast("string").alias("cat")))
        else:
            num = F.nanvl(F.col(f).cast("double"), _null("double"))
            entries.append(F.struct(F.lit(f).alias("feature"), num.alias("num"), _null("string").alias("cat")))
    return df.select(*keep_cols, F.inline(F.array(*entries)))


@dataclass
class Binned:
    """Per-branch label counts and the cuts that define numeric branches.

    stats: group..., feature, cat, bucket, label, n, lo, hi
    cuts:  group..., feature, cuts
    """

    stats: DataFrame
    cuts: DataFrame


def count_branches(long: DataFrame, cuts: DataFrame, group_cols: list[str], spec: FeatureSpec, label: str, buckets: int, size: int) -> DataFrame:
    """Rows of the long form per (group, feature, branch, label); ``size`` bounds the rows of ``cuts``."""
    g = list(group_cols)
    is_cat = F.col("feature").isin(list(spec.categorical)) if spec.categorical else F.lit(False)
    bucket = F.when(is_cat, F.lit(None).cast("int")).otherwise(bucket_of(F.col("cuts"), F.col("num"), buckets))
    return (
        join_groups(long, cuts, [*g, "feature"], "left", size)
        .withColumn("bucket", bucket)
        .groupBy(*g, "feature", "cat", "bucket", label)
        .agg(F.count("*").alias("n"), F.min("num").alias("lo"), F.max("num").alias("hi"))
    )


def bin_long(
    long: DataFrame,
    group_cols: list[str],
    spec: FeatureSpec,
    label: str,
    buckets: int,
    relative_error: float = 0.0,
    blocks: int | None = DEFAULT_BLOCKS,
) -> Binned:
    """Count rows per (group, feature, branch, label) from the long form.

    ``long`` is read for the cuts and again for the counts, so it should come from a
    written table by projections alone.
    """
    by_feature = [*group_cols, "feature"]
    numeric = long.where(F.col("num").isNotNull()).select(*by_feature, "num")
    if relative_error and relative_error > 0:
        cuts = approx_cuts(numeric, by_feature, "num", buckets, relative_error)
    else:
        cuts = exact_cuts(numeric, by_feature, "num", buckets, blocks=blocks)
    cuts = checkpointed(cuts)
    return Binned(count_branches(long, cuts, group_cols, spec, label, buckets, cuts.count()), cuts)


def bin_features(
    df: DataFrame,
    group_cols: list[str],
    spec: FeatureSpec,
    buckets: int = 10,
    relative_error: float = 0.0,
    blocks: int | None = DEFAULT_BLOCKS,
) -> Binned:
    """Branch counts of the features of ``df``, whose needed columns are written once."""
    rows = checkpointed(df.select(*group_cols, spec.label, *[f for f in spec.features if f not in group_cols]))
    long = long_features(rows, spec, [*group_cols, spec.label])
    return bin_long(long, group_cols, spec, spec.label, buckets, relative_error, blocks)


def branch_totals(stats: DataFrame, group_cols: list[str], label: str, positive=1) -> DataFrame:
    """One row per branch: n, n_pos, lo, hi, with the labels folded together."""
    return stats.groupBy(*group_cols, "feature", "cat", "bucket").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col(label) == positive, F.col("n")).otherwise(0)).alias("n_pos"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )


def gains(stats: DataFrame, group_cols: list[str], label: str) -> DataFrame:
    """(group..., feature, n, entropy, cond_entropy, gain, groups) from branch label counts."""
    g = list(group_cols)
    per_branch = stats.groupBy(*g, "feature", "cat", "bucket").agg(
        F.sum("n").alias("nb"), F.sum(xlog2x(F.col("n"))).alias("sx")
    )
    per_feature = per_branch.groupBy(*g, "feature").agg(
        F.sum("nb").alias("n"),
        F.sum(xlog2x(F.col("nb"))).alias("sxb"),
        F.sum("sx").alias("sxx"),
        F.count(F.lit(1)).alias("groups"),
    )
    per_label = (
        stats.groupBy(*g, "feature", label)
        .agg(F.sum("n").alias("nl"))
        .groupBy(*g, "feature")
        .agg(F.sum(xlog2x(F.col("nl"))).alias("sxl"))
    )
    joined = join_groups(per_feature, per_label, [*g, "feature"])
    n = F.col("n")
    entropy = entropy_from_sums(n, F.col("sxl"))
    cond = F.greatest(F.lit(0.0), (F.col("sxb") - F.col("sxx")) / n)
    return joined.select(
        *g,
        "feature",
        "n",
        entropy.alias("entropy"),
        F.least(cond, entropy).alias("cond_entropy"),
        F.greatest(F.lit(0.0), entropy - F.least(cond, entropy)).alias("gain"),
        F.col("groups").cast("long").alias("groups"),
    )


def rank_features(gain_df: DataFrame, group_cols: list[str], spec: FeatureSpec, ordinal: Column | None = None) -> DataFrame:
    """Add ``rank`` within each group: highest gain first; gains equal to 9
    decimals go to the earlier feature."""
    order_key = ordinal if ordinal is not None else feature_ordinal(spec)
    w = Window.partitionBy(*group_cols).orderBy(F.desc(F.round("gain", 9)), order_key.asc())
    return gain_df.withColumn("rank", F.row_number().over(w).cast("int"))
