"""Feature ranking and quantile binning jobs over the transfer table.

Each job takes the folder holding the tables and returns a DataFrame. The
reference SQL constants state the same results for DuckDB over the tables
registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.binning import bucket_of, cuts_for
from txnrisk.operators.gain import bin_features, branch_totals, gains, rank_features
from txnrisk.operators.materialize import checkpointed
from txnrisk.operators.profile import require_binary_labels
from txnrisk.schema import KEY, LABEL, MEASURE_SPEC, MEASURES, TRANSFER_SPEC
from txnrisk.sources.tables import labelled, model_table, nan_to_null, once_per_key, read_table

BUCKETS = 10
APPROX_ERROR = 0.01


def labelled_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table rows (one per txn_id) that carry a label."""
    return labelled(model_table(read_table(spark, data_dir, "transfers")))


def feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_model_rows(spark, data_dir)
    binned = bin_features(rows, [], TRANSFER_SPEC, BUCKETS)
    return gains(binned.stats, [], LABEL)


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features by information gain about fraud on all labelled rows.

    Stops if a label is other than 0 or 1.
    """
    require_binary_labels(read_table(spark, data_dir, "transfers"), LABEL)
    ranked = rank_features(feature_gains(spark, data_dir), [], TRANSFER_SPEC)
    return ranked.select("rank", "feature", "gain", "groups")


def feature_ranking_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features with approximate cuts (rank error 0.01 per cut).

    The cuts come from the percentile sketch alone, so this reads the rows twice less
    than the exact ranking. Gains differ from it only through cut positions within the
    stated rank error.
    """
    rows = labelled_model_rows(spark, data_dir)
    binned = bin_features(rows, [], TRANSFER_SPEC, BUCKETS, relative_error=APPROX_ERROR)
    ranked = rank_features(gains(binned.stats, [], LABEL), [], TRANSFER_SPEC)
    return ranked.select("rank", "feature", "gain", "groups")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label entropy, conditional entropy and gain of every feature."""
    return feature_gains(spark, data_dir).select("feature", "entropy", "cond_entropy", "gain")


def best_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature with the highest gain; ties (to 9 decimals) to the earlier feature."""
    ranked = rank_features(feature_gains(spark, data_dir), [], TRANSFER_SPEC)
    return ranked.where(F.col("rank") == 1).select("feature", "gain")


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in bits of the label over labelled rows; NULL when there are none."""
    from txnrisk.functions.entropy import entropy_from_sums, xlog2x

    rows = labelled_model_rows(spark, data_dir)
    per_class = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("c"))
    return per_class.agg(
        entropy_from_sums(F.sum("c"), F.sum(xlog2x(F.col("c")))).alias("entropy"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n"),
    )


def cond_entropy_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted label entropy across transaction types."""
    rows = labelled_model_rows(spark, data_dir)
    spec = TRANSFER_SPEC.only(["type"])
    return gains(bin_features(rows, [], spec, BUCKETS).stats, [], LABEL).select("feature", "cond_entropy", "groups")


def cond_entropy_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted label entropy across quantile buckets of each measure."""
    rows = labelled_model_rows(spark, data_dir)
    return gains(bin_features(rows, [], MEASURE_SPEC, BUCKETS).stats, [], LABEL).select(
        "feature", "cond_entropy", "groups"
    )


def _measure_values(spark: SparkSession, data_dir: str, label_only: bool) -> DataFrame:
    rows = model_table(read_table(spark, data_dir, "transfers"))
    if label_only:
        rows = labelled(rows)
    entries = [F.struct(F.lit(m).alias("feature"), F.col(m).alias("value")) for m in MEASURES]
    rows = checkpointed(rows.select(KEY, LABEL, *MEASURES))  # read once for the cuts' sketch, once to count, and so on
    return rows.select(KEY, LABEL, F.inline(F.array(*entries)))


def _features_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(m,) for m in MEASURES], "feature string")


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cuts of each measure for 10 buckets over all distinct transfers."""
    values = _measure_values(spark, data_dir, label_only=False)
    cuts = cuts_for(values, ["feature"], "value", BUCKETS)
    out = _features_frame(spark).join(cuts, "feature", "left")
    out = out.withColumn("cuts", F.coalesce("cuts", F.array().cast("array<double>")))
    return out.select("feature", "cuts", F.size("cuts").cast("int").alias("n_cuts"))


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cuts (relative rank error 0.01) of each measure for 10 buckets."""
    values = _measure_values(spark, data_dir, label_only=False)
    cuts = cuts_for(values, ["feature"], "value", BUCKETS, relative_error=APPROX_ERROR)
    out = _features_frame(spark).join(cuts, "feature", "left")
    return out.select("feature", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts"))


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket of every non-missing measure of every transfer under the exact cuts."""
    values = _measure_values(spark, data_dir, label_only=False)
    cuts = cuts_for(values, ["feature"], "value", BUCKETS)
    present = values.where(F.col("value").isNotNull())
    return present.join(cuts, "feature").select(
        KEY, "feature", bucket_of(F.col("cuts"), F.col("value"), BUCKETS).cast("int").alias("bucket")
    )


def _measure_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_model_rows(spark, data_dir)
    return bin_features(rows, [], MEASURE_SPEC, BUCKETS).stats


def bucket_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per measure, bucket (-1 for missing) and label."""
    stats = _measure_branches(spark, data_dir)
    return stats.select("feature", F.col("bucket").cast("int").alias("bucket"), LABEL, F.col("n").cast("long").alias("n"))


def bucket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed min and max of each non-empty bucket of each measure."""
    totals = branch_totals(_measure_branches(spark, data_dir), [], LABEL)
    return totals.where(F.col("bucket") >= 0).select(
        "feature", F.col("bucket").cast("int").alias("bucket"), "lo", "hi", F.col("n").cast("long").alias("n")
    )


def bucket_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and observed range of every non-empty bucket of each measure."""
    totals = branch_totals(_measure_branches(spark, data_dir), [], LABEL)
    return totals.select(
        "feature",
        F.col("bucket").cast("int").alias("bucket"),
        "lo",
        "hi",
        F.col("n").cast("long").alias("n"),
        F.col("n_pos").cast("long").alias("n_fraud"),
        (F.col("n_pos") / F.col("n")).alias("fraud_rate"),
    )


def gain_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and rank of every feature per UTC day of event_time, with cuts refitted per day."""
    transfers = read_table(spark, data_dir, "transfers")
    columns = [KEY, *TRANSFER_SPEC.features, LABEL, "event_time"]
    rows = labelled(once_per_key(transfers.select(*columns)).withColumns(nan_to_null(MEASURES)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    rows = rows.withColumn("day", day)
    g = gains(bin_features(rows, ["day"], TRANSFER_SPEC, BUCKETS).stats, ["day"], LABEL)
    return rank_features(g, ["day"], TRANSFER_SPEC).select("day", "feature", "gain", "rank")


def gain_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each measure inside each transaction type, cuts refitted per type."""
    rows = labelled_model_rows(spark, data_dir)
    g = gains(bin_features(rows, ["type"], MEASURE_SPEC, BUCKETS).stats, ["type"], LABEL)
    ranked = rank_features(g, ["type"], MEASURE_SPEC)
    return ranked.select("type", "feature", "gain", F.col("n").cast("long").alias("n"), (F.col("rank") == 1).alias("best"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The CTEs restate the rules directly: cut k is the
# smallest value whose cumulative count times B reaches k*n.

_DISTINCT_LABELLED = """
t AS (SELECT txn_id, any_value(type) AS type,
        any_value(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS amount,
        any_value(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) AS oldbalanceOrg,
        any_value(CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END) AS newbalanceOrig,
        any_value(CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END) AS oldbalanceDest,
        any_value(CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END) AS newbalanceDest,
        any_value(isFraud) AS isFraud
      FROM transfers GROUP BY txn_id),
lab AS (SELECT * FROM t WHERE isFraud IS NOT NULL),
long AS (
  SELECT txn_id, 'amount' AS feature, amount AS v, isFraud AS y FROM lab UNION ALL
  SELECT txn_id, 'oldbalanceOrg', oldbalanceOrg, isFraud FROM lab UNION ALL
  SELECT txn_id, 'newbalanceOrig', newbalanceOrig, isFraud FROM lab UNION ALL
  SELECT txn_id, 'oldbalanceDest', oldbalanceDest, isFraud FROM lab UNION ALL
  SELECT txn_id, 'newbalanceDest', newbalanceDest, isFraud FROM lab),
vals AS (SELECT feature, v, count(*) AS w FROM long WHERE v IS NOT NULL GROUP BY feature, v),
cum AS (SELECT feature, v, sum(w) OVER (PARTITION BY feature ORDER BY v) AS c,
               sum(w) OVER (PARTITION BY feature) AS n FROM vals),
ks AS (SELECT DISTINCT feature, k FROM vals, range(1, 10) r(k)),
cuts AS (SELECT DISTINCT ks.feature, min(cum.v) AS cut FROM ks JOIN cum
           ON cum.feature = ks.feature AND cum.c * 10 >= ks.k * cum.n GROUP BY ks.feature, ks.k),
bucketed AS (
  SELECT l.txn_id, l.feature, l.y, l.v,
         CASE WHEN l.v IS NULL THEN -1 ELSE
           (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.cut <= l.v) END AS g
  FROM long l),
branches AS (
  SELECT feature, CAST(g AS VARCHAR) AS g, y FROM bucketed UNION ALL
  SELECT 'type', coalesce('=' || type, '<null>'), isFraud FROM lab),
"""

_GAINS = """
gy AS (SELECT feature, g, y, count(*) AS c FROM branches GROUP BY ALL),
gn AS (SELECT feature, g, sum(c) AS ng, -sum(c * log2(c)) / sum(c) + log2(sum(c)) AS hg FROM gy GROUP BY ALL),
tot AS (SELECT count(*) AS n FROM lab),
py AS (SELECT isFraud, count(*) AS c FROM lab GROUP BY ALL),
h AS (SELECT -sum(c / (SELECT n FROM tot) * log2(c / (SELECT n FROM tot))) AS entropy FROM py),
ce AS (SELECT feature, sum(ng * hg) / (SELECT n FROM tot) AS cond_entropy, count(*) AS groups FROM gn GROUP BY feature),
gains AS (SELECT feature, (SELECT entropy FROM h) AS entropy, cond_entropy,
                 (SELECT entropy FROM h) - cond_entropy AS gain, groups,
                 list_position(['type','amount','oldbalanceOrg','newbalanceOrig','oldbalanceDest','newbalanceDest'], feature) AS ord
          FROM ce)
"""

FEATURE_RANKING_SQL = (
    "WITH" + _DISTINCT_LABELLED + _GAINS
    + "SELECT CAST(row_number() OVER (ORDER BY round(gain, 9) DESC, ord) AS INTEGER) AS rank, feature, gain,"
    " CAST(groups AS BIGINT) AS groups FROM gains"
)
INFORMATION_GAIN_SQL = "WITH" + _DISTINCT_LABELLED + _GAINS + "SELECT feature, entropy, cond_entropy, gain FROM gains"
BEST_FEATURE_SQL = (
    "WITH" + _DISTINCT_LABELLED + _GAINS + "SELECT feature, gain FROM gains ORDER BY round(gain, 9) DESC, ord LIMIT 1"
)
LABEL_ENTROPY_SQL = (
    "WITH" + _DISTINCT_LABELLED + _GAINS + "SELECT (SELECT entropy FROM h) AS entropy, CAST((SELECT n FROM tot) AS BIGINT) AS n"
)
COND_ENTROPY_CATEGORICAL_SQL = (
    "WITH" + _DISTINCT_LABELLED + _GAINS
    + "SELECT feature, cond_entropy, CAST(groups AS BIGINT) AS groups FROM gains WHERE feature = 'type'"
)
COND_ENTROPY_CONTINUOUS_SQL = (
    "WITH" + _DISTINCT_LABELLED + _GAINS
    + "SELECT feature, cond_entropy, CAST(groups AS BIGINT) AS groups FROM gains WHERE feature <> 'type'"
)
BUCKET_LABEL_COUNTS_SQL = (
    "WITH" + _DISTINCT_LABELLED.rstrip().rstrip(",")
    + " SELECT feature, CAST(g AS INTEGER) AS bucket, y AS isFraud, CAST(count(*) AS BIGINT) AS n FROM bucketed GROUP BY ALL"
)
BUCKET_RANGES_SQL = (
    "WITH" + _DISTINCT_LABELLED.rstrip().rstrip(",")
    + " SELECT feature, CAST(g AS INTEGER) AS bucket, min(v) AS lo, max(v) AS hi, CAST(count(*) AS BIGINT) AS n"
    " FROM bucketed WHERE g >= 0 GROUP BY ALL"
)
BUCKET_FRAUD_RATE_SQL = (
    "WITH" + _DISTINCT_LABELLED.rstrip().rstrip(",")
    + " SELECT feature, CAST(g AS INTEGER) AS bucket, min(v) AS lo, max(v) AS hi, CAST(count(*) AS BIGINT) AS n,"
    " CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud,"
    " sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_rate FROM bucketed GROUP BY ALL"
)

_ALL_DISTINCT = _DISTINCT_LABELLED.replace(
    "lab AS (SELECT * FROM t WHERE isFraud IS NOT NULL)", "lab AS (SELECT * FROM t)"
)
QUANTILE_CUTS_SQL = (
    "WITH" + _ALL_DISTINCT.rstrip().rstrip(",")
    + ", feats AS (SELECT unnest(['amount','oldbalanceOrg','newbalanceOrig','oldbalanceDest','newbalanceDest']) AS feature)"
    " SELECT f.feature, coalesce(list_sort(list(c.cut) FILTER (WHERE c.cut IS NOT NULL)), []::DOUBLE[]) AS cuts,"
    " CAST(count(c.cut) AS INTEGER) AS n_cuts FROM feats f LEFT JOIN cuts c ON c.feature = f.feature GROUP BY f.feature"
)
BUCKETIZE_SQL = (
    "WITH" + _ALL_DISTINCT.rstrip().rstrip(",")
    + " SELECT txn_id, feature, CAST(g AS INTEGER) AS bucket FROM bucketed WHERE v IS NOT NULL"
)
