"""Information-gain rankings on tables other than transfers.

They run the same binning and gain operators as the transfer ranking, which
shows the operators work for any label cardinality and any schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.gain import bin_long, gains, rank_features
from txnrisk.operators.materialize import checkpointed
from txnrisk.schema import FeatureSpec
from txnrisk.sources.tables import read_table

BUCKETS = 10
DOCUMENT_SPEC = FeatureSpec(("lang", "source", "n_chars"), frozenset({"lang", "source"}), "y")
DOCUMENT_TARGETS = ("quality", "toxic")


def multiclass_gain_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each embedding dimension about the ten-class label, ranked.

    Every row contributes one value per dimension up to the longest array; a
    NULL array, a shorter array, or a NULL or NaN element is a missing value.
    """
    rows = read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull())
    width = rows.agg(F.max(F.coalesce(F.size("embedding"), F.lit(0)))).first()[0] or 0
    if width == 0:
        return spark.createDataFrame([], "dim int, gain double, rank int")
    padded = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.try_element_at(F.col("embedding"), i))
    exploded = rows.select("label", F.posexplode(padded).alias("dim", "value"))
    long = exploded.select(
        F.col("dim").cast("string").alias("feature"),
        F.nanvl(F.col("value").cast("double"), F.lit(None).cast("double")).alias("num"),
        F.lit(None).cast("string").alias("cat"),
        "label",
    )
    spec = FeatureSpec(tuple(str(d) for d in range(width)), frozenset(), "label")
    stats = bin_long(long, [], spec, "label", BUCKETS).stats
    g = gains(stats, [], "label").withColumn("dim", F.col("feature").cast("int"))
    ranked = rank_features(g, [], spec, ordinal=F.col("dim"))
    return ranked.select("dim", "gain", "rank")


def document_label_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lang, source and n_chars by gain about each document label (quality, toxic)."""
    labels = read_table(spark, data_dir, "labels")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    joined = labels.join(docs, "doc_id", "left")
    per_target = [
        joined.where(F.col(t).isNotNull()).select(F.lit(t).alias("target"), "lang", "source", "n_chars", F.col(t).alias("y"))
        for t in DOCUMENT_TARGETS
    ]
    rows = checkpointed(per_target[0].unionByName(per_target[1]))
    entries = [
        F.struct(F.lit("lang").alias("feature"), F.lit(None).cast("double").alias("num"), F.col("lang").alias("cat")),
        F.struct(F.lit("source").alias("feature"), F.lit(None).cast("double").alias("num"), F.col("source").alias("cat")),
        F.struct(F.lit("n_chars").alias("feature"), F.col("n_chars").cast("double").alias("num"), F.lit(None).cast("string").alias("cat")),
    ]
    long = rows.select("target", "y", F.inline(F.array(*entries)))
    stats = bin_long(long, ["target"], DOCUMENT_SPEC, "y", BUCKETS).stats
    ranked = rank_features(gains(stats, ["target"], "y"), ["target"], DOCUMENT_SPEC)
    return ranked.select("target", "feature", "gain", "rank")


DOCUMENT_LABEL_GAIN_SQL = """WITH j AS (SELECT l.*, d.lang, d.source, CAST(d.n_chars AS DOUBLE) AS n_chars
  FROM labels l LEFT JOIN documents d USING (doc_id)),
r AS (SELECT 'quality' AS target, lang, source, n_chars, quality AS y FROM j WHERE quality IS NOT NULL UNION ALL
      SELECT 'toxic', lang, source, n_chars, toxic FROM j WHERE toxic IS NOT NULL),
vals AS (SELECT target, n_chars AS v, count(*) AS w FROM r WHERE n_chars IS NOT NULL GROUP BY ALL),
cum AS (SELECT target, v, sum(w) OVER (PARTITION BY target ORDER BY v) AS c, sum(w) OVER (PARTITION BY target) AS n FROM vals),
ks AS (SELECT DISTINCT target, k FROM vals, range(1, 10) t(k)),
cuts AS (SELECT DISTINCT ks.target, min(cum.v) AS cut FROM ks JOIN cum ON cum.target = ks.target AND cum.c * 10 >= ks.k * cum.n
         GROUP BY ks.target, ks.k),
b AS (SELECT r.*, CASE WHEN n_chars IS NULL THEN -1 ELSE
        (SELECT count(*) FROM cuts WHERE cuts.target = r.target AND cut <= r.n_chars) END AS bucket FROM r),
br AS (SELECT target, 'lang' AS feature, coalesce('=' || lang, '<null>') AS g, y FROM b UNION ALL
       SELECT target, 'source', coalesce('=' || source, '<null>'), y FROM b UNION ALL
       SELECT target, 'n_chars', CAST(bucket AS VARCHAR), y FROM b),
gy AS (SELECT target, feature, g, y, count(*) AS c FROM br GROUP BY ALL),
gn AS (SELECT target, feature, g, sum(c) AS ng, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS hg FROM gy GROUP BY ALL),
tot AS (SELECT target, count(*) AS n FROM r GROUP BY target),
py AS (SELECT target, y, count(*) AS c FROM r GROUP BY ALL),
h AS (SELECT py.target, -sum(c / n * log2(c / n)) AS entropy FROM py JOIN tot USING (target) GROUP BY py.target),
ce AS (SELECT gn.target, feature, sum(ng * hg) / any_value(n) AS cond FROM gn JOIN tot USING (target) GROUP BY gn.target, feature),
ga AS (SELECT ce.target, feature, h.entropy - cond AS gain,
         list_position(['lang', 'source', 'n_chars'], feature) AS ord FROM ce JOIN h USING (target))
SELECT target, feature, gain, CAST(row_number() OVER (PARTITION BY target ORDER BY round(gain, 9) DESC, ord) AS INTEGER) AS rank
FROM ga"""
