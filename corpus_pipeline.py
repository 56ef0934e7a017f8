"""Turn raw documents into a training mix, one written table per stage.

Low-quality documents go first, then all but one of each group of near
duplicates, then byte runs that stand earlier in the corpus, then documents that
hold benchmark passages; what is left is mixed to the sources' target shares.
Every stage reads its predecessor's table, so a stopped run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontamination import benchmark_overlap
from txnrisk.llm.jaccard_join import similar_documents
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.quality import LEAST_SCORE, fit_quality, score_quality
from txnrisk.llm.suffix_dedup import remove_repeated_bytes
from txnrisk.llm.tables import id_order, saved, text_tag
from txnrisk.sources.tables import read_table

#: Columns of documents that the operators read.
OPERATOR_COLUMNS = ("doc_id", "text", "source")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``rejected`` (id, tag) names."""
    keyed = docs.withColumns({"_id": id_order("doc_id"), "_tag": text_tag("text")})
    named = rejected.select(F.col("id").alias("_id"), F.col("tag").alias("_tag")).distinct()
    return keyed.join(named.hint("shuffle_hash"), ["_id", "_tag"], "left_anti").select(*docs.columns)


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with other names for the columns that operators do not read, so that these keep out of their results' way."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in OPERATOR_COLUMNS})


def own_column(name: str) -> Column:
    return F.col(name if name in OPERATOR_COLUMNS else f"_own_{name}").alias(name)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    Null and empty texts are scored like others; repeated rows share their fate.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= LEAST_SCORE).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, null ids last.

    Ids may repeat or be null, so the rows are numbered, and groups are formed of
    and named by these numbers.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = similar_documents(rows, "_row").select(F.col("id").alias("_row"), "component")
    members = groups.join(rows.select("_row", id_order("doc_id").alias("_id")), "_row")
    first = members.groupBy("component").agg(F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    return rows.join(saved(first, "near-duplicates").hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def without_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the text that stands earlier in the corpus.

    Null texts stay null, and a text that stood earlier as a whole becomes empty. Rows
    with one id are never earlier than each other, so repeated rows keep their text.
    """
    kept = remove_repeated_bytes(set_aside(docs), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[changed[c].alias(c) if c in changed else own_column(c) for c in docs.columns])


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark passage contaminates; null and empty texts are clean, repeated rows are judged alike."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, saved(overlap.where("contaminated").select("id", "tag"), "contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for.

    ``copy`` numbers a document's copies, in place of a column of that name. Documents
    without words count nothing towards a target, and null sources are a source.
    """
    mixed = mix_sources(set_aside(docs))
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("copy")
    return mixed.where("mix_copies > 0").select(*[own_column(c) for c in docs.columns if c != "copy"], copies)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("repeated_bytes", without_repeated_bytes),
    ("decontamination", clean_documents),
    ("mix", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
