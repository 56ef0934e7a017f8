"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source gets a target number of words. If that is more than the source has,
every document is taken whole as often as fits; the rest of the target is a
sample. In it each document has its own inclusion probability, falling with the
square root of its size, so that long documents seldom decide the total. Documents are ranked by
random odds over inclusion odds, and the first ones are taken until the words
are reached. The end of the sample is found from histograms of the ranking value,
so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import saved
from txnrisk.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A source's share of the mix, by its place in the order of names, repeating.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Cells of each histogram; two of them part the ranking into some 16 million.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) for each source of ``sized`` (id, source, size).

    The sources share the total size by weight. A target stops at ``max_copies``
    times its source's size and the excess is shared again among the others.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights) + 1)
    most = F.col("source_size") * max_copies
    shares = (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("room", most / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left"))
        .withColumn("level", F.first(F.when(F.col("room") > F.col("level"), F.col("level")), ignorenulls=True).over(everything))
    )
    target = F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most.cast("double")))
    return shares.select("source", "source_size", target.alias("target"))


def ranking(key: Column, size: Column, per_root: Column, salt: str) -> Column:
    """Random odds over inclusion odds, mapped to the range from 0 to 1."""
    random = (F.shiftrightunsigned(F.xxhash64(key, F.lit(salt)), 12) + 0.5) / float(1 << 52)
    chance = F.greatest(F.least(per_root / F.sqrt(F.greatest(size, F.lit(1))), F.lit(0.999)), F.lit(1e-9))
    odds = (random / (1 - random)) / (chance / (1 - chance))
    return odds / (1 + odds)


def ranked(sized: DataFrame, plan: DataFrame, salt: str) -> DataFrame:
    """The documents whose rank lies in the part of the range where their source's sample ends."""
    plan = plan.withColumnRenamed("source", "_source")
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["_source"])).drop("_source")
    place = joined.withColumn("rank", ranking(F.col("id"), F.col("size"), F.col("per_root"), salt))
    return place.where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.col("step")))


def matched(plan: DataFrame, found: DataFrame) -> DataFrame:
    """``plan`` with each source's row of ``found``, if it has one."""
    found = found.withColumnRenamed("source", "_source")
    return plan.join(found, plan["source"].eqNullSafe(found["_source"]), "left").drop("_source")


def narrowed(sized: DataFrame, plan: DataFrame, salt: str) -> DataFrame:
    """The plan with each sample's end pinned to one of ``CELLS`` parts of its range."""
    cell = F.floor((F.col("rank") - F.col("low")) / F.col("step") * CELLS)
    cells = ranked(sized, plan, salt).groupBy("source", cell.alias("cell"), "sample", "taken").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words")
    last = cells.withColumn("before", F.col("taken") + before).where("before <= sample").groupBy("source").agg(F.max(F.struct("cell", "before")).alias("last"))
    step = F.col("step") / CELLS
    return matched(plan, last).withColumns({
        "low": F.col("low") + F.coalesce("last.cell", F.lit(0)) * step, "step": step, "taken": F.coalesce("last.before", "taken"),
    }).drop("last")


def plan_mix(sized: DataFrame, weights: tuple[int, ...], max_copies: int, salt: str) -> DataFrame:
    """How to take each source of ``sized`` (id, source, size): ``whole`` copies of
    every document, and one more of those ranked below ``low`` or up to ``end``."""
    roots = sized.groupBy("source").agg(F.sum(F.sqrt("size")).alias("roots"))
    whole = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double")) + 1e-12), F.lit(0)).cast("int")
    plan = matched(source_targets(sized, weights, max_copies), roots).withColumn("whole", whole)
    plan = plan.withColumn("sample", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    plan = plan.withColumn("per_root", F.coalesce(F.try_divide("sample", "roots"), F.lit(0.0))).drop("roots")
    plan = saved(plan.withColumns({"low": F.lit(0.0), "step": F.lit(1.0), "taken": F.lit(0).cast("long")}), "mix-plan")
    for _ in range(2):
        plan = saved(narrowed(sized, plan, salt), "mix-plan")
    order = Window.partitionBy("source").orderBy("rank", "id")  # one of 16 million cells
    middle = F.col("taken") + F.sum("size").over(order) - F.col("size") / 2
    ends = ranked(sized, plan, salt).withColumn("middle", middle).where("middle <= sample and sample > 0").groupBy("source").agg(F.max("rank").alias("end"))
    return saved(matched(plan, ends).select("source", "source_size", "target", "whole", "per_root", "low", "end"), "mix-plan")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", size_col: str | None = None,
    weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, salt: str = "mix",
) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    Sizes are words, counted in ``text_col`` unless ``size_col`` has them. Null and
    empty texts have size 0, and documents without a source are a source of their
    own. The choice depends on ids, or texts where the id is null, and ``salt`` only:
    reruns agree and repeated rows share their fate. A source's words come within about half a document of
    its target.
    """
    size = F.col(size_col) if size_col else word_count(F.col(text_col))
    key = docs[id_col]
    if text_col in docs.columns:
        key = F.coalesce(key, F.xxhash64(docs[text_col]).cast(docs.schema[id_col].dataType))
    sized = docs.select(key.alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    plan = plan_mix(sized if size_col else saved(sized, "mix-sizes"), weights, max_copies, salt)
    plan = plan.select(F.struct("*").alias("_mix"), F.col("source").alias("_mix_source"))
    joined = docs.join(plan, docs[source_col].eqNullSafe(plan["_mix_source"])).withColumn("mix_size", size)
    rank = ranking(key, F.col("mix_size"), F.col("_mix.per_root"), salt)
    extra = (rank < F.col("_mix.low")) | (rank <= F.coalesce("_mix.end", F.lit(-1.0)))
    return joined.withColumns({
        "mix_source_size": F.col("_mix.source_size"), "mix_target": F.col("_mix.target"),
        "mix_copies": F.col("_mix.whole") + F.when(extra, 1).otherwise(0),
    }).drop("_mix", "_mix_source")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sized, size_col="size").select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"),
    )
