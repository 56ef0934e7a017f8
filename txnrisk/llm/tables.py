"""Intermediate tables of the text operators, kept in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.session import run_dir

#: Place of rows without an id in the order of ids: after all others.
LAST_ID = (1 << 63) - 1
#: Lets Spark delete the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Words of 64 bits in the filter of ``probably_in``: 2 MB of bits.
FILTER_WORDS = 1 << 18

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    This cuts the lineage: a lost executor costs a read, not the work before it.
    Nothing reads the shuffle files behind the table again, so they go at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def forget(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once nothing will read them again."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def id_order(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def text_tag(column: str) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def probably_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``columns`` are not in ``keys``, so that a join need not shuffle them.

    The keys are marked in a bit table of bounded size, which every task gets.
    """
    place = F.xxhash64(*columns)
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)).alias("_word"), F.expr("shiftleft(1L, cast(_place >> 58 & 63 as int))")
    marks = keys.select(word, place.alias("_place")).groupBy("_word").agg(F.bit_or(bit).alias("_marks"))
    near = rows.withColumns({"_place": place, "_word": word}).join(F.broadcast(marks), "_word")
    return near.where(F.col("_marks").bitwiseAND(bit) != 0).select(*rows.columns)
