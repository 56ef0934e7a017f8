"""Reading tables as streams of files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.tables import table_path


def read_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of the folder ``path``, or of all that a pattern matches, as a stream.

    Files are taken oldest first; the schema comes from the files already there.
    """
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def table_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream, whether it is a single file or a folder of files."""
    # a stream takes a single file only by a pattern; this one matches nothing else
    return read_feed(spark, re.sub("t$", "[t]", table_path(data_dir, name)))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
