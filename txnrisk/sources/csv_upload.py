"""Raw CSV uploads stored one physical line per row.

A file is all lines with one file_name ordered by line_no, and its first line
is its header. Fields map onto the transfer schema by header name, so files
with reordered or extra columns read correctly. Parsing stays in the JVM:
the header of each file comes from a grouped ``min_by`` (one small row per
file) joined back to its lines, and fields are split with a quote-aware
regular expression. Every line ends up in exactly one of three outcomes:

* skipped: empty lines and lines equal to the file's header;
* quarantined: data lines whose field count differs from the header's;
* parsed: every other data line, repeated identical lines included.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.parsing import empty_to_null, parse_double, parse_int, split_csv_line
from txnrisk.schema import CSV_COLUMNS, CSV_DOUBLE_COLUMNS, CSV_INT_COLUMNS, CSV_TEXT_COLUMNS

KEY_COLUMNS = ("file_name", "line_no")


@dataclass
class ParsedUpload:
    """Outcome of every line: ``text`` holds the good lines with each target
    column as text, ``quarantine`` the bad lines with a reason, ``outcomes``
    one row per line with its outcome."""

    text: DataFrame
    quarantine: DataFrame
    outcomes: DataFrame


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its cleaned text, its file's header fields and its outcome."""
    cleaned = lines.withColumn("_text", F.regexp_replace("line", r"\r$", ""))
    # one row per file: its header text and header fields, split once per file
    headers = (
        cleaned.groupBy("file_name")
        .agg(F.min_by("_text", "line_no").alias("_header"))
        .withColumn("_header_fields", F.transform(split_csv_line(F.col("_header")), lambda f: F.trim(f)))
    )
    joined = cleaned.join(headers, "file_name")
    header_fields = F.col("_header_fields")
    fields = split_csv_line(F.col("_text"))
    outcome = (
        F.when(F.col("_text") == "", F.lit("skipped_empty"))
        .when(F.col("_text") == F.col("_header"), F.lit("skipped_header"))
        .when(F.size(fields) != F.size(header_fields), F.lit("field_count"))
        .otherwise(F.lit("parsed"))
    )
    return joined.select(
        *lines.columns,
        header_fields.alias("_header_fields"),
        F.when(outcome == "parsed", fields).alias("_fields"),
        outcome.alias("outcome"),
    )


def _position(column: str):
    return F.array_position(F.col("_header_fields"), F.lit(column)).cast("int")


def parse_upload_lines(lines: DataFrame) -> ParsedUpload:
    """Split lines by their file's header into text columns, quarantining bad lines."""
    classified = classify_lines(lines)
    good = classified.where(F.col("outcome") == "parsed")
    text_cols = [
        F.when(_position(c) > 0, F.element_at(F.col("_fields"), F.greatest(_position(c), F.lit(1)))).alias(c)
        for c in CSV_COLUMNS
    ]
    text = good.select(*KEY_COLUMNS, *text_cols)
    quarantine = classified.where(F.col("outcome") == "field_count").select(
        *KEY_COLUMNS, F.col("outcome").alias("reason"), "line"
    )
    outcomes = classified.select(*KEY_COLUMNS, "outcome")
    return ParsedUpload(text, quarantine, outcomes)


def typed_columns(text: DataFrame, strict: bool = False) -> DataFrame:
    """Typed transfer columns from text columns.

    Integers must be plain integers within int range and numbers plain
    decimals (sign, point and exponent allowed); anything else becomes NULL,
    or raises with ``strict``. Text columns keep their text, empty as NULL.
    """
    exprs = []
    for c in CSV_COLUMNS:
        if c in CSV_INT_COLUMNS:
            exprs.append(parse_int(F.col(c), strict, c).alias(c))
        elif c in CSV_DOUBLE_COLUMNS:
            exprs.append(parse_double(F.col(c), strict, c).alias(c))
        elif c in CSV_TEXT_COLUMNS:
            exprs.append(empty_to_null(F.col(c)).alias(c))
    return text.select(*KEY_COLUMNS, *exprs)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path`` by their header line."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file").toLocalIterator():
        files.setdefault(row["header"].rstrip("\r"), []).append(unquote(row["file"]))
    return files


def read_csv_files(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV files with a header line; types inferred from the content unless a
    schema is given.

    Each file is read by its own header, so columns may come in any order and
    some files may have more; a file without a column has NULL in it.
    """
    tables = []
    for header, files in file_headers(spark, path).items():
        reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("basePath", path)
        if schema is None:
            tables.append(reader.option("inferSchema", True).csv(files))
        else:
            named = reader.csv(files)
            typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema.fields if f.name in named.columns}
            tables.append(named.select(*[typed.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]))
    if not tables:
        return spark.read.option("header", True).csv(path) if schema is None else spark.createDataFrame([], schema)
    # a column whose type differs between files is text
    types: dict[str, set[str]] = {}
    for table in tables:
        for name, kind in table.dtypes:
            types.setdefault(name, set()).add(kind)
    mixed = {n: "double" if kinds <= {"int", "bigint", "double"} else "string" for n, kinds in types.items() if len(kinds) > 1}
    tables = [t.withColumns({n: F.col(f"`{n}`").cast(kind) for n, kind in mixed.items() if n in t.columns}) for t in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
