"""Ingest, typing, splitting and scoring of raw CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.splitting import random_split as seeded_split
from txnrisk.operators.tree import TreeModel
from txnrisk.schema import CSV_COLUMNS, CSV_INT_COLUMNS, CSV_DOUBLE_COLUMNS, TRANSFER_SPEC
from txnrisk.sources.csv_upload import KEY_COLUMNS, parse_upload_lines, read_csv_files, typed_columns
from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table

STORED_TREE = "b10_n400_d12"
SPLIT_SEED = 13241


def _parsed(spark: SparkSession, data_dir: str):
    return parse_upload_lines(read_table(spark, data_dir, "transfer_csv"))


def ingest_transfer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload by its own header, write the clean typed table and the
    quarantine, and return the clean table as written."""
    out = run_dir(spark, "ingest")
    write_ingest(spark, data_dir, out)
    return spark.read.parquet(f"{out}/clean")


def write_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean typed table and the quarantine, and return line counts per outcome.

    Both writes replace earlier output, so a rerun or restart never duplicates rows.
    """
    parsed = _parsed(spark, data_dir)
    typed_columns(parsed.text).write.mode("overwrite").parquet(f"{out_dir}/clean")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return parsed.outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def typed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfer rows from the good lines of every upload, without writing."""
    return typed_columns(_parsed(spark, data_dir).text)


def cast_columns(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Numeric columns of the good upload lines cast to their model types, bad text as NULL."""
    typed = typed_columns(_parsed(spark, data_dir).text, strict)
    numeric = [c for c in CSV_COLUMNS if c in CSV_INT_COLUMNS or c in CSV_DOUBLE_COLUMNS]
    return typed.select(*KEY_COLUMNS, *numeric)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80:20 split of the good upload lines, which carry no transaction key."""
    good = _parsed(spark, data_dir).text.select(*KEY_COLUMNS)
    return seeded_split(good, (0.8, 0.2), SPLIT_SEED, order_cols=list(KEY_COLUMNS)).select(*KEY_COLUMNS, "split")


def score_csv_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every good upload line with the stored tree; write the scored rows and
    the quarantine, and return the scored rows as written."""
    return write_scored_upload(spark, data_dir, run_dir(spark, "scored-upload"))


def write_scored_upload(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the scored good lines and the quarantine of an upload batch."""
    parsed = _parsed(spark, data_dir)
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    model = TreeModel.from_table(read_table(spark, data_dir, "tree_nodes"), TRANSFER_SPEC, STORED_TREE)
    scored = model.transform(typed_columns(parsed.text)).select(*KEY_COLUMNS, "path", "prediction", "score")
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line and types inferred from their content."""
    return read_csv_files(spark, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Fields are split on quotes first: commas inside
# quoted segments are protected, then the line splits on the remaining commas.

_SPLIT = """list_transform(string_split(list_aggregate(list_transform(string_split({x}, '"'),
    lambda seg, i: CASE WHEN i % 2 = 0 THEN replace(seg, ',', chr(1)) ELSE seg END), 'string_agg', ''), ','),
    lambda f: replace(f, chr(1), ','))"""

_PARSED = f"""l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM transfer_csv),
h AS (SELECT file_name, arg_min(text, line_no) AS header FROM l GROUP BY file_name),
j AS (SELECT l.*, list_transform({_SPLIT.format(x='h.header')}, lambda f: trim(f)) AS hf,
        {_SPLIT.format(x='l.text')} AS f FROM l JOIN h USING (file_name)
      WHERE l.text <> '' AND l.text <> h.header),
g AS (SELECT * FROM j WHERE len(f) = len(hf)),
x AS (SELECT file_name, line_no,
  {", ".join(f"CASE WHEN list_position(hf, '{c}') > 0 THEN f[list_position(hf, '{c}')] END AS {c}" for c in CSV_COLUMNS)}
  FROM g)"""


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END AS {c}"


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
    )


def _txt(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN {c} END AS {c}"


def _typed(c: str) -> str:
    return _int(c) if c in CSV_INT_COLUMNS else _dbl(c) if c in CSV_DOUBLE_COLUMNS else _txt(c)


INGEST_TRANSFER_CSV_SQL = (
    f"WITH {_PARSED} SELECT file_name, line_no, " + ", ".join(_typed(c) for c in CSV_COLUMNS) + " FROM x"
)
CAST_COLUMNS_SQL = (
    f"WITH {_PARSED} SELECT file_name, line_no, "
    + ", ".join(_typed(c) for c in CSV_COLUMNS if c in CSV_INT_COLUMNS or c in CSV_DOUBLE_COLUMNS)
    + " FROM x"
)
