"""Reading the transfer tables.

Every job takes the folder that holds the tables; a table ``name`` lives at
``<folder>/<name>.parquet``. Reads are plain Parquet scans, so column pruning
and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schema import KEY, LABEL, MEASURES, TRANSFER_FEATURES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(columns) -> dict:
    """Expressions that turn NaN into NULL in the given double columns."""
    return {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns}


def once_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key.

    Re-deliveries of a key are identical copies, so removing repeated whole
    rows leaves each key once. A whole-row distinct over the projected
    columns is a hash aggregate with map-side partial deduplication and no
    sort, cheaper than keeping the first row per key.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.dropDuplicates()


def transfers_once(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The transfers table with each txn_id once, optionally pruned to ``columns``."""
    df = read_table(spark, data_dir, "transfers")
    if columns is not None:
        cols = [KEY] + [c for c in columns if c != KEY]
        df = df.select(*cols)
    return once_per_key(df)


def model_table(transfers: DataFrame) -> DataFrame:
    """txn_id, the six features in order, then the label; one row per txn_id.

    NaN in a measure becomes NULL; the category keeps its stored text.
    """
    cols = [KEY, *TRANSFER_FEATURES, LABEL]
    return once_per_key(transfers.select(*cols)).withColumns(nan_to_null(MEASURES))


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.where(F.col(label).isNotNull())
