import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("transfers", "transfer_csv", "risk_scores", "tree_nodes", "sweep_configs", "embeddings", "documents", "labels")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txnrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(df: pd.DataFrame, digits: int = 9) -> pd.DataFrame:
    """Comparable values (UTC timestamps, arrays as rounded tuples), rows in a
    stable order that small float differences cannot change."""
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if hasattr(col, "dt") and getattr(col.dt, "tz", None) is not None:
            df[c] = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda x: tuple(np.round(np.asarray(x, dtype=float), digits)) if isinstance(x, (list, np.ndarray)) else x
            )
    keys = pd.DataFrame(
        {c: (df[c].round(4) if df[c].dtype.kind == "f" else df[c]) for c in df.columns}
    )
    order = keys.sort_values(list(keys.columns), na_position="first").index
    return df.loc[order].reset_index(drop=True)


def assert_same(left: pd.DataFrame, right: pd.DataFrame, digits: int = 9) -> None:
    """Same rows; floats equal to a relative or absolute error of 10^-digits."""
    a, b = normalize(left, digits), normalize(right[list(left.columns)], digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    tol = 10.0 ** -digits
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xf, yf = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xf, yf, rtol=tol, atol=tol, equal_nan=True)
        else:
            same = ((x == y) | (x.isna() & y.isna())).to_numpy()
        assert same.all(), f"column {c} differs:\n{a[~same].head()}\n{b[~same].head()}"
