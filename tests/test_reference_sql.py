"""Every job that has a reference SQL constant returns what DuckDB returns for it."""

import importlib
import os

import pytest

from tests.conftest import assert_same, data_root, duck

MODULES = (
    "txnrisk.plans.ranking",
    "txnrisk.plans.profiling",
    "txnrisk.plans.scores",
    "txnrisk.plans.history",
    "txnrisk.plans.ingest",
    "txnrisk.plans.other_tables",
    "txnrisk.streaming.jobs",
)


def _cases():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if hasattr(mod, fn):
                    yield pytest.param(name, fn, attr, id=fn)


FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,fn,attr", list(_cases()))
def test_matches_reference_sql(spark, folder, module, fn, attr):
    path = f"{data_root()}/{folder}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root().rstrip('/'))}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    mod = importlib.import_module(module)
    got = getattr(mod, fn)(spark, path).toPandas()
    want = duck(path).execute(getattr(mod, attr)).df()
    assert_same(got, want)
