"""Small tables that a job reports besides its result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("txnrisk")


def report(name: str, table: DataFrame) -> None:
    """Log every row of a summary table (one row per side, model or tree)."""
    for row in table.collect():
        log.info("%s: %s", name, row.asDict())
