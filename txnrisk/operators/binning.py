"""Equal-frequency quantile cuts and bucketing.

Exact cuts: for B buckets and the n non-missing values of a group, cut k
(1 <= k < B) is the smallest value v whose cumulative count c(v) satisfies
c(v)*B >= k*n. Equal cuts merge, so a group can have fewer than B-1 cuts.
A value's bucket is the number of cuts <= it, so a value equal to a cut goes
up and bucket 0 can be empty. Missing values (NULL, NaN) get bucket -1.

Exact cuts are selected, not sorted for: a quantile sketch divides each group's
values into cells, the rows of each cell are counted, and the counts say which
cells hold a cut. Only values of these cells are looked at one by one. The sketch
thus decides what this costs, never what the cuts are. Approximate cuts come from
such a sketch alone, with a relative rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_groups
from txnrisk.operators.materialize import checkpointed
from txnrisk.operators.prefix import DEFAULT_BLOCKS, running_totals

#: Cells that the values of a group are counted in, a power of two.
CELLS = 256
#: Groups of up to so many rows have a single cell, so that bounds stay few however many groups there are.
SMALL_GROUP = 16 * CELLS


def in_cells(rows: DataFrame, bounds: DataFrame, group_cols: list[str], value_col: str, groups: int) -> DataFrame:
    """Add ``_cell``, the number of the group's CELLS - 1 ascending bounds that are <= the value.

    Groups without bounds have the cell 0 alone. The search halves the range with one
    projection per step, which Spark compiles.
    """
    # a row of bounds takes the room of many plain rows
    out = join_groups(rows, bounds, group_cols, "left", groups * CELLS // 32).withColumn("_cell", F.lit(0))
    step = CELLS // 2
    while step:
        passed = F.get("_bounds", F.col("_cell") + (step - 1)) <= F.col(value_col)
        out = out.withColumn("_cell", F.col("_cell") + F.when(passed, step).otherwise(0))
        step //= 2
    return out.drop("_bounds")


def exact_cuts(
    rows: DataFrame,
    group_cols: list[str],
    value_col: str,
    buckets: int | str,
    groups: int | None = None,
    blocks: int | None = DEFAULT_BLOCKS,
) -> DataFrame:
    """Exact cuts per group of ``rows``, whose values are neither NULL nor NaN.

    ``rows`` is read three times, so it should be a written table or cheap to
    compute. ``buckets`` is a number, or the name of a group column that holds each
    group's bucket count. ``groups`` is an upper bound of the number of groups, if
    known. ``blocks`` splits the values of a cell that are sorted in one task; None
    chooses it by their number. Returns (group..., cuts array<double>) for every
    group that has values.
    """
    g = list(group_cols)
    if isinstance(buckets, int) and buckets < 2:
        return rows.groupBy(*g).agg(F.array().cast("array<double>").alias("cuts"))
    b = f"`{buckets}`" if isinstance(buckets, str) else str(int(buckets))
    # the cuts k with before < k*n/B <= upto; integer division keeps this exact
    has_cut = f"(upto - own) * {b} div n + 1 <= least(upto * {b} div n, {b} - 1)"

    probs = [i / CELLS for i in range(1, CELLS)]
    bounds = rows.groupBy(*g).agg(
        F.percentile_approx(value_col, probs, 10 * CELLS).alias("_bounds"), F.count("*").alias("_rows")
    )
    large = groups
    if groups is None:
        bounds = checkpointed(bounds)
        groups, large = bounds.agg(F.count("*"), F.count_if(F.col("_rows") > SMALL_GROUP)).first()
    bounds = bounds.where(F.col("_rows") > SMALL_GROUP).drop("_rows")
    celled = in_cells(rows.select(*g, value_col), bounds, g, value_col, large)
    in_order = Window.partitionBy(*g).orderBy("_cell")
    cells = celled.groupBy(*g, "_cell").agg(F.count("*").alias("own"))
    cells = cells.withColumns({"upto": F.sum("own").over(in_order), "n": F.sum("own").over(Window.partitionBy(*g))})
    cells = cells.where(has_cut).select(*g, "_cell", (F.col("upto") - F.col("own")).alias("_before"), F.col("n").alias("_n"))

    # a cell with a cut has one value, about n / CELLS rows or those of a small group
    values = join_groups(celled, cells, [*g, "_cell"], size=groups + large * CELLS // 32)
    values = values.groupBy(*g, "_cell", "_before", "_n", value_col).agg(F.count("*").alias("w"))
    totals = running_totals(values, [*g, "_cell"], value_col, ["w"], blocks)
    owners = totals.withColumns({"own": F.col("at_w"), "upto": F.col("_before") + F.col("cum_w"), "n": F.col("_n")}).where(has_cut)
    return owners.groupBy(*g).agg(F.array_sort(F.collect_set(F.col(value_col).cast("double"))).alias("cuts"))


def approx_cuts(
    rows: DataFrame, group_cols: list[str], value_col: str, buckets: int, relative_error: float
) -> DataFrame:
    """Cuts from the percentile sketch; each cut's rank may be off by relative_error*n."""
    b = int(buckets)
    if b < 2:
        return rows.groupBy(*group_cols).agg(F.array().cast("array<double>").alias("cuts"))
    probs = [k / b for k in range(1, b)]
    accuracy = max(1, int(math.ceil(1.0 / float(relative_error))))
    present = rows.where(F.col(value_col).isNotNull())
    return present.groupBy(*group_cols).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(value_col, probs, accuracy)))
        .cast("array<double>")
        .alias("cuts")
    )


def bucket_of(cuts: Column, value: Column, buckets: int) -> Column:
    """Number of cuts <= value; -1 for a missing value.

    With at most B-1 cuts the count is an unrolled sum of comparisons, which
    stays inside whole-stage code generation.
    """
    v = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    terms = [
        F.coalesce((F.try_element_at(cuts, F.lit(k)) <= v).cast("int"), F.lit(0))
        for k in range(1, max(2, int(buckets)))
    ]
    found = sum(terms[1:], terms[0])
    return F.when(v.isNull(), F.lit(-1)).otherwise(found)


def cuts_for(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    buckets: int,
    relative_error: float = 0.0,
    blocks: int | None = DEFAULT_BLOCKS,
) -> DataFrame:
    """Cuts of ``value_col`` per group of raw rows, exact when relative_error is 0."""
    v = F.nanvl(F.col(value_col).cast("double"), F.lit(None).cast("double"))
    present = df.select(*group_cols, v.alias(value_col)).where(F.col(value_col).isNotNull())
    if relative_error and relative_error > 0:
        return approx_cuts(present, group_cols, value_col, buckets, relative_error)
    return exact_cuts(present, group_cols, value_col, buckets, blocks=blocks)
