"""Running totals over sorted values, per group, without one task per group.

A window partitioned only by the group key sends a whole group to one task;
at the root of a tree or for one model's scores that is most of the data.
Here the sorted values of each group are first cut into blocks by an
approximate quantile sketch of the values, running totals are taken inside
each block in parallel, and the block totals (a small table) supply each
block's offset. The result is exact; only the block sizes are approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_groups
from txnrisk.operators.materialize import checkpointed

# Largest number of distinct values one window task sorts before the values
# of a group are spread over blocks.
VALUES_PER_BLOCK = 2_000_000
DEFAULT_BLOCKS = None


def group_sizes(df: DataFrame, group_cols: list[str]) -> tuple[int, int]:
    """Number of groups of ``df``, and rows of the largest."""
    row = df.groupBy(*group_cols).count().agg(F.count("*"), F.max("count")).first()
    return row[0], row[1] or 0


def count_at_most(sorted_values: Column, v: Column, max_size: int) -> Column:
    """Number of elements of an ascending array that are <= v, by binary lifting.

    ``max_size`` bounds the array length; the search takes log2(max_size) steps.
    """
    step, steps = 1, []
    while step * 2 <= max(1, max_size):
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda p, s: F.when(
            (p + s <= F.size(sorted_values)) & (F.try_element_at(sorted_values, p + s) <= v), p + s
        ).otherwise(p),
    )


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    weight_cols: list[str],
    blocks: int | None = DEFAULT_BLOCKS,
) -> DataFrame:
    """Add, for every weight column w, ``cum_<w>`` (total of w over the rows of
    the group whose order value is <= this row's), ``at_<w>`` (total of w over
    rows with exactly this order value) and ``total_<w>`` (the group's total).

    Order values must be non-NULL; rows may repeat an order value, and all rows
    with one value share its totals. ``blocks`` of None writes ``df`` once and sizes
    the blocks from it.
    """
    g = list(group_cols)
    groups = None
    if blocks is None and g:
        df = checkpointed(df)
        groups, largest = group_sizes(df, g)
        blocks = max(1, math.ceil(largest / VALUES_PER_BLOCK))
    if not g:
        keyed = df.withColumn("_all", F.lit(0))
        out = running_totals(keyed, ["_all"], order_col, weight_cols, blocks)
        return out.drop("_all")
    if blocks <= 1:
        # one sorted window per group is small enough
        upto = Window.partitionBy(*g).orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        same = Window.partitionBy(*g).orderBy(order_col).rangeBetween(Window.currentRow, Window.currentRow)
        whole_group = Window.partitionBy(*g)
        return df.select(
            *df.columns,
            *[F.sum(w).over(upto).alias(f"cum_{w}") for w in weight_cols],
            *[F.sum(w).over(same).alias(f"at_{w}") for w in weight_cols],
            *[F.sum(w).over(whole_group).alias(f"total_{w}") for w in weight_cols],
        )
    probs = [i / blocks for i in range(1, blocks)]
    bounds = df.groupBy(*g).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(order_col, probs, blocks * 20))).alias("_bounds")
    )
    with_block = (
        join_groups(df, bounds, g, size=groups and groups * blocks)
        .withColumn("_block", count_at_most(F.col("_bounds"), F.col(order_col), blocks - 1))
        .drop("_bounds")
    )
    # equal values always share a block, so ties never straddle two blocks
    within = Window.partitionBy(*g, "_block").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same = Window.partitionBy(*g, "_block").orderBy(order_col).rangeBetween(Window.currentRow, Window.currentRow)
    local = with_block.withColumns(
        {
            **{f"_local_{w}": F.sum(w).over(within) for w in weight_cols},
            **{f"at_{w}": F.sum(w).over(same) for w in weight_cols},
        }
    )
    block_totals = with_block.groupBy(*g, "_block").agg(
        *[F.sum(w).alias(f"_block_{w}") for w in weight_cols]
    )
    ordered_blocks = Window.partitionBy(*g).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*g)
    offsets = block_totals.select(
        *g,
        "_block",
        *[(F.sum(f"_block_{w}").over(ordered_blocks) - F.col(f"_block_{w}")).alias(f"_offset_{w}") for w in weight_cols],
        *[F.sum(f"_block_{w}").over(whole).alias(f"total_{w}") for w in weight_cols],
    )
    out = join_groups(local, offsets, [*g, "_block"], size=groups and groups * blocks)
    return out.select(
        *df.columns,
        *[(F.col(f"_offset_{w}") + F.col(f"_local_{w}")).alias(f"cum_{w}") for w in weight_cols],
        *[F.col(f"at_{w}") for w in weight_cols],
        *[F.col(f"total_{w}") for w in weight_cols],
    )
