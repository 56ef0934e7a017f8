"""Class-balance and data-quality profiles of a labelled table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.materialize import checkpointed


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (NULL its own row), the labelled total and the class count."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    labelled_n = F.sum(F.when(F.col(label).isNotNull(), F.col("n")).otherwise(0)).over(everything)
    classes = F.sum(F.when(F.col(label).isNotNull(), 1).otherwise(0)).over(everything)
    return per.select(label, "n", labelled_n.cast("long").alias("total"), classes.cast("int").alias("classes"))


def category_label_counts(df: DataFrame, category: str, label: str) -> DataFrame:
    return df.groupBy(category, label).agg(F.count(F.lit(1)).alias("n"))


def positives_by_category(df: DataFrame, category: str, label: str, positive=1) -> DataFrame:
    return df.where(F.col(label) == positive).groupBy(category).agg(F.count(F.lit(1)).alias("n_fraud"))


def positive_mean(df: DataFrame, value: str, label: str, positive=1) -> DataFrame:
    v = F.nanvl(F.col(value), F.lit(None).cast("double"))
    return df.where(F.col(label) == positive).agg(F.avg(v).alias("mean_oldbalance"), F.count(v).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def majority_class(df: DataFrame, group: str, label: str) -> DataFrame:
    """Most frequent label per group; ties go to the smaller label."""
    per = df.where(F.col(label).isNotNull()).groupBy(group, label).agg(F.count(F.lit(1)).alias("c"))
    return per.groupBy(group).agg(
        F.min_by(label, F.struct(-F.col("c"), F.col(label))).alias("majority"),
        F.sum("c").alias("n"),
        F.max("c").alias("n_majority"),
    )


def class_balance(df: DataFrame, group: str, label: str, value: str, positive=1) -> DataFrame:
    """Rows, positive rows, unlabelled rows, positive share and mean ``value`` of positives per group."""
    pos = F.col(label) == positive
    v = F.nanvl(F.col(value), F.lit(None).cast("double"))
    out = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("n_fraud"),
        F.count_if(F.col(label).isNull()).alias("n_unlabelled"),
        F.avg(F.when(pos, v)).alias("mean_oldbalance_fraud"),
    )
    return out.select(
        group,
        "n",
        "n_fraud",
        "n_unlabelled",
        F.try_divide(F.col("n_fraud"), F.col("n") - F.col("n_unlabelled")).cast("double").alias("fraud_share"),
        "mean_oldbalance_fraud",
    )


def missing_value_profile(df: DataFrame, numeric: list[str], other: list[str]) -> DataFrame:
    """NULL, NaN, exact-zero and distinct-value counts per column.

    Each column's values are counted on their own, so a task holds the distinct values
    of one column at a time. ``df`` is written once, as every column reads it.
    """
    rows = checkpointed(df)
    profiles = []
    for c in [*other[:1], *numeric, *other[1:]]:
        value, n = F.col("value"), F.col("n")
        nan = F.isnan(value) if c in numeric else F.lit(False)
        zero = value == 0 if c != other[0] else F.lit(False)
        rows_where = lambda found: F.coalesce(F.sum(F.when(found, n)), F.lit(0)).cast("long")
        profiles.append(
            rows.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n")).agg(
                F.lit(c).alias("feature"),
                rows_where(value.isNull()).alias("n_null"),
                rows_where(nan).alias("n_nan"),
                rows_where(zero).alias("n_zero"),
                F.count_if(value.isNotNull() & ~nan).alias("n_distinct"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def _any(predicates) -> "F.Column":
    return F.greatest(*[F.coalesce(p, F.lit(False)).cast("int") for p in predicates]) == 1


VALIDATION_CHECKS = (
    "repeated_delivery",
    "label_null",
    "label_not_binary",
    "type_null",
    "type_unknown",
    "measure_null",
    "measure_nan",
    "measure_negative",
)


def validation_counts(df: DataFrame, key: str, label: str, category: str, known: list[str], measures: list[str]) -> DataFrame:
    """Rows failing each model-table check (a row may fail several), zero when none fail."""
    m = [F.col(c) for c in measures]
    row_checks = df.agg(
        F.count_if(F.col(label).isNull()).alias("label_null"),
        F.count_if(F.col(label).isNotNull() & ~F.col(label).isin(0, 1)).alias("label_not_binary"),
        F.count_if(F.col(category).isNull()).alias("type_null"),
        F.count_if(F.col(category).isNotNull() & ~F.col(category).isin(*known)).alias("type_unknown"),
        F.count_if(_any([c.isNull() for c in m])).alias("measure_null"),
        F.count_if(_any([F.isnan(c) for c in m])).alias("measure_nan"),
        F.count_if(_any([c < 0 for c in m])).alias("measure_negative"),
    )
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n"))
        .select(F.lit("repeated_delivery").alias("check"), "n")
    )
    per_check = row_checks.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in VALIDATION_CHECKS[1:]]))
    )
    return repeated.unionByName(per_check)


def require_binary_labels(df: DataFrame, label: str) -> None:
    """Stop a dependent job when a label other than 0 or 1 is present."""
    bad = df.where(F.col(label).isNotNull() & ~F.col(label).isin(0, 1)).limit(1).count()
    if bad:
        raise ValueError(f"{label} must be 0 or 1; found other values")
