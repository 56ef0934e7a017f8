"""MLlib binary tree and forest baselines on numeric features.

Both fit with MLlib's distributed tree learners, which bin features once and
grow trees level by level on the executors. Thresholds come from ``max_bins``
quantile bins, so they are approximate by design.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MLlib keeps every training row with one sample weight per tree, about 500 bytes for
# 100 trees, and reads a whole partition of them in one task.
ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class BaselineParams:
    max_depth: int = 4
    num_trees: int = 100
    max_bins: int = 32
    seed: int = 13241


def assemble(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Add a ``features`` vector of the given numeric columns and a double ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return assembler.transform(df).withColumn("label", F.col(label).cast("double"))


def in_bounded_partitions(df: DataFrame, most: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` with about ``most`` rows in a partition at most; unchanged if it is so already."""
    sizes = df.groupBy(F.spark_partition_id()).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return df.repartition(math.ceil(total / most)) if (largest or 0) > most else df


def _predictions(model, test: DataFrame, keep: list[str]) -> DataFrame:
    scored = model.transform(test)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def fit_predict_tree(train: DataFrame, test: DataFrame, features: list[str], label: str, keep: list[str],
                     params: BaselineParams = BaselineParams()) -> DataFrame:
    """Binary entropy tree; prediction and leaf fraud share for every test row."""
    learner = DecisionTreeClassifier(
        maxDepth=params.max_depth, impurity="entropy", maxBins=params.max_bins, seed=params.seed
    )
    model = learner.fit(assemble(in_bounded_partitions(train), features, label))
    return _predictions(model, assemble(test, features, label), keep)


def fit_predict_forest(train: DataFrame, test: DataFrame, features: list[str], label: str, keep: list[str],
                       params: BaselineParams = BaselineParams()) -> DataFrame:
    """Forest of Gini trees on bootstrap samples with sqrt feature sampling per split."""
    learner = RandomForestClassifier(
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    model = learner.fit(assemble(in_bounded_partitions(train), features, label))
    return _predictions(model, assemble(test, features, label), keep)
