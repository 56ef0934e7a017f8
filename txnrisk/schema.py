"""Column names and feature roles of the transfer data model."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six model features, in the order used for ranking and tie-breaking.
TRANSFER_FEATURES = (
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
# The five numeric measures (all features but the category).
MEASURES = TRANSFER_FEATURES[1:]
LABEL = "isFraud"
FLAG = "isFlaggedFraud"
KEY = "txn_id"
# Transfer types as the feed is supposed to carry them.
KNOWN_TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")
# Columns of a raw CSV upload that map onto the typed transfer schema.
CSV_TEXT_COLUMNS = ("type", "nameOrig", "nameDest")
CSV_INT_COLUMNS = ("step", "isFraud", "isFlaggedFraud")
CSV_DOUBLE_COLUMNS = MEASURES
CSV_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered feature names, which of them are categorical, and the label.

    The order matters: equal gains go to the earlier feature.
    """

    features: tuple[str, ...] = TRANSFER_FEATURES
    categorical: frozenset[str] = field(default_factory=lambda: frozenset({"type"}))
    label: str = LABEL

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f not in self.categorical)

    def ordinal(self, feature: str) -> int:
        return self.features.index(feature)

    def only(self, features) -> "FeatureSpec":
        keep = tuple(f for f in self.features if f in set(features))
        return FeatureSpec(keep, frozenset(self.categorical & set(keep)), self.label)


TRANSFER_SPEC = FeatureSpec()
MEASURE_SPEC = TRANSFER_SPEC.only(MEASURES)

# Columns of a tree node table (one row per node).
TREE_NODE_COLUMNS = (
    "path",
    "parent_path",
    "depth",
    "branch_feature",
    "category",
    "bucket",
    "lo",
    "hi",
    "split_feature",
    "gain",
    "n",
    "n_pos",
    "prediction",
    "stop_reason",
)
TREE_NODE_DDL = (
    "path string, parent_path string, depth int, branch_feature string, category string, "
    "bucket int, lo double, hi double, split_feature string, gain double, n bigint, "
    "n_pos bigint, prediction int, stop_reason string"
)
