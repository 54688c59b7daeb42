"""Vectorized batch scoring for gradient-boosted trees.

MLlib's `transform` makes a function call to bin every feature of every row and builds several vectors per row, which
costs far more than traversing the trees. This module reads only the features used in splits and evaluates each split
with one comparison per batch.
"""

import math
import re
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.models.bins import MAX_BINS, Bins
from comeback.models.bundles import assign_bins
from comeback.models.handover import PackedFeatureLayout

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Fork(NamedTuple):
    """An internal node. Rows whose `feature` bin exceeds `last_left` go right. A child is a `Fork` or a leaf index."""

    feature: str
    last_left: int
    left: "Fork | int"
    right: "Fork | int"


def sum_tree_predictions(
    ensemble: GBTClassificationModel | GBTRegressionModel,
    feature_names: Sequence[str],
    bins: Bins,
) -> Column:
    """Return the weighted sum of trees fitted on `feature_names`: a regression prediction, or half the log odds."""
    debug_string = ensemble.toDebugString
    weights = list(ensemble.treeWeights)
    edges = dict(bins.edges)
    trees = [
        _parse_tree(text, feature_names)
        for text in re.split(r"Tree \d+ ", debug_string)[1:]
    ]
    used = sorted(
        {
            feature_names[int(index)]
            for index, _, _ in NODE_LINE_PATTERN.findall(debug_string)
            if index
        }
    )
    layout = PackedFeatureLayout(
        [name for name in used if name in edges],
        [name for name in used if name not in edges],
    )

    @F.arrow_udf("double")
    def tree_sums(packed_features: pa.Array) -> pa.Array:
        columns = layout.columns(packed_features)
        columns |= {
            name: assign_bins(columns[name], edges[name], MAX_BINS - 1)
            for name in used
            if name in edges
        }
        sums = np.zeros(len(packed_features))
        for (root, leaf_values), weight in zip(trees, weights, strict=True):
            sums += (weight * leaf_values).take(_predict_leaf_indices(root, columns))
        return pa.array(sums)

    return tree_sums(layout.as_array())


def _parse_tree(
    debug_string: str, feature_names: Sequence[str]
) -> tuple[Fork | int, np.ndarray]:
    """Parse a tree's root and leaf values from its MLlib debug string, which lists nodes in preorder."""
    matches = NODE_LINE_PATTERN.finditer(debug_string)
    leaf_values = []

    def parse_node() -> Fork | int:
        index, threshold, value = next(matches).groups()
        if index:
            return Fork(
                feature_names[int(index)],
                math.floor(float(threshold)),
                parse_node(),
                parse_node(),
            )
        leaf_values.append(float(value))
        return len(leaf_values) - 1

    return parse_node(), np.array(leaf_values)


def _predict_leaf_indices(
    node: Fork | int, columns: dict[str, np.ndarray]
) -> np.ndarray | np.uint16:
    if isinstance(node, int):
        return np.uint16(node)
    left = _predict_leaf_indices(node.left, columns)
    right = _predict_leaf_indices(node.right, columns)
    return left + (columns[node.feature] > node.last_left) * (right - left)
