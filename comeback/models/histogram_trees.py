"""Trains gradient-boosted trees on a large table by aggregating histograms, with one Spark job per tree level.

The algorithm follows MLlib: the first tree fits the label at full weight, later trees fit the loss gradient, and each
split maximizes variance reduction. The result is an MLlib model. MLlib's trainer stores one object per row, with an
integer per feature, and scans all of them at every level. Here a row's bins are bundled into a few compact codes, one
count covers all features in a bundle, and only the smaller of two sibling nodes is aggregated (histogram subtraction).

Residuals are summed as fixed-point integers, so the sums are exact and the trees do not depend on row order or
partitioning. Ties in gain go to the first split.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.models.bundles import BINNED_BLOCK_ROWS, FeatureBundler
from comeback.models.training_rows import (
    Block,
    block_table,
    rebalance_blocks,
    reduced,
    unpack_blocks,
)
from comeback.session import cached_rdd

# Pickle this module by value so executors do not need the library installed. Task closures must not reference a
# `Booster`, which depends on the library's other modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 4_000_000
# Below this fraction of ROWS_PER_TASK, task overhead exceeds the time spent processing rows.
MIN_TASK_SHARE = 0.2
# Each round's predictions depend on the previous round's. Recompute from the packed rows this often to truncate lineage.
ROUNDS_PER_LINEAGE = 12


class Split(NamedTuple):
    """A split that sends rows with `feature` above `threshold` right. The feature's bins up to `last_left` go left."""

    feature: int
    threshold: float
    gain: float
    last_left: int


@dataclass
class Tree:
    """A binary tree rooted at node 1, where node n has children 2n and 2n + 1. `sizes` holds weighted row counts."""

    weight: float
    means: np.ndarray
    sizes: np.ndarray
    splits: dict[int, Split] = field(default_factory=dict)

    def masks(self, nodes: Sequence[int], bin_features: np.ndarray) -> np.ndarray:
        """Return a bitmask per bin, with one bit per node (up to 64), set if the bin satisfies all ancestor splits."""
        bins = np.arange(len(bin_features))
        masks = np.zeros(len(bins), np.min_scalar_type(2 ** len(nodes) - 1))
        for bit, node in enumerate(nodes):
            reaches_node = np.ones(len(bins), bool)
            for child in (node >> shift for shift in range(node.bit_length() - 1)):
                split = self.splits[child // 2]
                reaches_node &= (bin_features != split.feature) | (
                    (bins > split.last_left) == child % 2
                )
            masks |= reaches_node.astype(masks.dtype) << bit
        return masks

    def leaves(self, bin_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `masks` of all leaves and each leaf's weighted prediction."""
        nodes = sorted(
            {1, *(2 * node + side for node in self.splits for side in (0, 1))}
            - self.splits.keys()
        )
        return self.masks(nodes, bin_features), self.weight * self.means[nodes]


@dataclass(frozen=True)
class Booster:
    """Trains trees on rows weighted by `weights[kind]`. Histogram axes are (count or residual sum, kind, bin)."""

    packing: FeatureBundler
    is_classifier: bool
    weights: tuple[float, float]
    depth: int
    step: float

    def rounds(
        self, examples: DataFrame, count: int
    ) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree with the training and validation row counts and the ensemble's total errors so far.

        `examples` has `count` rows with `trains`, `is_validation`, `label`, `kind` and the feature columns. Close the
        iterator to unpersist the cached data.
        """
        leaves = []
        trees = []
        persisted = []
        root_counts = None
        with cached_rdd(self._packed(examples, count)) as packed:
            error_bound = packed.map(
                lambda block: float(np.abs(block["label"]).max())
            ).max()
            blocks = packed
            try:
                while True:
                    tree = Tree(
                        self.step if trees else 1.0,
                        *np.zeros((2, 2 ** (self.depth + 1))),
                    )
                    unit = _fixed_point_unit(
                        4.0 if self.is_classifier else 2 * error_bound, count
                    )
                    aggregate = partial(self._measure, blocks, tree, unit)
                    (root_hist,), errors = aggregate([1])
                    if len(persisted) > 1:
                        persisted.pop(0).unpersist()
                    if trees:
                        yield trees[-1], errors
                        root_hist[0] = root_counts
                    root_counts = root_hist[0]
                    self._grow(tree, root_hist, unit, aggregate)
                    trees.append(tree)
                    leaves.append(tree.leaves(self.packing.cell_features))
                    error_bound += tree.weight * np.abs(tree.means).max()
                    base, pending = (
                        (blocks, leaves[-1:])
                        if len(trees) % ROUNDS_PER_LINEAGE
                        else (packed, leaves[:])
                    )
                    blocks = base.mapPartitions(
                        partial(_update_predictions, self.is_classifier, pending)
                    )
                    # Any other storage level would compress the blocks and decompress them again for each tree level.
                    persisted.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            finally:
                for blocks in persisted:
                    blocks.unpersist()

    def as_mllib_model(
        self, spark: SparkSession, trees: Sequence[Tree]
    ) -> GBTClassificationModel | GBTRegressionModel:
        """Build an MLlib model for scoring and persistence. Node impurities are never computed and are set to NaN."""
        new_array = spark.sparkContext._gateway.new_array
        num_features = len(self.packing.possible_values)
        (
            leaf_node,
            internal_node,
            continuous_split,
            variance_calculator,
            tree_model,
            classifier,
            regressor,
        ) = (
            getattr(spark._jvm, f"org.apache.spark.{name}")
            for name in (
                "ml.tree.LeafNode",
                "ml.tree.InternalNode",
                "ml.tree.ContinuousSplit",
                "mllib.tree.impurity.VarianceCalculator",
                "ml.regression.DecisionTreeRegressionModel",
                "ml.classification.GBTClassificationModel",
                "ml.regression.GBTRegressionModel",
            )
        )
        double = spark._jvm.double

        def to_java_array(java_class, values: Sequence):
            java_array = new_array(java_class, len(values))
            for index, value in enumerate(values):
                java_array[index] = value
            return java_array

        def build_node(tree: Tree, node: int):
            mean = float(tree.means[node])
            size = float(tree.sizes[node])
            stats = variance_calculator(
                to_java_array(double, [size, size * mean, math.nan]), round(size)
            )
            if not (split := tree.splits.get(node)):
                return leaf_node(mean, math.nan, stats)
            children = build_node(tree, 2 * node), build_node(tree, 2 * node + 1)
            return internal_node(
                mean,
                math.nan,
                split.gain,
                *children,
                continuous_split(split.feature, split.threshold),
                stats,
            )

        models = to_java_array(
            tree_model,
            [tree_model("tree", build_node(tree, 1), num_features) for tree in trees],
        )
        weights = to_java_array(double, [tree.weight for tree in trees])
        if self.is_classifier:
            return GBTClassificationModel(
                classifier("boosted_classifier", models, weights, num_features, 2)
            )
        return GBTRegressionModel(
            regressor("boosted_regressor", models, weights, num_features)
        )

    def _packed(self, examples: DataFrame, count: int) -> RDD[Block]:
        """Pack the examples into evenly partitioned, bundled blocks. Binning comes first to keep the shuffle small."""
        label = 2 * F.col("label") - 1 if self.is_classifier else F.col("label")
        rows = examples.withColumn("label", label).select(
            self.packing.handover.as_array().alias("values")
        )
        binned = block_table(rows, BINNED_BLOCK_ROWS, self.packing.binned)
        rebalanced = rebalance_blocks(
            binned, count, ROWS_PER_TASK, math.ceil(ROWS_PER_TASK * MIN_TASK_SHARE)
        )
        return unpack_blocks(rebalanced).mapPartitions(self.packing.bundled)

    def _grow(
        self,
        tree: Tree,
        root_hist: np.ndarray,
        unit: float,
        aggregate: Callable[[list[int]], tuple],
    ) -> None:
        """Grow the tree level by level. `aggregate` computes the histograms of the given leaves."""
        histograms, is_seen = {1: root_hist}, root_hist[0].any(axis=0)
        for level in range(1, self.depth + 1):
            parents = [
                node
                for node, hist in histograms.items()
                if self._split(tree, node, hist, unit, is_seen)
            ]
            if level == self.depth or not parents:
                return
            smaller_children = [
                min(2 * node, 2 * node + 1, key=tree.sizes.item) for node in parents
            ]
            child_hists = dict(zip(smaller_children, aggregate(smaller_children)[0]))
            histograms = child_hists | {
                node ^ 1: histograms[node // 2] - hist
                for node, hist in child_hists.items()
            }

    def _split(
        self, tree: Tree, node: int, hist: np.ndarray, unit: float, is_seen: np.ndarray
    ) -> bool:
        """Apply the node's best split if it has positive gain, and return whether the node was split."""

        def size_and_mean(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            size, residual = self.weights[0] * sums[:, 0] + self.weights[1] * sums[:, 1]
            return size, unit * residual / np.where(size > 0, size, 1)

        features = self.packing.cell_features
        total = hist[..., features == 0].sum(axis=-1, keepdims=True)
        # Each preceding feature adds the total once. Any overflow in the cumulative sum cancels in the subtraction.
        left = hist.cumsum(axis=-1) - features * total
        (left_size, left_mean), (right_size, right_mean) = size_and_mean(
            left
        ), size_and_mean(total - left)
        (tree.sizes[node],), (tree.means[node],) = size_and_mean(total)
        mean_diff = np.abs(left_mean - right_mean)
        gains = left_size * right_size * np.where(mean_diff > unit, mean_diff, 0) ** 2
        best_bin = int(gains.argmax())
        children = [2 * node, 2 * node + 1]
        if gains[best_bin] <= 0:
            return False
        tree.splits[node] = self._split_after(
            best_bin, is_seen, float(gains[best_bin] / tree.sizes[node] ** 2)
        )
        tree.sizes[children] = left_size[best_bin], right_size[best_bin]
        tree.means[children] = left_mean[best_bin], right_mean[best_bin]
        return True

    def _split_after(self, bin_index: int, is_seen: np.ndarray, gain: float) -> Split:
        """Return a split at the midpoint between a bin's value and the next value seen in the training data."""
        features = self.packing.cell_features
        values = np.concatenate(self.packing.possible_values)
        threshold = (
            float(
                values[bin_index]
                + values[bin_index + 1 + is_seen[bin_index + 1 :].argmax()]
            )
            / 2
        )
        last_left = np.flatnonzero(
            (features == features[bin_index]) & (values <= threshold)
        )[-1]
        return Split(int(features[bin_index]), threshold, gain, int(last_left))

    def _measure(
        self, blocks: RDD[Block], tree: Tree, unit: float, nodes: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the training histograms of the leaves in `nodes` and the blocks' `errors` in one Spark job.

        Every root has the same rows, so root counts are only computed for the first tree.
        """
        masks = tree.masks(nodes, self.packing.cell_features)
        sums = blocks.mapPartitions(
            partial(
                _compute_partition_histograms,
                self.is_classifier,
                unit,
                masks,
                len(nodes),
            )
        )
        return reduced(
            sums, lambda acc, x: tuple(map(np.add, acc, x)), 4 * len(nodes) * len(masks)
        )


def _compute_partition_histograms(
    is_classifier: bool,
    unit: float,
    masks: np.ndarray,
    node_count: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's histograms and errors. Rows are aggregated by code, then scatter-added into the bins."""
    histograms = np.zeros((node_count, 2, 2, len(masks)), np.int64)
    errors = 0
    codebook, sums, is_root = [], [], node_count == 1 and masks.all()

    def scatter_to_bins() -> None:
        for bins, by_code in zip(codebook, sums):
            bin_indices = bins.ravel().astype(np.intp)
            for stat, kind, node in np.argwhere(by_code.any(axis=-1)):
                np.add.at(
                    histograms[node, stat, kind],
                    bin_indices,
                    np.tile(by_code[stat, kind, node], len(bins)),
                )

    for block in blocks:
        if "codebook" in block:
            scatter_to_bins()
            codebook, code_masks = block["codebook"], _build_code_masks(
                masks, block["codebook"]
            )
            sums = [
                np.zeros((2, 2, node_count, bins.shape[1]), np.int64)
                for bins in codebook
            ]
        errors += block.get("errors", 0)
        if not block["trains"]:
            continue
        rows = slice(None)
        if not is_root:
            bits = _node_bits(code_masks, block["codes"])
            rows = np.flatnonzero(bits != 0)
            nodes = _bit_indices(bits.take(rows))
        quantized_residuals = np.rint(
            _compute_residuals(is_classifier, block, rows) / unit
        ).astype(np.int64)
        for codes, by_code in zip(block["codes"], sums):
            counts, residual_sums = (
                stat_sums.reshape(-1) for stat_sums in by_code[:, block["kind"]]
            )
            flat_indices = (
                codes.astype(np.intp)
                if is_root
                else nodes * by_code.shape[-1] + codes.take(rows)
            )
            np.add.at(residual_sums, flat_indices, quantized_residuals)
            if not is_root or "prediction" not in block:
                np.add.at(counts, flat_indices, 1)
    scatter_to_bins()
    yield histograms, errors


def _compute_residuals(
    is_classifier: bool, block: Block, rows: np.ndarray | slice
) -> np.ndarray:
    """Return the label for the first tree, otherwise the negative gradient of MLlib's log loss or squared error."""
    label = block["label"][rows].astype(float)
    if "prediction" not in block:
        return label
    prediction = block["prediction"][rows]
    return (
        4 * label / (1 + np.exp(2 * label * prediction))
        if is_classifier
        else 2 * (label - prediction)
    )


def _update_predictions(
    is_classifier: bool, leaves: Sequence[tuple], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Yield each block with the given trees' leaf values added to its predictions and its `errors` recomputed."""
    for block in blocks:
        if "codebook" in block:
            trees = [
                (_build_code_masks(masks, block["codebook"]), values)
                for masks, values in leaves
            ]
        prediction = block.get("prediction", 0.0)
        label = block["label"]
        for code_masks, values in trees:
            prediction = prediction + values.take(
                _bit_indices(_node_bits(code_masks, block["codes"]))
            )
        row_errors = (
            (prediction > 0) != (label > 0)
            if is_classifier
            else (prediction - label) ** 2
        )
        errors = np.zeros((2, 2))
        errors[:, int(block["is_validation"])] = len(label), row_errors.sum()
        yield block | {"prediction": prediction, "errors": errors}


def _build_code_masks(
    masks: np.ndarray, codebook: Sequence[np.ndarray]
) -> dict[int, np.ndarray]:
    """Return the bitmask of reachable nodes for each bundle and code, omitting bundles that filter out no rows."""
    all_nodes = np.bitwise_or.reduce(masks)
    by_bundle = [np.bitwise_and.reduce(masks.take(bins)) for bins in codebook]
    return {
        bundle: bits
        for bundle, bits in enumerate(by_bundle)
        if (bits != all_nodes).any()
    } or {0: by_bundle[0]}


def _node_bits(code_masks: dict[int, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Return each row's node bit, or 0 if no node matches. Takes one lookup per bundle regardless of tree depth."""
    return reduce(
        np.bitwise_and,
        (bits.take(codes[bundle]) for bundle, bits in code_masks.items()),
    )


def _bit_indices(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits - 1).astype(np.intp)


def _fixed_point_unit(max_residual: float, count: int) -> float:
    """Return a power-of-two unit such that the sum of `count` residuals of up to `max_residual` fits in 64 bits."""
    return 2.0 ** (math.frexp(max_residual)[1] - min(40, 62 - count.bit_length()))
