"""Compress binned training data to speed up the hundreds of passes made during boosting.

Adjacent features have few distinct value combinations: sine and cosine pairs vary together, and indicators are mutually
exclusive. Each task therefore bundles and dictionary-encodes them as one two-byte code per row and bundle. This is
lossless, since a codebook maps codes to histogram cells, and each pass aggregates a few codes, not dozens of features.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from comeback.models.bins import MAX_BINS
from comeback.models.handover import PackedFeatureLayout
from comeback.models.training_rows import Block

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grouping columns, whose values are constant within a bundled block.
TRAITS = ("trains", "is_validation", "kind")

BINNED_BLOCK_ROWS = 10_000
BUNDLED_BLOCK_ROWS = 24_000
# Maximum number of one-byte bin indices that a task buffers at once. The buffered rows share a codebook.
BINS_PER_CODEBOOK = 2**26
# Cap each bundle's code count, and its code count times feature count, so that its sums fit in the CPU cache.
MAX_CODES = 2**13
MAX_BUNDLE_CELLS = 2**16


class FeatureBundler:
    """Maps each feature value to its index in `possible_values`, then encodes those indices as bundle codes.

    The possible values are the bin numbers defined by `edges`, or 0 and 1 for an indicator, whose edges are None. A
    histogram has one cell per possible value of each feature, in order.
    """

    def __init__(self, edges: dict[str, Sequence[float] | None]):
        self.edges = edges
        self._numbers = {
            name: bin_edges
            for name, bin_edges in edges.items()
            if bin_edges is not None
        }
        self.handover = PackedFeatureLayout(
            ["label", *self._numbers],
            [*TRAITS, *(name for name in edges if edges[name] is None)],
        )
        self.possible_values = [
            [0, 1] if bin_edges is None else [*range(len(bin_edges) + 1), MAX_BINS - 1]
            for bin_edges in edges.values()
        ]
        self.cell_features = np.repeat(
            np.arange(len(edges)), list(map(len, self.possible_values))
        )

    def binned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Unpack a `handover` array into `TRAITS`, `label` and per-feature bin indices. Nulls go in the last bin."""
        columns = self.handover.columns(batch.column(0))
        bin_indices = {
            name: assign_bins(columns[name], edges, len(edges) + 1)
            for name, edges in self._numbers.items()
        }
        return pa.record_batch(columns | bin_indices)

    def bundled(self, binned_blocks: Iterable[Block]) -> Iterator[Block]:
        """Yield blocks containing their `TRAITS` values, a `label` per row, and an array of `codes` per bundle.

        A block's `codebook` applies until a later block replaces it. Per bundle, it maps (feature, code) to a cell.
        """
        for blocks in batched(
            binned_blocks,
            max(1, BINS_PER_CODEBOOK // (BINNED_BLOCK_ROWS * len(self.edges))),
        ):
            codes, codebook = self._bundles(blocks)
            label, key_cols = _downcast_lossless(_concat_column(blocks, "label")), [
                _concat_column(blocks, name) for name in TRAITS
            ]
            group_ids = sum(
                col.astype(np.uint8) << bit for bit, col in enumerate(key_cols)
            )
            header = {"codebook": codebook}
            for group_id in np.flatnonzero(np.bincount(group_ids)):
                row_indices = np.flatnonzero(group_ids == group_id)
                group_key = {
                    name: col[row_indices[0]].item()
                    for name, col in zip(TRAITS, key_cols)
                }
                for chunk in np.array_split(
                    row_indices, math.ceil(len(row_indices) / BUNDLED_BLOCK_ROWS)
                ):
                    yield header | group_key | {
                        "label": label.take(chunk),
                        "codes": codes.take(chunk, axis=1),
                    }
                    header = {}

    def _bundles(self, blocks: Sequence[Block]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the codes and codebook. Greedily add features to the current bundle, up to its size limits."""
        codes, codebook, offset = [], [], 0
        for name, num_bins in zip(self.edges, map(len, self.possible_values)):
            bin_indices = _concat_column(blocks, name)
            cells = np.arange(offset, offset + num_bins, dtype=np.int32)
            offset += num_bins
            if codes:
                pair_ids = codes[-1].astype(np.intp) * num_bins + bin_indices
                is_seen = np.bincount(pair_ids) > 0
                prev_codes, feature_bins = np.divmod(np.flatnonzero(is_seen), num_bins)
                if len(feature_bins) <= min(
                    MAX_CODES, MAX_BUNDLE_CELLS // (len(codebook[-1]) + 1)
                ):
                    codes[-1] = (is_seen.cumsum() - 1).astype(np.uint16).take(pair_ids)
                    codebook[-1] = np.vstack(
                        [codebook[-1][:, prev_codes], cells[feature_bins]]
                    )
                    continue
            codes.append(bin_indices.astype(np.uint16))
            codebook.append(cells[None])
        return np.array(codes), codebook


def assign_bins(
    values: np.ndarray, edges: Sequence[float], null_bin: int
) -> np.ndarray:
    """Return each value's bin index (the number of edges at or below it), or `null_bin` for NaN."""
    return sum(
        (values >= edge for edge in edges if edge < math.inf),
        np.isnan(values) * np.uint8(null_bin),
    )


def _concat_column(blocks: Sequence[Block], name: str) -> np.ndarray:
    return np.concatenate([block[name] for block in blocks])


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to int8 or int16 if lossless; otherwise return the values unchanged."""
    for dtype in (np.int8, np.int16):
        downcast = values.clip(-np.iinfo(dtype).max, np.iinfo(dtype).max).astype(dtype)
        if np.array_equal(downcast, values):
            return downcast
    return values
