"""Front coding and LCP loser tree merging for sorted runs of fixed-width byte strings (Bingmann et al., 2017).

Strings are stored as matrix rows. Each has an LCP: the length of its longest common prefix with the previous row.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Splitters partition a merge into this many key ranges. Their trees advance together, one array operation per level.
NUM_TREES = 1_024
SAMPLES_PER_TREE = 16

EXHAUSTED = -1


def to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Return the rows as byte strings that NumPy sorts and searches lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def compute_lcps(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(
    rows: np.ndarray, lcps: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Return the bytes selected by `valid_mask`, omitting the prefix each row shares with the previous row."""
    return rows[valid_mask & _mask_from_column(lcps, rows.shape[1])]


def front_decode(
    encoded: np.ndarray, lcps: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Decode front-coded rows, zero-filling unused cells. Runs may be concatenated, since each starts with LCP 0."""
    rows = np.zeros(valid_mask.shape, np.uint8)
    rows[valid_mask & _mask_from_column(lcps, valid_mask.shape[1])] = encoded
    pending_rows, column = np.flatnonzero(lcps), 0
    while len(pending_rows):
        follows_source = np.diff(pending_rows, prepend=-1) > 1
        source_rows = np.maximum.accumulate(
            np.where(follows_source, pending_rows - 1, 0)
        )
        rows[pending_rows, column] = rows[source_rows, column]
        column += 1
        pending_rows = pending_rows[lcps[pending_rows] > column]
    return rows


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the row order and its LCP array. Run `i` is `rows[bounds[i]:bounds[i + 1]]`.

    Each tree node stores the loser of its last comparison and the loser's LCP with the winner. After the overall winner
    is emitted, the next row of its run replays that leaf-to-root path, where all LCPs are relative to the emitted row.
    """
    num_rows, num_runs = len(rows), len(bounds) - 1
    num_leaves = 1 << (num_runs - 1).bit_length()
    range_bounds = _split_key_ranges(rows, bounds)
    starts, ends = range_bounds[:-1], range_bounds[1:]
    comparator = RowComparator(rows)

    # Index `num_rows` is the sentinel for an exhausted run. Its LCP makes it lose every comparison.
    successors = np.arange(1, num_rows + 1)
    successors[ends[ends > starts] - 1] = num_rows
    run_lcps = np.append(lcps.astype(np.int64), EXHAUSTED)
    row_to_leaf = num_leaves + np.repeat(np.arange(num_runs), np.diff(bounds))

    winners = np.full((len(starts), num_leaves), num_rows)
    winners[:, :num_runs] = np.where(ends > starts, starts, num_rows)
    winner_lcps = np.where(winners < num_rows, 0, EXHAUSTED)
    losers, loser_lcps = np.empty_like(winners), np.empty_like(winners)
    while (num_nodes := winners.shape[1] // 2) > 0:
        pairs, pair_lcps = winners.reshape(-1, 2).T, winner_lcps.reshape(-1, 2).T
        result = (
            arr.reshape(-1, num_nodes)
            for arr in comparator.play(pairs[0], pair_lcps[0], pairs[1], pair_lcps[1])
        )
        (
            winners,
            winner_lcps,
            losers[:, num_nodes : 2 * num_nodes],
            loser_lcps[:, num_nodes : 2 * num_nodes],
        ) = result

    order = np.empty(num_rows, np.int64)
    merged_lcps = np.empty(num_rows, np.int64)
    winners, winner_lcps, losers, loser_lcps = (
        arr.ravel() for arr in (winners, winner_lcps, losers, loser_lcps)
    )
    tree_offsets = num_leaves * np.arange(len(starts))
    out_pos = out_starts = (starts - bounds[:-1]).sum(axis=1)
    while (active := winners < num_rows).any():
        winners, winner_lcps, tree_offsets, out_pos = (
            arr[active] for arr in (winners, winner_lcps, tree_offsets, out_pos)
        )
        order[out_pos], merged_lcps[out_pos] = winners, winner_lcps
        out_pos, leaf, winners = out_pos + 1, row_to_leaf[winners], successors[winners]
        winner_lcps = run_lcps[winners]
        for level in range(1, num_leaves.bit_length()):
            node = tree_offsets + (leaf >> level)
            result = comparator.play(
                winners, winner_lcps, losers[node], loser_lcps[node]
            )
            winners, winner_lcps, losers[node], loser_lcps[node] = result

    boundaries = out_starts[(out_starts > 0) & (out_starts < num_rows)]
    merged_lcps[boundaries], _ = comparator.compare(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )
    return order, merged_lcps


class RowComparator:
    """Vectorized, LCP-aware comparison of row pairs."""

    def __init__(self, rows: np.ndarray):
        self._width = rows.shape[1]
        self._bytes = np.concatenate(
            [rows.ravel(), np.zeros(self._width + 8, np.uint8)]
        )
        self._eights = np.ndarray(rows.size + 1, "<u8", self._bytes, strides=(1,))
        self._tails = sliding_window_view(self._bytes, self._width + 1)

    def play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple:
        """Return the winners (smaller rows), their input LCPs, the losers, and the losers' LCPs with the winners.

        Both input LCPs are relative to the same smaller row, so the row with the longer LCP wins without reading any
        bytes. On a tie, the comparison starts after the known common prefix.
        """
        left_wins = left_lcp >= right_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != EXHAUSTED))
        if len(tied):
            loser_lcp[tied], left_wins[tied] = self.compare(
                left[tied], right[tied], loser_lcp[tied]
            )
        winner = np.where(left_wins, left, right)
        return winner, np.maximum(left_lcp, right_lcp), left + right - winner, loser_lcp

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP and whether the left row is <= the right row, skipping the first `known_lcp` bytes."""
        left_offset = left * self._width + known_lcp
        right_offset = right * self._width + known_lcp
        # Most pairs differ within eight bytes, where the trailing zeros of their XOR locate the first mismatch.
        xor = self._eights[left_offset] ^ self._eights[right_offset]
        extra_lcp = (np.bitwise_count((xor - 1) & ~xor) >> 3).astype(np.int64)
        if len(unresolved := np.flatnonzero(extra_lcp == 8)):
            mismatches = (
                self._tails[left_offset[unresolved]]
                != self._tails[right_offset[unresolved]]
            )
            mismatches[:, -1] = True
            extra_lcp[unresolved] = mismatches.argmax(axis=1)
        is_equal = known_lcp + extra_lcp >= self._width
        is_less = (
            self._bytes[left_offset + extra_lcp] < self._bytes[right_offset + extra_lcp]
        )
        return np.minimum(known_lcp + extra_lcp, self._width), is_equal | is_less


def _mask_from_column(start_columns: np.ndarray, width: int) -> np.ndarray:
    return np.take(
        np.arange(width) >= np.arange(width + 1)[:, None], start_columns, axis=0
    )


def _split_key_ranges(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each key range's start in each run, followed by the run ends. Row indices break ties between keys."""
    keys = to_sort_keys(rows)
    sample = np.random.default_rng(0).choice(
        len(keys), min(len(keys), NUM_TREES * SAMPLES_PER_TREE), replace=False
    )
    sample.sort()
    splitters = sample[np.argsort(keys[sample], kind="stable")][
        SAMPLES_PER_TREE::SAMPLES_PER_TREE
    ]
    splitter_keys = keys[splitters]
    split_points = [
        np.clip(
            splitters,
            *(
                start + keys[start:end].searchsorted(splitter_keys, side)
                for side in ("left", "right")
            ),
        )
        for start, end in pairwise(bounds)
    ]
    return np.vstack([bounds[:-1], np.column_stack(split_points), bounds[1:]])
