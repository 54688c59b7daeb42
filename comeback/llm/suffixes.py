"""Minimizer-based sampling of a sparse set of suffixes, sufficient to find every duplicate byte window.

A window's anchor is its minimizer: the position of its 12-byte substring with the smallest hash (Roberts et al.,
2004). The anchor depends only on the window's bytes, so identical windows select the same one, and about twenty
consecutive windows share an anchor. Only suffixes starting at anchors are sorted. Each is truncated at the end of its
last window and stores its left context back to the start of its first window.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from comeback.llm.sorted_runs import (
    to_sort_keys,
    compute_lcps,
    front_encode,
    front_decode,
)
from comeback.llm.texts import (
    GOLDEN,
    SCRAMBLE,
    Texts,
    sliding_uint64,
    mix64,
    is_run_start,
)

ANCHOR_BYTES = 12
MAX_WINDOW_BYTES = 128

# The three metadata bytes at the end of a row: the length from the anchor onward, the length of the left context, and
# a flag marking a single window that is partitioned by a hash of all its bytes.
AFTER, BEFORE, IS_SINGLE = -3, -2, -1

# Columns of a location in `Suffixes.places`. TAG distinguishes texts that share a doc_id. In periodic text one suffix
# represents a run of identical suffixes, and REACH is the distance to the last one.
DOC_ID, TAG, POSITION, REACH = range(4)
LOCATION_BYTES = 32


@dataclass(frozen=True)
class Suffixes:
    """Suffixes and their locations. A row holds a suffix and its reversed left context, zero-padded, then metadata."""

    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def joined(cls, parts: list["Suffixes"]) -> "Suffixes":
        return cls(
            np.concatenate([part.rows for part in parts]),
            np.concatenate([part.places for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.rows.take(indices, axis=0), self.places.take(indices, axis=0)
        )

    def spans(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return (document key, start, end) spans covering the given numbers of bytes before and after each anchor."""
        doc_ids, tags, positions, extents = self.places.T
        return np.column_stack(
            [doc_ids ^ tags, positions - before, positions + after + extents]
        )


@dataclass(frozen=True)
class WindowLayout:
    """Suffix extraction, bucketing, serialization and duplicate detection for windows of `size` bytes."""

    size: int

    def __post_init__(self):
        if not ANCHOR_BYTES < self.size <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"A window has more than {ANCHOR_BYTES} bytes, and at most {MAX_WINDOW_BYTES}."
            )

    @property
    def lead(self) -> int:
        """The maximum number of bytes before the anchor in a window."""
        return self.size - ANCHOR_BYTES

    @property
    def bytes_per_suffix(self) -> float:
        """The approximate distance between anchors, in bytes."""
        return self.lead / 2 + 3

    def anchored(self, texts: Texts, start_locations: np.ndarray) -> Suffixes:
        """Extract anchor suffixes from texts at least one window long. `start_locations` locates their first bytes."""
        anchors = self._anchors(texts.data)
        anchors[texts.offsets[1:-1, None] - np.arange(1, self.size)] = -1
        first_windows = np.flatnonzero(is_run_start(anchors))
        last_windows, pos = (
            np.append(first_windows[1:], len(anchors)) - 1,
            anchors[first_windows],
        )
        first_windows, last_windows, pos = (
            arr[pos >= 0] for arr in (first_windows, last_windows, pos)
        )

        padded = np.frombuffer(
            bytes(self.lead) + texts.data + bytes(self.size), np.uint8
        )
        rows = np.zeros((len(pos), self.size + self.lead + 3), np.uint8)
        rows[:, : self.size] = sliding_window_view(padded, self.size)[pos + self.lead]
        rows[:, self.size : AFTER] = sliding_window_view(
            padded[::-1].copy(), self.lead
        )[len(padded) - self.lead - pos]
        after = last_windows + self.size - pos
        before = pos - first_windows
        rows *= self._used(after, before)
        rows[:, AFTER], rows[:, BEFORE] = after, before

        text_indices = np.searchsorted(texts.offsets, pos, "right") - 1
        locations = start_locations[text_indices]
        locations[:, POSITION] += pos - texts.offsets[text_indices]
        run_starts = np.flatnonzero(is_run_start(to_sort_keys(rows), text_indices))
        locations[run_starts, REACH] = (
            pos[np.append(run_starts[1:], len(pos)) - 1] - pos[run_starts]
        )
        return Suffixes(rows, locations).take(run_starts)

    def singles(self, suffixes: Suffixes) -> Suffixes:
        """Expand the suffixes into one row per window, each beginning at the start of its window."""
        indices, anchor_offsets = np.nonzero(
            self._has_window(suffixes.rows[:, None], np.arange(self.lead + 1))
        )
        context = np.hstack(
            [
                suffixes.rows[:, self.size : AFTER][:, ::-1],
                suffixes.rows[:, : self.size],
            ]
        )
        rows = np.zeros((len(indices), suffixes.rows.shape[1]), np.uint8)
        rows[:, : self.size] = sliding_window_view(context, self.size, axis=1)[
            indices, self.lead - anchor_offsets
        ]
        rows[:, AFTER], rows[:, IS_SINGLE] = self.size, 1
        locations = suffixes.places[indices]
        locations[:, POSITION] -= anchor_offsets
        return Suffixes(rows, locations)

    def buckets(self, suffixes: Suffixes, num_buckets: int) -> np.ndarray:
        """Hash each suffix to a bucket ID, so that suffixes that may contain the same window share a bucket."""
        hashes = _hash_rows(suffixes.rows[:, :ANCHOR_BYTES])
        single_windows = np.flatnonzero(suffixes.rows[:, IS_SINGLE])
        hashes[single_windows] = _hash_rows(suffixes.rows[single_windows, : self.size])
        return (hashes % num_buckets).astype(np.int64)

    def pack(self, run: Suffixes) -> bytes:
        """Front-code and compress a sorted run. Integers are stored as byte planes; sections are encoded separately."""
        lcps = compute_lcps(run.rows)
        encoded = front_encode(
            run.rows, lcps, self._used(run.rows[:, AFTER], run.rows[:, BEFORE])
        )
        planes = np.vstack(
            [
                lcps.astype(np.uint8),
                run.rows[:, AFTER:].T,
                run.places.astype("<i8").view(np.uint8).T,
            ]
        )
        sections = [*np.split(np.ascontiguousarray(planes), [1, 4]), encoded]
        compressor = zstandard.ZstdCompressor(level=1).compressobj(
            sum(section.size for section in sections)
        )
        blocks = [
            compressor.compress(data)
            + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for data in sections
        ]
        return b"".join([len(run).to_bytes(4), *blocks, compressor.flush()])

    def unpack(
        self, packed_runs: list[bytes]
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Deserialize runs and return their concatenated suffixes, their LCPs, and the run boundaries."""
        counts = [int.from_bytes(packed[:4]) for packed in packed_runs]
        decompressor = zstandard.ZstdDecompressor()
        planes = []
        encoded = []
        for count, packed in zip(counts, packed_runs):
            data = np.frombuffer(decompressor.decompress(packed[4:]), np.uint8)
            planes.append(data[: (4 + LOCATION_BYTES) * count].reshape(-1, count).T)
            encoded.append(data[(4 + LOCATION_BYTES) * count :])
        metadata = np.concatenate(
            planes, out=np.empty((sum(counts), 4 + LOCATION_BYTES), np.uint8)
        )
        lcps = metadata[:, 0].copy()
        sizes = metadata[:, 1:4]
        locations = metadata[:, 4:].copy().view("<i8")
        rows = front_decode(
            np.concatenate(encoded), lcps, self._used(sizes[:, AFTER], sizes[:, BEFORE])
        )
        rows[:, AFTER:] = sizes
        return (
            Suffixes(rows, locations),
            lcps,
            np.cumulative_sum(counts, include_initial=True),
        )

    def repeated_spans(self, merged: Suffixes, lcps: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur under a smaller doc_id, given sorted suffixes and their LCPs.

        Two windows that start `offset` bytes before their anchors are equal if their left contexts share an LCP
        interval of length `offset` and their suffixes share one of the remaining length.
        """
        max_right_lcps = _max_adjacent_lcp(lcps)
        indices = np.flatnonzero(max_right_lcps + merged.rows[:, BEFORE] >= self.size)
        if not len(indices):
            return np.empty((0, 3), np.int64)
        suffixes = merged.take(indices)
        lcps = np.minimum.reduceat(
            lcps[: indices[-1] + 1], np.append(0, indices[:-1] + 1)
        )
        max_right_lcps = _max_adjacent_lcp(lcps)

        left_order = np.argsort(to_sort_keys(suffixes.rows[:, self.size : AFTER]))
        left_lcps = compute_lcps(suffixes.rows[left_order, self.size : AFTER])
        left_ranks = np.argsort(left_order)
        min_offsets = self.size - np.minimum(max_right_lcps, suffixes.rows[:, AFTER])
        max_offsets = np.minimum(
            _max_adjacent_lcp(left_lcps)[left_ranks], suffixes.rows[:, BEFORE]
        )

        max_dup_offsets = np.full(len(suffixes), -1)
        min_dup_offsets = np.full(len(suffixes), self.size)
        for offset in range(self.lead + 1):
            candidates = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            right_intervals = np.cumsum(lcps < self.size - offset)
            left_intervals = np.cumsum(left_lcps < offset)
            window_ids = (
                right_intervals[candidates] * (len(suffixes) + 1)
                + left_intervals[left_ranks[candidates]]
            )
            order = np.argsort(window_ids)
            candidates = candidates[order]
            dups = candidates[
                has_earlier_duplicate(
                    suffixes.places[candidates, DOC_ID], is_run_start(window_ids[order])
                )
            ]
            max_dup_offsets[dups], min_dup_offsets[dups] = offset, np.minimum(
                min_dup_offsets[dups], offset
            )
        matched = np.flatnonzero(max_dup_offsets >= 0)
        return suffixes.take(matched).spans(
            max_dup_offsets[matched], self.size - min_dup_offsets[matched]
        )

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return the anchor position of each window, choosing the leftmost on ties.

        Open syncmers, whose middle 4-gram hashes lower than the other eight 4-grams, take priority. They cannot occur
        close together, so fewer anchors are needed to cover all windows (Edgar, 2021).
        """
        count = len(data) - ANCHOR_BYTES + 1
        words = sliding_uint64(data).copy()
        hashes = words.astype(np.uint32) * GOLDEN.astype(np.uint32)
        not_syncmer = (
            _sliding_minimum(hashes, ANCHOR_BYTES - 3)[:count]
            != hashes[ANCHOR_BYTES // 2 - 2 :][:count]
        )
        keys = words[:count] * GOLDEN
        keys += words[ANCHOR_BYTES - 8 :][:count] * SCRAMBLE
        keys >>= 1
        keys |= not_syncmer.astype(np.uint64) << 63
        keys.view("<u4")[::2] = np.arange(count, dtype=np.uint32)
        return _sliding_minimum(keys, self.lead + 1).astype(np.int32)

    def _has_window(self, rows: np.ndarray, anchor_offsets: np.ndarray) -> np.ndarray:
        return (anchor_offsets <= rows[..., BEFORE]) & (
            self.size - anchor_offsets <= rows[..., AFTER]
        )

    def _used(self, after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Return a mask of the cells in each row that contain text."""
        return self._masks.take(
            after.astype(np.int64) * (self.lead + 1) + before, axis=0
        )

    @cached_property
    def _masks(self) -> np.ndarray:
        after, before = np.divmod(
            np.arange((self.size + 1) * (self.lead + 1))[:, None], self.lead + 1
        )
        return np.hstack(
            [np.arange(self.size) < after, np.arange(self.lead + 3) < before]
        )


def has_earlier_duplicate(
    doc_ids: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return whether each element's group contains a smaller doc_id. Groups must be contiguous."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _max_adjacent_lcp(lcps: np.ndarray) -> np.ndarray:
    return np.maximum(lcps, np.append(lcps[1:], 0))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for block in padded.view("<u8").T:
        hashes = mix64(hashes ^ block)
    return hashes
