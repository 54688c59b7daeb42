"""Whole batches of texts as NumPy arrays, so that tasks split and hash words without a Python loop over them."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Batches are worked through in chunks of about this size, which bounds temporary arrays and keeps them in cache.
CHUNK_BYTES = 2**19
SLICE_ROWS = 256

# The odd multipliers of SplitMix64.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32


def byte_classes(*patterns: bytes) -> bytes:
    """For each byte, the number of the first pattern that matches it, from 1; 0 if none does."""
    return bytes(
        next(
            (
                number
                for number, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NOT_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Byte ranges of `data`. Those of text `i` are numbered from `offsets[i]` up to `offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        eights = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN
            ^ eights[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, LONG_WORD_BYTES, 8):
            more = (
                eights[self.starts[longer] + done]
                & LOW_BYTE_MASKS[np.minimum(lengths[longer] - done, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ more)
            longer = longer[lengths[longer] > done + 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts laid end to end. Text `i` is `data[offsets[i]:offsets[i + 1]]`; a null text is empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def chunks(cls, texts: pa.Array | pa.ChunkedArray) -> Iterator["Texts"]:
        """The texts in order, cut between texts into at least one chunk."""
        array = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            yield cls(b"", np.zeros(1, np.int64))
            return
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        cuts = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_BYTES)) + 1
        for first, last in pairwise([0, *cuts, len(array)]):
            chunk = memoryview(data or b"")[offsets[first] : offsets[last]]
            yield cls(bytes(chunk), offsets[first : last + 1] - offsets[first])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """The texts with A to Z in lower case, and nothing else changed."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, classes: bytes = NOT_SPACE) -> Words:
        """The longest runs of bytes of one class, other than class 0, inside each text."""
        kinds = np.frombuffer(self.data.translate(classes), np.uint8)
        is_edge = np.ones(len(kinds) + 1, bool)
        is_edge[1:-1] = kinds[1:] != kinds[:-1]
        is_edge[self.offsets] = True
        edges = np.flatnonzero(is_edge)
        runs = np.flatnonzero(kinds[edges[:-1]] != 0)
        starts = edges[runs]
        return Words(
            self.data, starts, edges[runs + 1], np.searchsorted(starts, self.offsets)
        )


def map_texts(
    function: Callable[[Texts], pa.Array], returns: str, text: Column
) -> Column:
    """A column of type `returns`, for which `function` gives one value per text."""

    @F.arrow_udf(returns)
    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in Texts.chunks(texts)])

    return in_chunks(text.cast("string").cast("binary"))


def map_rows(function: Callable[..., object], returns: str, *columns: Column) -> Column:
    """A column of type `returns`, for work that must see one row at a time. Arrays of integers come as NumPy arrays."""
    kind = to_arrow_type(DataType.fromDDL(returns))

    def unpacked(values: pa.Array) -> Iterable:
        is_integers = pa.types.is_list(values.type) and pa.types.is_integer(
            values.type.value_type
        )
        return (
            values.to_numpy(zero_copy_only=False) if is_integers else values.to_pylist()
        )

    @F.arrow_udf(returns)
    def in_slices(arguments: pa.Array) -> pa.Array:
        slices = (
            arguments[start : start + SLICE_ROWS]
            for start in range(0, max(len(arguments), 1), SLICE_ROWS)
        )
        results = (
            list(map(function, *map(unpacked, part.flatten()))) for part in slices
        )
        return pa.concat_arrays([pa.array(values, kind) for values in results])

    return in_slices(
        F.struct(
            *[value.alias(f"argument_{number}") for number, value in enumerate(columns)]
        )
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a task's batches as dictionaries, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from batch[start : start + SLICE_ROWS].to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the eight bytes that start there as one little-endian number; zeros follow the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ values >> 32) * SCRAMBLE
    values = (values ^ values >> 29) * GOLDEN
    return values ^ values >> 32


def hash_ngrams(
    hashes: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the owner of every `length` consecutive values that have one owner."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.full(count, length, np.uint64)
    for step in range(length):
        combined = combined * GOLDEN + hashes[step : step + count]
    inside = owners[:count] == owners[length - 1 :]
    return mix64(combined[inside]), owners[:count][inside]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it differs from the one before it in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for values in columns:
        differs[1:] |= values[1:] != values[:-1]
    return differs


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The starts, ends and owners of the ranges, in order, after joining those of an owner that overlap or touch."""
    order = np.lexsort((starts, owners))
    starts = starts[order]
    ends = ends[order]
    owners = owners[order]
    begins = is_run_start(owners)
    apart = np.cumsum(begins) * (int(ends.max(initial=0)) + 1)
    begins[1:] = (starts + apart)[1:] > np.maximum.accumulate(ends + apart)[:-1]
    firsts = np.flatnonzero(begins)
    return starts[firsts], np.maximum.reduceat(ends, firsts), owners[firsts]


def to_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of `count` owners, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
