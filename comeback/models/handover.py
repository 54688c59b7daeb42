"""Pack columns into one compact array for NumPy, since Spark's Arrow serialization cost is per column and value."""

import sys
from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLAGS_PER_WORD = 31


class PackedFeatureLayout:
    """Array layout with one double per column in `numbers`, followed by the 0/1 `flags` bit-packed into words."""

    def __init__(self, numbers: Sequence[str], flags: Sequence[str]):
        self._numbers = list(numbers)
        self._words = list(batched(flags, FLAGS_PER_WORD))

    def as_array(self) -> Column:
        bits = [
            [F.shiftleft(F.col(name).cast("int"), bit) for bit, name in enumerate(word)]
            for word in self._words
        ]
        words = [
            reduce(lambda acc, bit: acc.bitwiseOR(bit), word_bits) for word_bits in bits
        ]
        return F.array(
            *[value.cast("double") for value in (*map(F.col, self._numbers), *words)]
        ).cast("array<double>")

    def columns(self, packed: pa.Array) -> dict[str, np.ndarray]:
        """Unpack a batch of `as_array` values into NumPy arrays keyed by column name. Numeric nulls become NaN."""
        width = len(self._numbers) + len(self._words)
        matrix = (
            packed.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(packed), width)
            .T.copy()
        )
        columns = dict(zip(self._numbers, matrix))
        for flag_names, word in zip(
            self._words, matrix[len(self._numbers) :].astype(np.int32)
        ):
            columns |= {
                name: (word >> bit).astype(np.uint8) & 1
                for bit, name in enumerate(flag_names)
            }
        return columns
