"""General helpers for building and joining DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.functions.columns import optimizer_barrier
from comeback.session import checkpoint_result

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
MAX_SUMMARY_TASKS = 10_000

# Each key sets one bit per word of its block. The false positive rate is under 0.1% for up to 33 million keys, where
# the filter reaches its 128 MiB cap. It rises to 1% at 100 million keys and exceeds 50% beyond 500 million.
FILTER_WORDS = 4
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 8, 128
MAX_FILTER_BLOCKS = 2**22


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow avoids starting Python workers and gives Spark their size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count ahead of an aggregation that merges all partial results in a single task."""
    return rows.coalesce(MAX_SUMMARY_TASKS)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        operator.and_,
        [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()],
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeyBloomFilter:
    """A blocked Bloom filter over the rows of `keys`, for filtering a table without shuffling it. Null matches null.

    The constructor counts the keys to size the filter, and only the bitset is broadcast. If there are enough keys to
    saturate the largest filter, nothing is broadcast and every row passes.
    """

    def __init__(self, keys: DataFrame):
        num_keys = keys.count()
        num_blocks = min(num_keys // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
        self._is_saturated = num_keys > num_blocks * MOST_KEYS_PER_BLOCK

        key_hash = F.xxhash64(*keys.columns)
        one = F.lit(1).cast("long")
        block_id = F.pmod(F.shiftright(key_hash, 6 * FILTER_WORDS), num_blocks)
        bits = {
            f"_word_{word}": F.pmod(F.shiftright(key_hash, 6 * word), 64).cast("int")
            for word in range(FILTER_WORDS)
        }
        word_aggs = [
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
            for word, bit in bits.items()
        ]
        bit_checks = [F.bit_get(word, bit) == 1 for word, bit in bits.items()]
        self._blocks = F.broadcast(
            keys.groupBy(block_id.alias("_block")).agg(*word_aggs)
        )
        self._is_match = reduce(operator.and_, bit_checks, block_id == F.col("_block"))

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key on all key columns, plus any false positives."""
        return (
            rows
            if self._is_saturated
            else rows.join(self._blocks, self._is_match, "left_semi")
        )

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, the exact complement of `passed`."""
        return (
            rows.limit(0)
            if self._is_saturated
            else rows.join(self._blocks, self._is_match, "left_anti")
        )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all key columns, plus any false positives, without shuffling `rows`."""
    return KeyBloomFilter(keys).passed(rows)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], row_bytes: int
) -> DataFrame:
    """Join `rows` to `lookup` without sending all rows of a skewed key to one task.

    `lookup` is a materialized table with one row of about `row_bytes` per join key. It is broadcast if small enough.
    Otherwise both sides are shuffled in a salted join, replicating only the lookup rows of skewed keys, once per salt.
    """
    if lookup.count() * row_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on))
    salt_counts = rows.groupBy(*on).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    skewed = F.broadcast(checkpoint_result(salt_counts.where(F.col("_salts") > 1)))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(skewed, list(on), "left").withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    )
    replicated = lookup.join(skewed, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Spark estimates the lookup table's size from its compressed files, and would still broadcast it without the hint.
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*on, "_salt"])
        .drop("_salt")
    )


def with_bin_number(
    rows: DataFrame, name: str, value: Column, edges: Column, max_edges: int
) -> DataFrame:
    """Add a bin index: the number of entries in the sorted array `edges` at or below `value`, or 0 if it is null.

    The binary search is unrolled so that it stays within whole-stage codegen.
    """
    bin_index = F.col(name)
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        candidate = bin_index + 2**bit
        rows = rows.withColumn(
            name,
            F.when(F.get(edges, candidate - 1) <= value, candidate).otherwise(
                bin_index
            ),
        )
    return rows.withColumn(name, optimizer_barrier(bin_index))
