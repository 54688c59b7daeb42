"""Partitions and packs feature rows for iterative training, and aggregates statistics over them."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.concurrency import WeightedSemaphore

# A fit runs hundreds of short jobs, so partitions must be large enough to amortize task startup but still fit in cache.
MIN_PARTITION_ROWS = 30_000
MIN_TREE_PARTITION_ROWS = 60_000
MAX_PARTITION_ROWS = 1_000_000
MAX_SMALL_PARTITIONS = 256

# Small enough for a block's working set to fit in the CPU cache.
BLOCK_ROWS = 2_048
MAX_GATHERED_NUMBERS = 8_000_000
# GC freeze threshold: well above the object count a task leaves, well below that of importing NumPy, Arrow and pandas.
MAX_SWEPT_OBJECTS = 20_000

# A boosted fit caches up to about 50 bytes per row, so by default concurrent fits use about 250 MB per core.
CACHED_ROWS_SETTING = "spark.comeback.cachedRowsPerCore"
DEFAULT_CACHED_ROWS = 5_000_000
_CACHED_ROWS = WeightedSemaphore()

Block = dict[str, np.ndarray]


def reserve_row_capacity(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Reserve cache capacity for `row_count` rows, blocking until enough is free or no other fit is running."""
    rows_per_core = int(spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS)))
    return _CACHED_ROWS.holding(
        row_count, rows_per_core * spark.sparkContext.defaultParallelism
    )


def num_training_partitions(
    row_count: int, min_partition_rows: int = MIN_PARTITION_ROWS
) -> int:
    """Derive the partition count from the row count alone, so a fit's sums are reproducible on any cluster."""
    power_of_two = 2 ** (row_count // (2 * min_partition_rows)).bit_length()
    return max(
        math.ceil(row_count / MAX_PARTITION_ROWS),
        min(power_of_two, MAX_SMALL_PARTITIONS),
    )


def repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition and sort by order_id, giving even partitions and a row order that is stable on recomputation."""
    num_partitions = num_training_partitions(row_count, MIN_TREE_PARTITION_ROWS)
    return rows.repartition(num_partitions, "order_id").sortWithinPartitions("order_id")


def to_arrow_blocks(rows: DataFrame) -> RDD[Row]:
    """Pack rows into compressed Arrow blocks that later passes can read into NumPy without converting them again.

    An RDD streams the blocks to Python a few at a time, whereas a DataFrame would group them into very large batches.
    """
    return block_table(rows, BLOCK_ROWS).rdd


def block_table(
    rows: DataFrame,
    block_rows: int,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Return one row per compressed Arrow `block` of up to `block_rows` rows, applying `convert` first if given."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in map(convert, batches) if convert else batches:
            for start in range(0, len(batch), block_rows):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(start, block_rows))
                yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return rows.mapInArrow(pack, "block binary")


def rebalance_blocks(
    blocks: DataFrame, row_count: int, rows_per_task: int, min_rows_per_task: int = 1
) -> RDD[Row]:
    """Repartition blocks evenly, with the same number of tasks per core, regardless of input file sizes.

    A table with fewer than `min_rows_per_task` rows per core leaves some cores free for other fits.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        cores * math.ceil(row_count / (cores * rows_per_task)),
        math.ceil(row_count / min_rows_per_task),
    )
    # Sort so that a recomputed task sums its blocks in the same order.
    return blocks.repartition(num_tasks).sortWithinPartitions(F.xxhash64("block")).rdd


def unpack_blocks(blocks: RDD[Row]) -> RDD[Block]:
    """Deserialize each block into NumPy arrays keyed by column name. Array columns become 2-D, one row per record."""

    def to_numpy(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy().reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False)

    def unpack(packed: Row) -> Block:
        batch = pa.ipc.open_stream(
            packed.block, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        return {name: to_numpy(batch[name]) for name in batch.schema.names}

    return blocks.map(unpack)


def sum_over_blocks(
    blocks: RDD[Row], compute_stats: Callable[[Block], np.ndarray], size: int
) -> np.ndarray:
    """Compute a matrix of about `size` values per block and sum the results. Requires at least one block."""
    return reduced(unpack_blocks(blocks).map(compute_stats), np.add, size)


def reduced[T](partial_sums: RDD[T], combine: Callable[[T, T], T], size: int) -> T:
    """Tree-reduce partial sums of `size` values each, at a depth that limits the input to any task or the driver."""

    def freeze_gc_if_needed(values: Iterable[T]) -> Iterable[T]:
        # Python workers run GC after every task, and scanning imported modules takes longer than a short pass.
        if len(gc.get_objects()) > MAX_SWEPT_OBJECTS:
            gc.collect()
            gc.freeze()
        return values

    fan_in = max(2, MAX_GATHERED_NUMBERS // size)
    depth = max(1, math.ceil(math.log(partial_sums.getNumPartitions(), fan_in)))
    return partial_sums.mapPartitions(freeze_gc_if_needed).treeReduce(combine, depth)
