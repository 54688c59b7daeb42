"""Interleaves sources so that every prefix of the training stream has the target weights, to within one block.

Implements single-processor proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Block `k` (zero-based) of a
source with weight `w` is released at slot `floor(k / w)` and due before slot `ceil((k + 1) / w)`. Each slot is assigned
the released block with the earliest deadline. With integer shares the schedule repeats with a period equal to their
sum, so only one period is computed and every block's slot is derived arithmetically. Documents are processed with
built-in Spark functions only, as is a period that fits in one row. A longer period is computed by a single Python task
that receives only the shares.
"""

import heapq
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import alias_columns
from comeback.llm.frames import pack_row, column, let, get_shuffle_partitions
from comeback.session import checkpoint_result, stage_table

BLOCK_DOCUMENTS = 8
TEMPERATURE = 2.0
RESOLUTION = 1_000
# Keeps the rounding error of a share within 1%.
MIN_SHARE = 50

# The longest period that is computed in a single row and broadcast. Longer periods follow the same schedule.
MAX_PERIOD = 20_000
SLOTS_PER_BATCH = 10_000
SLICES_PER_PARTITION = 4


def compute_temperature_shares(
    docs: DataFrame, temperature: float = TEMPERATURE, resolution: int = RESOLUTION
) -> DataFrame:
    """Return (source, share), with shares proportional to each source's document count to the power `1 / temperature`.

    Shares are integers that sum to about `resolution`, scaled up if needed to give the smallest source `MIN_SHARE`.
    This keeps the weights accurate even when sources are numerous or skewed.
    """
    sizes = docs.groupBy("source").agg(
        F.pow(F.count("*"), 1 / temperature).cast("decimal(24, 6)").alias("size")
    )
    share = F.round(resolution * F.col("size") / sizes.agg(F.sum("size")).scalar())
    min_scaled_share = F.round(
        MIN_SHARE * F.col("size") / sizes.agg(F.min("size")).scalar()
    )
    return sizes.select(
        "source", F.greatest(share, min_scaled_share).cast("long").alias("share")
    )


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    block_documents: int = BLOCK_DOCUMENTS,
    blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave the documents into a stream of `blocks` blocks, by default about as long as the corpus.

    `shares` has an integer `share` per `source`; a source's weight is its share divided by the total. Each source is
    shuffled using `seed` and split into blocks of `block_documents`. An exhausted source starts a new epoch, and
    documents beyond a source's quota are returned unselected. Every row of `docs` therefore appears at least once,
    with these columns added or replaced:

    - target_weight, selected: the weight of the row's source, and whether the row is in the stream.
    - position, slot: the zero-based, contiguous indices of the row and of its block in the stream.
    - epoch, block: the number of earlier occurrences of the document, and its block index within the source.
    - release, deadline: the block's range of allowed slots, from release (inclusive) to deadline (exclusive).

    The last six are null on unselected rows. A null source is treated as a regular source. A source without a positive
    share has weight 0, multiple shares for a source are summed, and a share without documents is ignored. Deadline ties
    are broken by source sort order. Duplicate rows and rows with a null doc_id each get their own position. Text is not
    used, and empty input returns an empty result.
    """
    if block_documents < 1:
        raise ValueError("A block holds at least one document.")
    sources = _get_active_sources(docs, shares)
    period, total_docs = (
        total or 0 for total in sources.agg(F.sum("share"), F.sum("documents")).first()
    )
    period = max(period, 1)
    if blocks is None:
        blocks = -(-total_docs // block_documents)

    if period <= MAX_PERIOD:
        schedule = F.broadcast(checkpoint_result(_schedule_period(sources, period)))
    else:
        schedule = stage_table(
            _schedule_long_period(sources, period, min(period, blocks))
        )
    share = F.col("share")
    source_size = F.col("documents")
    remainder_counts = (
        schedule.filter(F.col("first_slot") < blocks % period).groupBy("key").count()
    )
    quota = (blocks // period * share + F.coalesce("count", F.lit(0))) * block_documents
    quotas = sources.join(remainder_counts, "key", "left").select(
        *sources.columns, quota.alias("quota")
    )

    rank = F.col("rank")
    sample_index = F.col("number")
    block = F.col("block")
    slot = _int_divide(block, share) * period + F.col("first_slot")
    output_columns = {
        "target_weight": F.coalesce(share / period, F.lit(0.0)),
        "selected": sample_index.isNotNull(),
        "position": slot * block_documents + sample_index % block_documents,
        "slot": slot,
        "epoch": _int_divide(sample_index, source_size),
        "block": block,
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
    }
    ranked = _rank_within_source(docs.drop(*output_columns), quotas, seed)
    sample_indices = F.when(
        rank < F.col("quota"), F.sequence(rank, F.col("quota") - 1, source_size)
    )
    scheduled = (
        ranked.withColumn("number", F.explode_outer(sample_indices))
        .withColumn("block", _int_divide(sample_index, F.lit(block_documents)))
        # Give unselected rows distinct, non-matching join keys. Nulls would skew a source's surplus onto one task.
        .withColumn("turn", F.coalesce(block % share, -1 - rank))
        .join(schedule, ["key", "turn"], "left")
    )
    return scheduled.select("row", *alias_columns(output_columns)).select(
        "row.*", *output_columns
    )


def _key() -> Column:
    """Return a null-safe join and sort key for the source."""
    source = F.col("source").cast("string")
    return F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key")


def _get_active_sources(docs: DataFrame, shares: DataFrame) -> DataFrame:
    """Return (key, documents, share) for sources that have documents and a positive share."""
    totals = (
        shares.groupBy(_key())
        .agg(F.sum("share").cast("long").alias("share"))
        .filter(F.col("share") > 0)
    )
    return checkpoint_result(
        docs.groupBy(_key()).agg(F.count("*").alias("documents")).join(totals, "key")
    )


def _rank_within_source(docs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with its zero-based `rank` within the source and the `quotas` columns for its `key`.

    The shuffle hash is range-partitioned into slices so that no task holds an entire source.
    """
    slice_bits = (SLICES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length()
    shuffle_hash = F.xxhash64(F.lit(seed), "doc_id")
    hashable_columns = [
        column(name)
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sliced = docs.select(
        _key(),
        F.shiftright(shuffle_hash, 64 - slice_bits).alias("slice"),
        shuffle_hash.alias("lot"),
        F.xxhash64(*hashable_columns).alias("tie_break"),
        pack_row(docs),
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("key").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced.groupBy("key", "slice")
        .count()
        .select("key", "slice", slice_offset.alias("earlier"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("key", "slice").orderBy("lot", "tie_break")
    )
    joined = sliced.join(offsets.join(quotas, "key", "left"), ["key", "slice"])
    return joined.select(
        *quotas.columns, (F.col("earlier") + rank_in_slice - 1).alias("rank"), "row"
    )


def _schedule_period(sources: DataFrame, period: int) -> DataFrame:
    """Return the earliest-deadline-first schedule for the first period as (key, turn, first_slot) rows."""
    shares = F.col("shares")

    def assign_slot(state: Column, slot: Column) -> Column:
        def deadline_if_released(block: Column, share: Column) -> Column:
            return F.when(
                _release_slot(block, share, period) <= slot,
                _deadline_slot(block, share, period),
            )

        def update_state(source_index: Column) -> Column:
            block_counts = F.transform(
                state.served,
                lambda count, index: count + (index == source_index).cast("long"),
            )
            return F.struct(
                block_counts.alias("served"),
                F.array_append(state.order, source_index).alias("order"),
            )

        deadlines = F.zip_with(state.served, shares, deadline_if_released)
        return let(
            let(
                deadlines,
                lambda values: F.array_position(values, F.array_min(values)) - 1,
            ),
            update_state,
        )

    all_slots = F.sequence(F.lit(0), F.lit(period - 1))
    initial_counts = F.array_repeat(F.lit(0), F.size(shares)).cast("array<long>")
    initial_state = F.struct(
        initial_counts.alias("served"), F.array().cast("array<long>").alias("order")
    )
    source_slots = F.filter(
        all_slots, lambda slot: F.col("order")[slot] == F.col("pos")
    )
    return (
        sources.agg(
            F.sort_array(F.collect_list(F.struct("key", "documents", "share"))).alias(
                "sources"
            )
        )
        .withColumn("shares", F.col("sources.share"))
        .select(
            "sources",
            F.aggregate(all_slots, initial_state, assign_slot).order.alias("order"),
        )
        .select("order", F.posexplode("sources"))
        .select("col.key", F.posexplode(source_slots).alias("turn", "first_slot"))
    )


def _schedule_long_period(sources: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Compute the first `num_slots` slots of the `_schedule_period` schedule in one task holding only the sources."""
    schema = pa.schema(
        {"key": pa.string(), "turn": pa.int64(), "first_slot": pa.int64()}
    )

    def build_schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = {
            row["key"]: row["share"] for batch in batches for row in batch.to_pylist()
        }
        for rows in batched(_iter_schedule(shares, period, num_slots), SLOTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return (
        sources.select("key", "share")
        .repartition(1)
        .mapInArrow(build_schedule, "key string, turn long, first_slot long")
    )


def _iter_schedule(
    shares: dict[str, int], period: int, num_slots: int
) -> Iterator[tuple[str, int, int]]:
    """Yield (key, turn, slot) in slot order, using heaps of pending blocks by release and ready blocks by deadline."""
    pending = [(0, key, 0) for key in sorted(shares)]
    ready = []
    for slot in range(num_slots):
        while pending and pending[0][0] <= slot:
            _, key, turn = heapq.heappop(pending)
            heapq.heappush(ready, (-(-(turn + 1) * period // shares[key]), key, turn))
        _, key, turn = heapq.heappop(ready)
        heapq.heappush(pending, ((turn + 1) * period // shares[key], key, turn + 1))
        yield key, turn, slot


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _int_divide(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _int_divide((block + 1) * period + share - 1, share)


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
