"""Remove substrings that also occur in an earlier document, using a distributed merge sort of suffixes.

Each task sorts its texts' suffixes into runs, partitions them by bucket and front-codes them for the shuffle. Each
bucket's runs are merged with LCP loser trees, yielding that partition of the suffix array and its LCP array, which
together identify the duplicates (Bingmann, Sanders and Schimek, 2020). Bytes are compared, never hashes, so the result
is exact. Fan-out per run is at most `MAX_FAN`; a larger corpus uses a multi-level merge (Kurpicz et al., 2024).
"""

import ctypes
import platform
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import pack_row, let, with_struct_fields
from comeback.llm.sorted_runs import to_sort_keys, merge_runs
from comeback.llm.suffixes import (
    AFTER,
    BEFORE,
    DOC_ID,
    Suffixes,
    WindowLayout,
    has_earlier_duplicate,
)
from comeback.llm.texts import Texts, merge_ranges, is_run_start
from comeback.session import Staging, session_setting, stage_table

WINDOW_BYTES = 50

# Target number of suffixes per run and per bucket, at roughly 120 bytes each.
RUN_SUFFIXES = 250_000
MAX_FAN = 512
SLICE_BYTES = 2**17

# Fraction of slices sampled to estimate bucket sizes.
SAMPLE_FRACTION = 1 / 32

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Options for glibc's `mallopt`.
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3

RUN_SCHEMA = "prefix long, stripe long, run binary, spans binary"
SPAN_SCHEMA = "key long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    run_size: int = RUN_SUFFIXES,
    max_fanout: int = MAX_FAN,
) -> DataFrame:
    """Remove from each `text` every byte inside a window of `window_bytes` that also occurs under a smaller doc_id.

    Texts are processed in full, as UTF-8. Windows are matched against the original input and never cross documents.
    These columns are added or replaced:

    - n_bytes, n_removed: the size of the text and the number of bytes removed.
    - spans: the maximal ranges of removed bytes, as (start, end) with an exclusive end.
    - kept_bytes: the remaining bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty. Duplicates within one doc_id are ignored, so duplicate rows get identical results.
    Rows with a null doc_id are excluded from matching and keep their full text. Empty input gives an empty result.
    """
    doc_id = F.col("doc_id").cast("long")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    has_duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).count() > 0
    )
    tag = F.xxhash64(data) if has_duplicate_ids else F.lit(0).cast("long")
    texts = docs.select(doc_id, tag.alias("tag"), data.alias("data")).filter(
        F.col("doc_id").isNotNull()
    )
    # The shuffled runs dominate disk usage and must be cleaned up before the texts are shuffled to join their spans.
    with session_setting(docs.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        spans = stage_table(
            _find_duplicate_spans(
                texts, WindowLayout(window_bytes), run_size, max_fanout
            )
        )

    text_spans = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")
    )
    joined = docs.select(
        doc_id.bitwiseXOR(tag).alias("key"), pack_row(docs.drop("spans"))
    ).join(text_spans, "key", "left")
    with_spans = joined.withColumn(
        "spans", _merge_spans(F.coalesce("found", F.array()))
    ).select("row.*", "spans")
    return with_struct_fields(
        with_spans,
        let(data, lambda text: let(F.col("spans"), partial(_remove_spans, text))),
    )


def _find_duplicate_spans(
    texts: DataFrame, layout: WindowLayout, run_size: int, max_fanout: int
) -> DataFrame:
    """Return the possibly overlapping spans of duplicate windows, keyed by doc_id XOR tag."""
    size = F.length("data")
    # Slices overlap so that each window is fully contained in exactly one slice.
    starts = F.explode(F.sequence(F.lit(0), size - layout.size, F.lit(SLICE_BYTES)))
    slices = (
        texts.filter(size >= layout.size)
        .withColumn("position", starts)
        .withColumn(
            "data",
            F.substring("data", F.col("position") + 1, SLICE_BYTES + layout.size - 1),
        )
    )
    sorter = _plan_merge_sort(slices, layout, run_size, max_fanout)
    # Size the shuffle by bucket count, not the session setting. With twice as many partitions, few buckets share one.
    num_partitions = 2 * sorter.fan**sorter.levels
    runs = slices.mapInArrow(sorter.first_runs, RUN_SCHEMA)
    for level in range(2, sorter.levels + 1):
        groups = runs.repartition(num_partitions, "prefix", "stripe").groupBy(
            "prefix", "stripe"
        )
        runs = groups.applyInArrow(sorter.merger_for(level), RUN_SCHEMA)
    return (
        runs.repartition(num_partitions, "prefix")
        .groupBy("prefix")
        .applyInArrow(lambda bucket: sorter.report(bucket), SPAN_SCHEMA)
    )


def _plan_merge_sort(
    slices: DataFrame, layout: WindowLayout, run_size: int, max_fanout: int
) -> "MergeSort":
    """Choose the bucket count and detect skew from a sample. Sampling affects only load balancing, never results."""
    with Staging(slices.sparkSession) as staging:
        sample = staging.stage(slices.sample(SAMPLE_FRACTION, seed=0))
        total_bytes = (
            sample.agg(F.sum(F.length("data"))).first()[0] or 0
        ) / SAMPLE_FRACTION
        sorter = MergeSort.planned(
            layout,
            run_size,
            ceil(total_bytes / layout.bytes_per_suffix / run_size),
            max_fanout,
        )
        counts = (
            sample.mapInArrow(sorter.count_buckets, "bucket long, count long")
            .groupBy("bucket")
            .sum("count")
        )
        # At most half of the buckets can hold twice the average.
        skewed_buckets = counts.filter(
            F.col("sum(count)") > 2 * run_size * SAMPLE_FRACTION
        )
        return replace(
            sorter, crowded=np.sort(skewed_buckets.toArrow()["bucket"].to_numpy())
        )


@dataclass(frozen=True)
class MergeSort:
    """Executor-side sort steps. A bucket ID has `levels` digits in base `fan`; each level partitions by one more digit.

    The runs of a prefix are split into stripes, so that every merge gets about `fan` runs and `run_suffixes` suffixes.
    A frequent anchor would skew its bucket, so windows in skewed buckets (`crowded`) are partitioned individually.
    """

    windows: WindowLayout
    run_suffixes: int
    fan: int
    levels: int
    crowded: np.ndarray

    @classmethod
    def planned(
        cls, layout: WindowLayout, run_size: int, num_buckets: int, max_fanout: int
    ) -> "MergeSort":
        levels = 1
        while max_fanout**levels < num_buckets:
            levels += 1
        return cls(
            layout,
            run_size,
            max(ceil(num_buckets ** (1 / levels)), 1),
            levels,
            np.empty(0, np.int64),
        )

    def count_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in self._sorted_runs(batches):
            buckets, counts = np.unique(
                self._buckets(_deduplicate_run(run)[0]), return_counts=True
            )
            yield pa.record_batch({"bucket": buckets, "count": counts})

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in self._sorted_runs(batches):
            stripe = xxhash.xxh3_64_intdigest(run.places[0].tobytes()) % self.fan ** (
                self.levels - 1
            )
            yield self._deal(run, 1, stripe, np.empty((0, 3), np.int64))

    def merger_for(self, level: int):
        def merge_and_partition(runs: pa.Table) -> pa.Table:
            merged, _ = self._merge(runs)
            return pa.table(
                self._deal(
                    merged,
                    level,
                    runs["stripe"][0].as_py() // self.fan,
                    _unpack_spans(runs),
                )
            )

        return merge_and_partition

    def report(self, runs: pa.Table) -> pa.Table:
        spans = _compact(
            np.concatenate(
                [self.windows.repeated_spans(*self._merge(runs)), _unpack_spans(runs)]
            )
        )
        return pa.table(dict(zip(("key", "start", "end"), spans.T)))

    def _sorted_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        def flush_buffer() -> Suffixes:
            suffixes = Suffixes.joined(buffer)
            buffer.clear()
            return suffixes.take(np.argsort(to_sort_keys(suffixes.rows)))

        _keep_freed_memory()
        buffer = []
        for batch in filter(len, batches):
            locations = np.column_stack(
                [
                    batch["doc_id"],
                    batch["tag"],
                    batch["position"],
                    np.zeros(len(batch), int),
                ]
            )
            for texts in Texts.chunks(batch["data"]):
                buffer.append(
                    self._relieved(
                        self.windows.anchored(texts, locations[: len(texts)])
                    )
                )
                locations = locations[len(texts) :]
                if sum(map(len, buffer)) >= self.run_suffixes:
                    yield flush_buffer()
        if buffer:
            yield flush_buffer()

    def _relieved(self, suffixes: Suffixes) -> Suffixes:
        if not len(self.crowded):
            return suffixes
        buckets = self._buckets(suffixes)
        is_skewed = (
            self.crowded.take(np.searchsorted(self.crowded, buckets), mode="clip")
            == buckets
        )
        single_windows = self.windows.singles(suffixes.take(np.flatnonzero(is_skewed)))
        return Suffixes.joined(
            [suffixes.take(np.flatnonzero(~is_skewed)), single_windows]
        )

    def _buckets(self, suffixes: Suffixes) -> np.ndarray:
        return self.windows.buckets(suffixes, self.fan**self.levels)

    def _deal(
        self, run: Suffixes, level: int, stripe: int, spans: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a sorted run by the first `level` digits of each bucket ID, forwarding the spans found so far."""
        run, duplicate_spans = _deduplicate_run(run)
        prefixes = self._buckets(run) // self.fan ** (self.levels - level)
        order = np.argsort((prefixes % self.fan).astype(np.uint16), kind="stable")
        starts = np.flatnonzero(is_run_start(prefixes[order]))
        span_chunks = np.array_split(
            _compact(np.concatenate([spans, duplicate_spans])), len(starts)
        )
        return pa.record_batch(
            {
                "prefix": prefixes[order[starts]],
                "stripe": np.full(len(starts), stripe),
                "run": [
                    self.windows.pack(run.take(indices))
                    for indices in np.split(order, starts[1:])
                ],
                "spans": [chunk.tobytes() for chunk in span_chunks],
            }
        )

    def _merge(self, runs: pa.Table) -> tuple[Suffixes, np.ndarray]:
        _keep_freed_memory()
        suffixes, lcps, bounds = self.windows.unpack(runs["run"].to_pylist())
        order, merged_lcps = merge_runs(suffixes.rows, lcps, bounds)
        return suffixes.take(order), merged_lcps


def _keep_freed_memory() -> None:
    """Make glibc retain freed memory for this worker's next run, avoiding page faults from returning it to the OS."""
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(M_TRIM_THRESHOLD, 256 * 2**20)
        mallopt(M_MMAP_THRESHOLD, 32 * 2**20)


def _deduplicate_run(run: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Deduplicate suffixes before the shuffle: keep those with the smallest doc_id and return the others as spans."""
    is_duplicate = has_earlier_duplicate(
        run.places[:, DOC_ID], is_run_start(to_sort_keys(run.rows))
    )
    dups = run.take(np.flatnonzero(is_duplicate))
    return run.take(np.flatnonzero(~is_duplicate)), dups.spans(
        dups.rows[:, BEFORE], dups.rows[:, AFTER]
    )


def _unpack_spans(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["spans"].to_pylist()), np.int64).reshape(-1, 3)


def _compact(spans: np.ndarray) -> np.ndarray:
    starts, ends, keys = merge_ranges(spans[:, 1], spans[:, 2], spans[:, 0])
    return np.column_stack([keys, starts, ends])


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends each sorted, an end before the next start is a gap."""

    def merge(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans.start, lambda starts: let(F.sort_array(spans.end), partial(merge, starts))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    size = F.length(data).cast("long")

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    parts = F.zip_with(
        F.array_prepend(spans.end, F.lit(0).cast("long")),
        F.array_append(spans.start, size),
        slice_bytes,
    )
    return F.struct(
        size.alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        spans.alias("spans"),
        F.concat_ws("", parts).cast("binary").alias("kept_bytes"),
    )
