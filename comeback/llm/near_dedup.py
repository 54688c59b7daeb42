"""Clusters near-duplicate documents using MinHash LSH, an odd-sketch prefilter and exact Jaccard verification.

Candidate pairs are never materialized, since one duplicate cluster may contain a third of the corpus.

1. Documents with identical shingle sets are linked directly, and one representative per set is retained.
2. Each document is compared with the leader (smallest id) of each of its buckets. This connects most of any cluster at
   linear cost.
3. A bucket that still spans several components is compared exhaustively, except within its largest component. It is
   split into tiles of bounded size, which are prefiltered on sketches alone. Text is shuffled only for documents that
   remain in a candidate pair, and a tile returns only the edges that merge components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.llm import sketches
from comeback.llm.components import EDGE_SCHEMA, connected_components
from comeback.llm.frames import (
    salted_join,
    with_struct_fields,
    with_group_aggregates,
    semi_join_ids,
)
from comeback.llm.texts import Texts, map_texts, iter_rows, to_struct_array
from comeback.session import Staging, stage_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# A tile is a pair of blocks. A document's weight is its shingle count plus a constant, which limits a block to about
# 2,000 documents.
BLOCK_WEIGHT = 500_000
DOCUMENT_WEIGHT = 250
ROWS_PER_BATCH = 10_000

TILE_KEYS = ("group", "low", "high")
TILE_COLUMNS = (*TILE_KEYS, "block", "doc_id", "component")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs`, comparing only `text`.

    A document's shingle set is the distinct n-grams of `shingle_words` words in its full text, with ASCII letters
    lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    `min_similarity_percent`. `component_id` is the smallest doc_id in the connected component, and that document is
    kept. Every edge is verified on the full sets of 64-bit hashes. At 75%, the false negative rate for a pair exactly
    at the threshold is at most two in a million.

    Null or blank text has an empty shingle set and is never linked. A row with a null doc_id is never linked either; it
    is kept and has no component. Rows with the same doc_id share a component. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    min_similarity = min_similarity_percent / 100
    linker = TileLinker(
        shingle_words,
        min_similarity_percent,
        sketches.shared_band_threshold(min_similarity),
        sketches.max_hamming_distance(min_similarity),
    )
    with Staging(docs.sparkSession) as staging:
        signature = map_texts(
            linker.describe,
            "n_shingles long, set_key binary, bands array<long>",
            F.col("text"),
        )
        signatures = staging.stage(with_struct_fields(texts, signature).drop("text"))
        linkable = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        members = staging.stage(_get_bucket_members(linkable, linker.min_shared_bands))
        sketch = map_texts(linker.sketch, "bands binary, sketch binary", F.col("text"))
        payloads = staging.stage(
            with_struct_fields(
                semi_join_ids(texts, members.select("doc_id").distinct()).distinct(),
                sketch,
            )
        )

        def apply_per_tile(
            tiles: DataFrame,
            payload_df: DataFrame,
            work: Callable,
            schema: str | StructType,
        ) -> DataFrame:
            tile_rows = (
                tiles.join(payload_df, "doc_id")
                .repartition(*TILE_KEYS)
                .sortWithinPartitions(*TILE_KEYS)
            )
            return tile_rows.mapInArrow(partial(_map_tiles, work), schema)

        leader_tiles = _build_tiles(
            _build_leader_groups(members, linker.min_shared_bands), block_weight
        )
        leader_edges = apply_per_tile(
            leader_tiles, payloads, partial(linker.links, is_bucket=False), EDGE_SCHEMA
        )
        forest = connected_components(
            _link_identical_sets(linkable).union(leader_edges), staging
        )

        tiles = _build_tiles(
            staging.stage(_find_unresolved_buckets(members, forest)), block_weight
        )
        candidates = apply_per_tile(
            tiles, payloads.drop("text"), linker.sift, tiles.schema.toNullable()
        )
        bucket_edges = staging.stage(
            apply_per_tile(
                candidates, payloads, partial(linker.links, is_bucket=True), EDGE_SCHEMA
            )
        )
        if bucket_edges.count():
            forest = connected_components(forest.union(bucket_edges), staging)

        clustered = signatures.join(
            forest.withColumnRenamed("child", "doc_id"), "doc_id", "left"
        )
        component = F.coalesce("parent", "doc_id").alias("component_id")
        return stage_table(
            clustered.select(
                "doc_id",
                "n_shingles",
                component,
                F.col("parent").isNull().alias("kept"),
            )
        )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    set_keys = signatures.select(F.col("doc_id").alias("child"), "set_key")
    is_duplicate = F.col("size") > 1
    duplicates = with_group_aggregates(
        set_keys,
        ["set_key"],
        ["child"],
        is_duplicate,
        size=F.count("*"),
        parent=F.min("child"),
    )
    return duplicates.select("child", "parent")


def _get_bucket_members(signatures: DataFrame, min_shared_bands: int) -> DataFrame:
    """Return (bucket, doc_id, weight, leader) for one document per shingle set, if it shares enough buckets to match."""
    entries = (
        signatures.groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
        )
        .select(
            "doc_id",
            (F.col("size") + DOCUMENT_WEIGHT).alias("weight"),
            F.explode("bands").alias("bucket"),
        )
    )
    collisions = with_group_aggregates(
        entries,
        ["bucket"],
        ["doc_id"],
        F.col("size") > 1,
        size=F.count("*"),
        leader=F.min("doc_id"),
    )
    with_counts = collisions.withColumn(
        "buckets", F.count("*").over(Window.partitionBy("doc_id"))
    )
    return with_counts.filter(F.col("buckets") >= min_shared_bands).select(
        "bucket", "doc_id", "weight", "leader"
    )


def _build_leader_groups(members: DataFrame, min_shared_bands: int) -> DataFrame:
    """Build one group per bucket leader, in which members are compared only with the leader."""
    candidates = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .groupBy(F.col("leader").alias("group"), "doc_id", "weight")
        .count()
        .filter(F.col("count") >= min_shared_bands)
        .drop("count")
    )
    leaders = candidates.groupBy("group").agg(
        F.col("group").alias("doc_id"), F.min("weight").alias("weight")
    )
    return candidates.union(leaders).withColumns(
        {"component": F.col("doc_id"), "is_probe": F.col("doc_id") == F.col("group")}
    )


def _find_unresolved_buckets(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return one group per multi-component bucket. Members outside its largest component are compared with all others."""
    clustered = members.join(
        forest.withColumnRenamed("child", "doc_id"), "doc_id", "left"
    ).select(
        F.col("bucket").alias("group"),
        "doc_id",
        "weight",
        F.coalesce("parent", "doc_id").alias("component"),
    )
    unresolved = (
        clustered.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "component")).component.alias("largest"),
        )
        .filter(F.col("components") > 1)
    )
    joined = salted_join(clustered, unresolved, ["group"], ["doc_id"])
    return joined.select(
        *clustered.columns, (F.col("component") != F.col("largest")).alias("is_probe")
    )


def _build_tiles(groups: DataFrame, block_weight: int) -> DataFrame:
    """Split each group into blocks, probes first, and replicate each row to its block pairs that include a probe."""
    is_probe = F.col("is_probe")
    probe_blocks = F.col("probes")
    other_blocks = F.col("others")
    block = F.col("block")

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_weight),
            F.count_if(condition),
        )

    id_hash = F.xxhash64("doc_id")
    return (
        with_group_aggregates(
            groups,
            ["group"],
            ["doc_id"],
            probes=count_blocks(is_probe),
            others=count_blocks(~is_probe),
        )
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(id_hash, probe_blocks)).otherwise(
                probe_blocks + F.pmod(id_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_probe, probe_blocks + other_blocks).otherwise(
                        probe_blocks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(*TILE_COLUMNS)
    )


def _map_tiles(
    work: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        result
        for _, rows in groupby(iter_rows(batches), itemgetter(*TILE_KEYS))
        for result in work(list(rows))
    )
    return map(pa.RecordBatch.from_pylist, batched(results, ROWS_PER_BATCH))


@dataclass(frozen=True)
class TileLinker:
    """Executor-side logic for sketching texts and finding near-duplicate edges within a tile."""

    shingle_words: int
    min_percent: int
    min_shared_bands: int
    max_differing_bits: int

    def describe(self, texts: Texts) -> pa.StructArray:
        shingle_sets = sketches.shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            set_key=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            bands=pa.array(
                list(sketches.band_keys(sketches.minhash_samples(shingle_sets))),
                pa.list_(pa.int64()),
            ),
        )

    def sketch(self, texts: Texts) -> pa.StructArray:
        samples = sketches.minhash_samples(
            sketches.shingle_sets(texts, self.shingle_words)
        )
        return to_struct_array(
            bands=pa.array(
                map(np.ndarray.tobytes, sketches.band_keys(samples).astype(np.uint32)),
                pa.binary(),
            ),
            sketch=pa.array(
                map(np.ndarray.tobytes, sketches.odd_sketches(samples)), pa.binary()
            ),
        )

    def sift(self, rows: list[dict]) -> list[dict]:
        """Return the rows of a bucket tile that belong to at least one pair passing the sketch prefilter."""
        is_candidate = np.zeros(len(rows), bool)
        for left, candidates in self._candidates(
            rows, np.array([row["component"] for row in rows]), is_bucket=True
        ):
            is_candidate[left] = is_candidate[candidates] = True
        return [
            {name: row[name] for name in TILE_COLUMNS}
            for row in compress(rows, is_candidate)
        ]

    def links(self, rows: list[dict], is_bucket: bool) -> Iterator[dict]:
        """Yield the verified edges that merge two components within a tile."""

        @cache
        def get_shingles(index: int) -> np.ndarray:
            text = rows[index]["text"]
            return sketches.shingle_sets(
                Texts(text, np.array([0, len(text)])), self.shingle_words
            )[0]

        components = np.array([row["component"] for row in rows])
        for left, candidates in self._candidates(rows, components, is_bucket):
            for right in candidates:
                if components[right] != components[left] and self._are_similar(
                    get_shingles(left), get_shingles(right)
                ):
                    components[components == components[right]] = components[left]
                    yield {
                        "child": rows[right]["doc_id"],
                        "parent": rows[left]["doc_id"],
                    }

    def _candidates(
        self, rows: list[dict], components: np.ndarray, is_bucket: bool
    ) -> Iterator[tuple]:
        """Yield each low-block row index with its high-block candidates. A pair belongs to its first shared bucket."""
        group, low, high = itemgetter(*TILE_KEYS)(rows[0])
        blocks = np.array([row["block"] for row in rows])
        bands = np.frombuffer(
            b"".join(row["bands"] for row in rows), np.uint32
        ).reshape(len(rows), -1)
        odd_sketches = np.frombuffer(
            b"".join(row["sketch"] for row in rows), np.uint64
        ).reshape(len(rows), -1)
        high_indices = np.flatnonzero(blocks == high)
        for left in np.flatnonzero(blocks == low):
            candidates = (
                high_indices[high_indices > left] if low == high else high_indices
            )
            candidates = candidates[components[candidates] != components[left]]
            candidates = candidates[
                sketches.hamming_distance(odd_sketches[left], odd_sketches[candidates])
                <= self.max_differing_bits
            ]
            band_matches = bands[candidates] == bands[left]
            is_candidate = band_matches.sum(axis=1) >= self.min_shared_bands
            if is_bucket:
                is_candidate &= (
                    bands[left, band_matches.argmax(axis=1)] == group % 2**32
                )
            if is_candidate.any():
                yield left, candidates[is_candidate]

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )
