"""Versioned, merge-on-read Parquet tables that stay readable if a job is interrupted.

Each write goes to a new numbered folder and is committed only once Spark writes its `_SUCCESS` marker. Nothing is
overwritten or deleted, and partial writes are never read. Concurrent writers are not supported.

    00000001-snapshot-initial/     full snapshot
    00000002-changes-batch_0/      inserts, updates and deletes by key
    00000003-changes-batch_1/

Large keyed tables are hash-partitioned into buckets on the first key column, so that lookups read only the matching
buckets: `00000001-snapshot-initial/bucket_of_1024=17/`.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.errors import StorageError
from comeback.operators.frames import KeyBloomFilter, null_safe_join
from comeback.session import cached
from comeback.sources import files

# Compaction merges APPENDED versions into one GATHERED version, and CHANGES versions into one FOLDED version.
SNAPSHOT = "snapshot"
APPENDED = "appended"
GATHERED = "gathered"
CHANGES = "changes"
FOLDED = "folded"
VERSION_NAME = re.compile(
    rf"(\d{{8}})-({SNAPSHOT}|{APPENDED}|{GATHERED}|{CHANGES}|{FOLDED})-(.*)"
)

# Above this count, pending versions are compacted into one, or into a new snapshot if large relative to the last one.
MAX_PENDING_CHANGES = 16
SNAPSHOT_REWRITE_SHARE = 0.25
# Maximum size of changes that may be broadcast. A wide key can be dozens of times larger in memory than on disk.
FEW_CHANGES_BYTES = 2**18

BUCKET_BYTES_SETTING = "spark.comeback.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16
# Without a shuffle, each task writes one file per bucket. Above this limit, the files would be too small.
MAX_FILES_PER_TASK = 16
BUCKET_NAME = re.compile(r"bucket_of_(\d+)=(-?\d+)")
# An empty bucket read by every lookup, so the schema is available even when no other bucket matches.
SCHEMA_BUCKET = -1


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    tag: str
    path: str


class StoredTable:
    """A versioned table at `path`. Supports upserts if it has a `key`, and appends otherwise.

    A write can include a `tag` identifying its input. Writes with an already committed tag are skipped, which makes
    reruns and replayed micro-batches idempotent.

    Each file is sorted by the `sorted_by` columns, which enables data skipping for range filters on the first one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._key = list(key)
        self._sorted_by = list(sorted_by)
        self.path = path

    def exists(self) -> bool:
        return bool(self._current_versions())

    def has(self, tag: str) -> bool:
        return any(
            version.tag == tag and self._is_complete(version)
            for version in self._versions()
        )

    def state(self) -> str:
        """Return a version identifier that changes with every committed write."""
        return f"v{max((version.number for version in self._current_versions()), default=0)}"

    def read(self) -> DataFrame:
        """Read the table as of its latest committed write."""
        return self._merged(self._load)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys` (some or all of the key columns), possibly with a few false positives.

        If `keys` includes the first key column, only the matching buckets are read. A Bloom filter then prefilters
        the rows to reduce the shuffle in the caller's subsequent join.
        """
        if not set(keys.columns) <= set(self._key):
            raise ValueError(
                f"The table in {self.path} can only be searched by {self._key}"
            )

        @cache
        def get_bucket_ids(count: int) -> set[int]:
            return {
                SCHEMA_BUCKET,
                *(
                    row[0]
                    for row in keys.select(self._bucket(count)).distinct().collect()
                ),
            }

        def get_pruned_paths(version: Version) -> list[str]:
            matches = list(
                filter(
                    None,
                    map(
                        BUCKET_NAME.fullmatch,
                        files.list_names(self._spark, version.path),
                    ),
                )
            )
            if not matches or self._key[0] not in keys.columns:
                return [version.path]
            return [
                f"{version.path}/{match[0]}"
                for match in matches
                if int(match[2]) in get_bucket_ids(int(match[1]))
            ]

        bloom_filter = KeyBloomFilter(keys)
        return self._merged(
            lambda versions: bloom_filter.passed(self._load(versions, get_pruned_paths))
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in `keys`."""
        keys = keys.select(*self._key)
        return null_safe_join(self.near(keys), keys, self._key, "left_semi")

    def replace(self, df: DataFrame, tag: str = "", is_balanced: bool = False) -> None:
        """Write a snapshot. Set `is_balanced` for evenly partitioned input to skip the shuffle when buckets are few."""
        self._write(df, SNAPSHOT, tag, is_balanced)

    def append(self, df: DataFrame, tag: str = "") -> None:
        if self._key:
            raise ValueError(f"The table in {self.path} has a key; upsert its rows")
        self._write(df, APPENDED, tag)
        if len(self._current_versions()) > MAX_PENDING_CHANGES:
            self._compact()

    def upsert(
        self, df: DataFrame, tag: str = "", remove: Column | None = None
    ) -> None:
        """Insert or update the rows of `df`, which must have unique keys. Rows matching `remove` delete their key."""
        if not self._key:
            raise ValueError(f"The table in {self.path} has no key; append its rows")
        changes = df.withColumn(
            "_is_removed", F.lit(False) if remove is None else remove.eqNullSafe(True)
        )
        versions = self._current_versions()
        if not versions:
            self._write(
                changes.filter(~F.col("_is_removed")).drop("_is_removed"), SNAPSHOT, tag
            )
            return
        self._write(changes, CHANGES, tag)
        if len(versions) > MAX_PENDING_CHANGES:
            self._compact()

    def upsert_if_any(self, df: DataFrame) -> None:
        """Upsert `df`, skipping the write if it is empty."""
        with cached(df):
            if not df.isEmpty():
                self.upsert(df)

    def _merged(self, load: Callable[[Sequence[Version]], DataFrame]) -> DataFrame:
        versions = self._current_versions()
        if not versions:
            raise StorageError(f"There is no complete table in {self.path}")
        pending = [version for version in versions if version.kind in (CHANGES, FOLDED)]
        base_df = load(
            [version for version in versions if version not in pending]
        ).drop("_file")
        if not pending:
            return base_df
        changes = self._latest_changes(pending, load)
        keys = changes.select(*self._key)
        if self._size(pending) <= FEW_CHANGES_BYTES:
            unchanged_df = null_safe_join(base_df, keys, self._key, "left_anti")
        else:
            # Shuffle only the rows that may have changed. Spark estimates the size of the keys from their
            # compressed files, and without the merge hint would collect them on the driver for a broadcast.
            bloom_filter = KeyBloomFilter(keys)
            false_positives = null_safe_join(
                bloom_filter.passed(base_df), keys.hint("merge"), self._key, "left_anti"
            )
            unchanged_df = bloom_filter.stopped(base_df).union(false_positives)
        return unchanged_df.unionByName(
            changes.filter(~F.col("_is_removed")).drop("_is_removed")
        )

    def _compact(self) -> None:
        base, *pending = self._current_versions()
        if base.kind != SNAPSHOT or self._size(
            pending
        ) >= SNAPSHOT_REWRITE_SHARE * self._size([base]):
            self._write(self.read(), SNAPSHOT, "")
        elif self._key:
            self._write(self._latest_changes(pending, self._load), FOLDED, "")
        else:
            self._write(self._load(pending).drop("_file"), GATHERED, "")

    def _latest_changes(
        self, pending: Sequence[Version], load: Callable[[Sequence[Version]], DataFrame]
    ) -> DataFrame:
        """Return the latest change per key. File paths sort by version, and keys are unique within a version."""
        if len(pending) == 1:
            return load(pending).drop("_file")
        return (
            load(pending)
            .withColumn(
                "_age",
                F.row_number().over(
                    Window.partitionBy(*self._key).orderBy(F.desc("_file"))
                ),
            )
            .filter(F.col("_age") == 1)
            .drop("_file", "_age")
        )

    def _write(
        self, df: DataFrame, kind: str, tag: str, is_balanced: bool = False
    ) -> None:
        if tag and self.has(tag):
            return
        version_number = 1 + max(
            (version.number for version in self._versions()), default=0
        )
        path = f"{self.path}/{version_number:08d}-{kind}-{tag}"
        with files.storage_errors(f"write the table {self.path}"):
            num_buckets = self._bucket_count(df) if self._key and kind != CHANGES else 1
            if num_buckets == 1:
                sorted_df = (
                    df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df
                )
                files.marked_writer(sorted_df).parquet(path)
                return
            bucket_col = f"bucket_of_{num_buckets}"
            df.limit(0).write.parquet(f"{path}/{bucket_col}={SCHEMA_BUCKET}")
            bucketed_df = df.withColumn(bucket_col, self._bucket(num_buckets))
            if not is_balanced or num_buckets > MAX_FILES_PER_TASK:
                # Rebalancing produces one file per bucket, but splits skewed buckets across multiple tasks.
                bucketed_df = bucketed_df.hint("rebalance", bucket_col)
            sorted_df = bucketed_df.sortWithinPartitions(bucket_col, *self._sorted_by)
            files.marked_writer(sorted_df).mode("append").partitionBy(
                bucket_col
            ).parquet(path)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("bucket"), self._key[0]), count)

    def _bucket_count(self, df: DataFrame) -> int:
        """Return a power-of-two bucket count based on the estimated size of the input files."""
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return min(
            2 ** (files.estimate_input_bytes(df) // bucket_bytes).bit_length(),
            MAX_BUCKETS,
        )

    def _size(self, versions: Sequence[Version]) -> int:
        return sum(
            files.size_in_bytes(self._spark, version.path) for version in versions
        )

    def _load(
        self,
        versions: Sequence[Version],
        get_paths: Callable[[Version], list[str]] = lambda version: [version.path],
    ) -> DataFrame:
        """Read the selected paths of each version, adding the source file path as `_file`."""
        paths = [path for version in versions for path in get_paths(version)]
        with files.storage_errors(f"read the table {self.path}"):
            df = self._spark.read.parquet(*paths, recursiveFileLookup=True)
        return df.withColumn("_file", F.col("_metadata.file_path"))

    def _versions(self) -> list[Version]:
        """List all versions, including uncommitted ones, oldest first."""
        matches = filter(
            None, map(VERSION_NAME.fullmatch, files.list_names(self._spark, self.path))
        )
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, version: Version) -> bool:
        return files.is_complete(self._spark, version.path)

    def _current_versions(self) -> list[Version]:
        """List the committed versions not superseded by a later snapshot or compaction, oldest first."""
        current: list[Version] = []
        for version in reversed(self._versions()):
            is_superseded = (
                version.kind != SNAPSHOT
                and bool(current)
                and current[-1].kind in (FOLDED, GATHERED)
            )
            if not is_superseded and self._is_complete(version):
                current.append(version)
                if version.kind == SNAPSHOT:
                    break
        return current[::-1]
