"""Extracts article text from web pages by detecting content repeated across pages of the same host.

The tag and word tokens of a host's pages are concatenated, and a suffix array finds the long substrings that occur on
multiple pages. Those substrings identify the site template; the remaining unique spans locate the article. Repetition
alone would misclassify single-page hosts, reader comments, and passages shared by two articles, so markup heuristics
are applied as well: see `_select_article_blocks`.

Each host is processed in shards. Substrings from each shard's suffix array are keyed by a 64-bit hash, and their page
counts are aggregated over the whole host before any article is selected. The hashes take more space than the pages, so
hosts are processed in a few batches, each of which persists only per-block metrics and then frees its staging data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from comeback.llm.substring_dedup import SHUFFLE_CLEANUP_SETTING
from comeback.llm.texts import SLICE_ROWS, Texts, Words, hash_ngrams, is_run_start
from comeback.operators.frames import skew_safe_join
from comeback.session import Staging, session_setting, stage_table

REPEAT_TOKENS = 8
SHARD_BYTES = 2 * 2**20
# A host's substrings are hash-partitioned into buckets, each holding about this many shards' worth.
SHARDS_PER_BUCKET = 4
# Sentinel hash for the empty substring. Every page contains it, so its count is the host's page count.
PAGE_COUNT_HASH = 0
SHARD_KEYS = ("host", "group", "part")

# Hosts are hash-partitioned into slots, which are packed by size into batches (waves).
HOST_SLOTS = 256
MAX_WAVES, MIN_WAVE_SHARDS = 4, 16
TASK_BYTES = 128 * 2**20

BLOCK_METRICS_DTYPE = np.dtype(
    [("is_repeated", bool), ("is_template", bool), ("novelty", float)]
)

# Minimum fraction and number of pages for a substring to count as template, even inside the article.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 5
# Minimum fraction of a block that must match for it to be classified as repeated, template or link text.
DOMINANCE_THRESHOLD = 0.8
# Minimum fraction of a page's unique prose that the article must contain; comments may make up the rest.
ARTICLE_SHARE = 0.15

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"


def extract_articles(
    pages_df: DataFrame,
    repeat_tokens: int = REPEAT_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract (page_id, url, text, n_chars, n_template_blocks) from (page_id, url, html), ignoring other columns.

    `text` holds the article's blocks in page order, one per line, with HTML entities decoded and whitespace normalized.
    `n_template_blocks` counts the dropped blocks covered by substrings of `repeat_tokens` tokens that also occur on
    other pages. Hosts larger than `shard_bytes` are hash-partitioned into shards of about that size, which limits task
    size without affecting the result.

    Each page is parsed in full and produces one row. Null or empty pages produce empty text, and pages without a url
    are treated as one host. Pages with identical text, such as duplicate rows, count once, so their content is not
    mistaken for a template. Ties between article candidates go to the first. Empty input produces an empty result.
    """
    host = F.xxhash64(
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST_PATTERN, 1)
    )
    df = pages_df.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        host.alias("host"),
    )
    df = df.withColumn("page", F.xxhash64(*df.columns))
    spark = pages_df.sparkSession
    size = F.sum(F.octet_length("html") + 100)
    with Staging(spark) as staging, session_setting(
        spark, SHUFFLE_CLEANUP_SETTING, "true"
    ):
        hosts_df = staging.stage(
            df.groupBy("host").agg(size.alias("size"), F.count("*").alias("n_rows"))
        )
        slot = F.pmod("host", F.lit(HOST_SLOTS))
        slot_sizes = dict(hosts_df.groupBy(slot).sum("size").collect())
        multi_page_df = skew_safe_join(df, hosts_df, ["host"], row_bytes=24).filter(
            F.col("n_rows") > 1
        )
        batch_dfs = [
            multi_page_df.filter(slot.isin(slots))
            for slots in _plan_slot_batches(slot_sizes, shard_bytes)
        ]
        metrics_df = reduce(
            DataFrame.union,
            [
                _compute_host_metrics(batch_df, repeat_tokens, shard_bytes)
                for batch_df in batch_dfs
            ],
        )

    def extract_article(page: Page, packed_metrics: bytes | None) -> tuple[str, int]:
        if packed_metrics is None:
            return extract_host_articles([page], repeat_tokens)[0]
        return _extract_page(
            page, page.furniture(), np.frombuffer(packed_metrics, BLOCK_METRICS_DTYPE)
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            texts, counts = zip(
                *map(
                    extract_article, _parse_pages(batch), batch["measures"].to_pylist()
                )
            )
            result = batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )
            yield result.append_column(
                "n_template_blocks", pa.array(counts, pa.int64())
            )

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(slot_sizes.values()) / TASK_BYTES),
    )
    schema = (
        df.select("page_id", "url")
        .schema.add("text", "string")
        .add("n_template_blocks", "long")
    )
    return (
        df.repartition(n_partitions, "page")
        # A shuffle hash join streams the pages; a sort-merge join would sort them and spill a second copy.
        .join(
            metrics_df.repartition(n_partitions, "page").hint("shuffle_hash"),
            "page",
            "left",
        )
        .select("page_id", "url", "html", "measures")
        .mapInArrow(extract_batches, schema)
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "n_template_blocks",
        )
    )


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, SLICE_ROWS)
        for batch in batches
        for start in range(0, len(batch), SLICE_ROWS)
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (
        Page(html.decode(errors="replace"))
        for html in batch["html"].cast(pa.large_binary()).to_pylist()
    )


def _plan_slot_batches(slot_sizes: dict[int, int], shard_bytes: int) -> list[list[int]]:
    """Greedily pack slots, largest first, into batches of similar size. Always return at least one batch."""
    n_batches = min(
        MAX_WAVES,
        1 + sum(slot_sizes.values()) // (MIN_WAVE_SHARDS * shard_bytes),
        len(slot_sizes) or 1,
    )
    batches = [[] for _ in range(n_batches)]
    for slot in sorted(slot_sizes, key=slot_sizes.get, reverse=True):
        min(batches, key=lambda slots: sum(map(slot_sizes.get, slots))).append(slot)
    return batches


def _compute_host_metrics(
    df: DataFrame, ngram_size: int, shard_bytes: int
) -> DataFrame:
    """Stage (page, measures), with block metrics packed as `BLOCK_METRICS_DTYPE`. `df` must contain complete hosts."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            versions, serialized_pages = zip(
                *(
                    (
                        _hash_page_content(page, page.furniture()),
                        _serialize_blocks(page),
                    )
                    for page in _parse_pages(batch)
                )
            )
            result = batch.drop_columns("html").append_column(
                "version", pa.array(versions, pa.int64())
            )
            yield result.append_column("lines", pa.array(serialized_pages, pa.binary()))

    def compute_shard_metrics(table: pa.Table, shared_counts: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["page"].to_numpy(), return_index=True)[1])
        serialized_pages = table["lines"].to_pylist()
        tokens, token_pages = _tokenize_pages(serialized_pages)
        n_pages, coverage = _compute_host_coverage(
            tokens.hashes(), token_pages, *_unpack_counts(shared_counts)[:2], ngram_size
        )
        packed = [
            metrics.tobytes()
            for metrics in _compute_block_metrics(
                serialized_pages, tokens, coverage, n_pages
            )
        ]
        return pa.table(
            {"page": table["page"], "measures": pa.array(packed, pa.binary())}
        )

    parsed_df = df.select(
        "host", "page", F.ceil(F.col("size") / shard_bytes).alias("shards"), "html"
    ).mapInArrow(
        tokenize, "host long, page long, shards long, version long, lines binary"
    )
    with Staging(df.sparkSession) as staging:
        sharded_df = _assign_shards(
            staging.stage(parsed_df, compression="zstd"), shard_bytes
        )
        shards = sharded_df.groupBy(*SHARD_KEYS).cogroup(
            _count_shared_substrings(sharded_df, ngram_size).groupBy(*SHARD_KEYS)
        )
        return stage_table(
            shards.applyInArrow(compute_shard_metrics, "page long, measures binary")
        )


def _assign_shards(parsed_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add shard keys. Pages with the same version (content hash) share a `group`, so counts are additive across groups.

    A version too large for one shard gets its own group, which is split by `part`.
    """
    n_parts = F.ceil(F.sum(F.octet_length("lines") + 100) / shard_bytes).alias("parts")
    oversized_df = (
        parsed_df.groupBy("host", "version").agg(n_parts).filter(F.col("parts") > 1)
    )
    group = F.when(F.col("parts").isNull(), F.pmod("version", "shards")).otherwise(
        F.col("version")
    )
    shard_columns = {
        "group": group,
        "part": F.pmod("page", F.coalesce("parts", F.lit(1))),
    }
    return (
        parsed_df.join(F.broadcast(oversized_df), ["host", "version"], "left")
        .withColumns(shard_columns)
        .drop("parts")
    )


def _count_shared_substrings(sharded_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each shard's packed hashes and host-wide page counts for substrings found on multiple distinct pages."""

    def count_in_shard(table: pa.Table) -> pa.Table:
        hashes, counts = _count_substrings(
            table["lines"].to_pylist(), table["version"].to_numpy(), ngram_size
        )
        n_buckets = math.ceil(table["shards"][0].as_py() / SHARDS_PER_BUCKET)
        buckets, packed = _packed(
            hashes, counts, ((hashes >> 32) * n_buckets >> 32).astype(np.int64)
        )
        shard_keys = table.select(SHARD_KEYS).take(np.zeros_like(buckets))
        return shard_keys.append_column("packed", packed).append_column(
            "bucket", pa.array(buckets)
        )

    def merge_counts(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        hashes, counts, source_rows = _unpack_counts(table)
        order = np.argsort(hashes, kind="stable")
        run_starts = is_run_start(hashes[order])
        deduped_counts = counts[order] * (
            run_starts | is_run_start(table["group"].to_numpy()[source_rows[order]])
        )
        counts[order] = np.add.reduceat(deduped_counts, np.flatnonzero(run_starts))[
            np.cumsum(run_starts) - 1
        ]
        is_shared = counts > 1
        output_rows, packed = _packed(
            hashes[is_shared], counts[is_shared], source_rows[is_shared]
        )
        return (
            table.select(SHARD_KEYS).take(output_rows).append_column("packed", packed)
        )

    schema = "host long, group long, part long, packed binary"
    partial_counts_df = sharded_df.groupBy(*SHARD_KEYS).applyInArrow(
        count_in_shard, f"{schema}, bucket long"
    )
    return partial_counts_df.groupBy("host", "bucket").applyInArrow(
        merge_counts, schema
    )


def _packed(
    hashes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """For each run of equal keys, return the key and its sorted hashes and counts as compressed bytes.

    Hashes are delta-encoded and then byte-shuffled along with the counts, so that leading zeros compress well.
    """

    def pack(run_hashes: np.ndarray, run_counts: np.ndarray) -> bytes:
        pairs = np.column_stack(
            [np.diff(run_hashes, prepend=np.uint64(0)), run_counts.astype(np.uint64)]
        )
        return zstandard.compress(pairs.view(np.uint8).T.tobytes(), 1)

    run_starts = np.flatnonzero(is_run_start(keys))
    packed = map(
        pack, np.split(hashes, run_starts)[1:], np.split(counts, run_starts)[1:]
    )
    return keys[run_starts], pa.array(packed, pa.binary())


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the `packed` column into hashes, counts and source row indices."""

    def unpack(packed: bytes) -> np.ndarray:
        pairs = (
            np.frombuffer(zstandard.decompress(packed), np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.uint64)
        )
        pairs[:, 0] = pairs[:, 0].cumsum()
        return pairs

    parts = list(map(unpack, table["packed"].to_pylist()))
    hashes, counts = np.concatenate([np.empty((0, 2), np.uint64), *parts]).T
    return (
        hashes.copy(),
        counts.astype(np.int64),
        np.repeat(np.arange(len(parts)), list(map(len, parts))),
    )


def _count_substrings(
    serialized_pages: list[bytes], versions: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted substring hashes and the number of distinct page versions containing each."""
    unique_versions, versions = np.unique(versions, return_inverse=True)
    tokens, token_pages = _tokenize_pages(serialized_pages)
    token_hashes = tokens.hashes()
    ngram_hashes = np.zeros(len(token_hashes), np.uint64)
    ngram_hashes[_window_fits_page(token_pages, ngram_size)] = hash_ngrams(
        token_hashes, token_pages, ngram_size
    )[0]

    suffixes, intervals, counts = _count_suffix_versions(
        token_hashes, token_pages, versions[token_pages], ngram_size
    )
    interval_starts = is_run_start(intervals)
    unique_hashes = np.append(
        np.uint64(PAGE_COUNT_HASH), ngram_hashes[suffixes[interval_starts]]
    )
    order = np.argsort(unique_hashes)
    return (
        unique_hashes[order],
        np.append(len(unique_versions), counts[interval_starts])[order],
    )


@dataclass(frozen=True, slots=True)
class BlockStats:
    """Host-wide repetition statistics for a block. `novelty` is 1 for unique text and 1/n for text found on n pages."""

    block: Block
    is_furniture: bool
    is_repeated: bool
    is_template: bool
    novelty: float

    @property
    def prose(self) -> float:
        return (
            0.0
            if self.is_furniture
            else len(self.block.text) * (1 - self.block.link_share)
        )

    @property
    def own_prose(self) -> float:
        return (
            0.0
            if self.block.element.block.tag in HEADING_TAGS
            else self.prose * self.novelty
        )

    @property
    def is_own_heading(self) -> bool:
        return self.block.element.block.tag in HEADING_TAGS and not self.is_repeated


def extract_host_articles(
    pages: list[Page], repeat_tokens: int
) -> list[tuple[str, int]]:
    """Given all pages of a host, return each page's article text and the number of repeated blocks dropped."""
    boilerplate_masks = [page.furniture() for page in pages]
    serialized_pages = list(map(_serialize_blocks, pages))
    tokens, token_pages = _tokenize_pages(serialized_pages)
    unique_versions, versions = np.unique(
        list(map(_hash_page_content, pages, boilerplate_masks)), return_inverse=True
    )
    coverage = count_covering_pages(
        tokens.hashes(), token_pages, versions[token_pages], repeat_tokens
    )
    return list(
        map(
            _extract_page,
            pages,
            boilerplate_masks,
            _compute_block_metrics(
                serialized_pages, tokens, coverage, len(unique_versions)
            ),
        )
    )


def _compute_block_metrics(
    serialized_pages: list[bytes], tokens: Words, coverage: np.ndarray, n_pages: int
) -> list[np.ndarray]:
    """Return one `BLOCK_METRICS_DTYPE` array per page, for a host with `n_pages` distinct pages."""

    def mean_per_block(values: np.ndarray) -> np.ndarray:
        # Sum each block separately so that floating-point rounding does not depend on preceding pages.
        return (
            np.add.reduceat(values, tokens.offsets[:-1], dtype=float)[1::2]
            / np.diff(tokens.offsets)[1::2]
        )

    metrics = np.empty(len(tokens.offsets) // 2, BLOCK_METRICS_DTYPE)
    metrics["is_repeated"] = mean_per_block(coverage > 1) >= DOMINANCE_THRESHOLD
    metrics["is_template"] = (
        mean_per_block(coverage >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * n_pages))
        >= DOMINANCE_THRESHOLD
    )
    metrics["novelty"] = mean_per_block(1 / coverage).round(6)
    return np.split(
        metrics, np.cumsum([page.count(b"\n") // 2 for page in serialized_pages])[:-1]
    )


def _extract_page(
    page: Page, furniture: list[bool], measures: np.ndarray
) -> tuple[str, int]:
    block_stats = [
        BlockStats(block, flag, *metrics)
        for block, flag, metrics in zip(page.blocks, furniture, measures.tolist())
    ]
    selected = _select_article_blocks(page, block_stats)
    n_dropped = sum(stats.is_repeated for stats in block_stats) - sum(
        stats.is_repeated for stats in selected
    )
    return "\n".join(stats.block.text for stats in selected), n_dropped


def _hash_page_content(page: Page, furniture: list[bool]) -> int:
    """Hash the page's text, excluding the boilerplate blocks flagged in `furniture`."""
    content = "\n".join(
        block.text
        for block, is_boilerplate in zip(page.blocks, furniture)
        if not is_boilerplate
    )
    return int.from_bytes(xxhash.xxh3_64_digest(content.encode()), signed=True)


def _serialize_blocks(page: Page) -> bytes:
    """Serialize each block as two lines: its markup, then its text."""
    segments = (
        segment for block in page.blocks for segment in (block.markup, block.text)
    )
    return "".join([segment.replace("\n", " ") + "\n" for segment in segments]).encode()


def _tokenize_pages(serialized_pages: list[bytes]) -> tuple[Words, np.ndarray]:
    """Return the tokens of each serialized line and the page index of each token."""
    data = b"".join(serialized_pages)
    tokens = Texts(
        data,
        np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1),
    ).words()
    return (
        tokens,
        np.repeat(
            np.arange(len(serialized_pages)),
            [page.count(b"\n") for page in serialized_pages],
        )[tokens.owners()],
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling, and return them with their interval ids.

    Suffixes in the same interval share a prefix of at least `depth` tokens.
    """
    keys = tokens
    ranks = np.empty(len(tokens), np.int64)
    sorted_length = 1
    while True:
        suffixes = np.argsort(keys)
        intervals = np.cumsum(is_run_start(keys[suffixes]))
        if sorted_length >= depth:
            return suffixes, intervals
        ranks[suffixes] = intervals
        step = min(sorted_length, depth - sorted_length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        sorted_length += step


def count_covering_pages(
    tokens: np.ndarray, token_pages: np.ndarray, versions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token, return the maximum number of distinct page `versions` sharing an n-gram that covers it."""
    suffixes, _, counts = _count_suffix_versions(
        tokens, token_pages, versions, ngram_size
    )
    counts_by_start = np.ones(len(tokens), np.int64)
    counts_by_start[suffixes] = counts
    return _max_covering_counts(counts_by_start, ngram_size)


def _count_suffix_versions(
    tokens: np.ndarray, token_pages: np.ndarray, versions: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted suffixes whose first n-gram fits on one page, with interval ids and distinct version counts."""
    fits = _window_fits_page(token_pages, ngram_size)
    suffixes, intervals = build_suffix_array(tokens, ngram_size)
    suffixes, intervals = suffixes[fits[suffixes]], intervals[fits[suffixes]]

    stride = int(versions.max(initial=0)) + 1
    composite_keys = np.sort(intervals * stride + versions[suffixes])
    return (
        suffixes,
        intervals,
        np.bincount(composite_keys[is_run_start(composite_keys)] // stride)[intervals],
    )


def _compute_host_coverage(
    tokens: np.ndarray,
    token_pages: np.ndarray,
    shared_hashes: np.ndarray,
    host_counts: np.ndarray,
    ngram_size: int,
) -> tuple[int, np.ndarray]:
    """Return the host's distinct page count and the host-wide equivalent of `count_covering_pages` for these tokens."""
    lookup_hashes = np.append(
        np.uint64(PAGE_COUNT_HASH), hash_ngrams(tokens, token_pages, ngram_size)[0]
    )
    counts = (
        pa.array(host_counts)
        .take(pc.index_in(lookup_hashes, pa.array(shared_hashes)))
        .fill_null(1)
        .to_numpy()
    )
    counts_by_start = np.ones(len(tokens), np.int64)
    counts_by_start[_window_fits_page(token_pages, ngram_size)] = counts[1:]
    return int(counts[0]), _max_covering_counts(counts_by_start, ngram_size)


def _window_fits_page(token_pages: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the positions where an n-gram starts and ends on the same page."""
    fits = np.zeros(len(token_pages), bool)
    n_windows = max(len(token_pages) - ngram_size + 1, 0)
    fits[:n_windows] = token_pages[ngram_size - 1 :] == token_pages[:n_windows]
    return fits


def _max_covering_counts(counts_by_start: np.ndarray, ngram_size: int) -> np.ndarray:
    """For each token, return the maximum count of the n-grams covering it, given counts indexed by start position."""
    coverage = counts_by_start.copy()
    for shift in range(1, ngram_size):
        np.maximum(coverage[shift:], counts_by_start[:-shift], out=coverage[shift:])
    return coverage


def _select_article_blocks(
    page: Page, block_stats: list[BlockStats]
) -> list[BlockStats]:
    """Return the blocks of the article element, excluding boilerplate.

    Boilerplate includes blocks flagged by their markup, link lists, the host's template, and repeated text in a
    separate container. A repeated paragraph among unique ones is kept as a shared passage of the article. Repeated text
    is also kept if it makes up most of the element, since the article itself is then a duplicate.
    """
    root = _find_article_element(page, block_stats)
    follows_title = root.first > 0 and block_stats[root.first - 1].is_own_heading
    candidates = [
        stats
        for stats in block_stats[root.first - follows_title : root.end]
        if not stats.is_furniture
    ]
    half_prose = sum(stats.prose for stats in candidates) / 2
    is_mostly_repeated = (
        sum(stats.prose for stats in candidates if stats.is_repeated) > half_prose
    )
    is_mostly_template = (
        sum(stats.prose for stats in candidates if stats.is_template) > half_prose
    )

    def get_container_key(stats: BlockStats) -> tuple:
        container = stats.block.element.container
        return container.parent, container.label

    content_containers = {
        get_container_key(stats) for stats in candidates if not stats.is_repeated
    }

    def is_boilerplate(stats: BlockStats) -> bool:
        tag = stats.block.element.block.tag
        if stats.is_template and not is_mostly_template:
            return True
        if (
            stats.is_repeated
            and not is_mostly_repeated
            and tag != "h1"
            and get_container_key(stats) not in content_containers
        ):
            return True
        return (
            stats.block.link_share >= DOMINANCE_THRESHOLD
            and tag != "p"
            and tag not in HEADING_TAGS
        )

    return [stats for stats in candidates if not is_boilerplate(stats)]


def _find_article_element(page: Page, block_stats: list[BlockStats]) -> Element:
    """Find the article: prefer explicit markup, then the smallest container with title and prose, then text density."""
    prefix_sums = [0.0]
    for stats in block_stats:
        prefix_sums.append(prefix_sums[-1] + stats.own_prose)

    def sum_unique_prose(element: Element) -> float:
        return prefix_sums[element.end] - prefix_sums[element.first]

    def has_enough_prose(element: Element) -> bool:
        return sum_unique_prose(element) >= ARTICLE_SHARE * prefix_sums[-1]

    titles = {
        index: stats
        for index, stats in enumerate(block_stats)
        if stats.block.element.block.tag == "h1"
        and stats.prose
        and not stats.is_template
    }
    title_index = max(titles, key=lambda index: titles[index].novelty, default=-1)

    articles = [element for element in page.elements if element.is_article]
    articles_with_title = [
        element for element in articles if element.first <= title_index < element.end
    ]
    if candidates := articles_with_title or list(filter(has_enough_prose, articles)):
        return max(candidates, key=sum_unique_prose)

    if titles:
        title_container = next(
            filter(has_enough_prose, titles[title_index].block.element.containers())
        )
        if title_container.tag not in ("", "body"):
            return title_container

    # Score each container by its direct blocks, plus the discounted scores of its child containers.
    scores = {element: 0.0 for element in page.elements if element.container is element}
    for stats in block_stats:
        scores[stats.block.element.container] += stats.own_prose
    for element in reversed(scores):
        if element.parent:
            is_single_block = element.end - element.first == 1
            scores[element.parent.container] += scores[element] * (
                0.75 if is_single_block else 0.5
            )
    return max(scores, key=scores.get)
