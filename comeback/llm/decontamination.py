"""Detection of benchmark questions and answers in training documents using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and ASCII punctuation and
whitespace are treated as word separators. The automaton uses one symbol per word in the benchmark vocabulary, making
it several times smaller and faster than a character-level one. Each scan is a single map-side pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import with_struct_fields
from comeback.llm.texts import (
    Texts,
    Words,
    byte_classes,
    to_list_array,
    merge_ranges,
    map_texts,
    to_struct_array,
)
from comeback.operators.frames import null_safe_join
from comeback.session import Staging, stage_table

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_AUTOMATON_BYTES = 2 * 2**20

WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
UNKNOWN_SYMBOL, FIRST_SYMBOL = 0x20, 0x10000

SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
MATCH_SCHEMA = f"n_words long, item_ids array<string>, spans {SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate `docs` with the n-gram overlap between `text` and the benchmark `fields` (question, answer, ...).

    Each field is split into n-grams of `window_words` words; a shorter field forms a single n-gram. A document word is
    matched if it falls within any occurrence of an n-gram. These columns are added, replacing any of the same name:

    - n_words, n_hit: total and matched word counts.
    - item_ids: ids of the items with a matching n-gram, as sorted strings.
    - spans: runs of matched words, as code point offsets into the original text and as word indices (end-exclusive).
    - contaminated: whether n_hit is positive and at least `contaminated_percent` percent of n_words.

    Null or empty text has no words and is never contaminated, and an empty benchmark matches nothing. Null fields
    produce no n-grams, a null item_id is treated as an empty string, and benchmark items are deduplicated. Each row of
    `docs` is evaluated independently and in full, so duplicate rows get identical results.

    An automaton uses roughly 100 times the memory of its source text. A benchmark larger than `max_automaton_bytes` is
    therefore split into chunks, and the corpus is scanned once per chunk. Chunking does not affect the results.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*fields)).alias("text"),
    ).distinct()
    num_chunks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // max_automaton_bytes + 1
    if num_chunks == 1:
        annotated_df = with_struct_fields(docs, _find_matches(items, window_words))
    else:
        annotated_df = _find_matches_in_chunks(docs, items, num_chunks, window_words)
    num_matched = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    )
    return annotated_df.withColumn("n_hit", num_matched).withColumn(
        "contaminated", is_contaminated
    )


@dataclass(frozen=True)
class WindowMatcher:
    """Word n-gram matcher holding the automaton, the word-to-symbol map, and each n-gram's length and item ids."""

    automaton: ahocorasick.Automaton
    symbols: dict[bytes, int]
    lengths: np.ndarray
    items: list[set[str]]

    @classmethod
    def build(
        cls, items: Iterable[tuple[str, str | None]], window_words: int
    ) -> "WindowMatcher":
        translation_table = bytes(
            byte if WORD_BYTES[byte] else ord(" ") for byte in range(256)
        )
        symbols, ngrams = {}, defaultdict(set)
        for item_id, text in items:
            words = (text or "").encode().lower().translate(translation_table).split()
            encoded = "".join(
                chr(symbols.setdefault(word, FIRST_SYMBOL + len(symbols)))
                for word in words
            )
            for start in range(max(len(words) - window_words + 1, 1) if words else 0):
                ngrams[encoded[start : start + window_words]].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(ngrams):
            automaton.add_word(ngram, ngram_id)
        automaton.make_automaton()
        return cls(
            automaton,
            symbols,
            np.array([len(ngram) for ngram in ngrams], np.int64),
            list(ngrams.values()),
        )

    def scan(self, texts: Texts) -> pa.StructArray:
        words = texts.lower().words(WORD_BYTES)
        matches = self.automaton.iter(self._spell(words)) if self.items else ()
        last_words, ngram_ids = np.fromiter(matches, (np.int64, 2)).T
        first_words, doc_indices = (
            last_words + 1 - self.lengths[ngram_ids],
            np.searchsorted(words.offsets, last_words, "right") - 1,
        )
        within_doc = first_words >= words.offsets[doc_indices]
        first_words, last_words, ngram_ids, doc_indices = (
            values[within_doc]
            for values in (first_words, last_words, ngram_ids, doc_indices)
        )

        item_ids = [set() for _ in range(len(texts))]
        for doc_index, ngram_id in set(zip(doc_indices.tolist(), ngram_ids.tolist())):
            item_ids[doc_index] |= self.items[ngram_id]

        first_words, end_words, doc_indices = merge_ranges(
            first_words, last_words + 1, doc_indices
        )
        spans = to_struct_array(
            start=_to_code_point_offsets(texts, words.starts[first_words], doc_indices),
            end=_to_code_point_offsets(texts, words.ends[end_words - 1], doc_indices),
            first_word=first_words - words.offsets[doc_indices],
            end_word=end_words - words.offsets[doc_indices],
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
            spans=to_list_array(spans, doc_indices, len(texts)),
        )

    def _spell(self, words: Words) -> str:
        """Encode the words as a string of automaton symbols, looking up each distinct word once."""
        word_bytes = words.data.translate(
            None, bytes(byte for byte in range(256) if not WORD_BYTES[byte])
        )
        offsets = np.cumulative_sum(words.ends - words.starts, include_initial=True)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(words.starts), buffers
        ).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        symbols = np.array(
            [self.symbols.get(word, UNKNOWN_SYMBOL) for word in distinct_words], "<u4"
        )
        return symbols[encoded.indices.to_numpy()].tobytes().decode("utf-32-le")


def _to_code_point_offsets(
    texts: Texts, byte_offsets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the batch to code point offsets within each document."""
    continuations = np.flatnonzero(np.frombuffer(texts.data, np.uint8) & 0xC0 == 0x80)
    doc_starts = texts.offsets[doc_indices]
    return (
        byte_offsets
        - doc_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, doc_starts)
        )
    )


def _find_matches(items: DataFrame, window_words: int) -> Column:
    """Broadcast a matcher for `items` and return a struct column of its matches in `text`.

    The items are collected to the driver, so the caller must check their size first.
    """
    broadcast_matcher = items.sparkSession.sparkContext.broadcast(
        vars(WindowMatcher.build(items.collect(), window_words))
    )
    return map_texts(
        lambda texts: WindowMatcher(**broadcast_matcher.value).scan(texts),
        MATCH_SCHEMA,
        F.col("text"),
    )


def _find_matches_in_chunks(
    docs: DataFrame, items: DataFrame, num_chunks: int, window_words: int
) -> DataFrame:
    """Scan the documents once per benchmark chunk and merge the matches.

    Matches for all but the first chunk are staged, then joined to the lazily evaluated scan of the first.
    """

    def match_chunk(chunk: int) -> Column:
        return _find_matches(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_chunks) == chunk),
            window_words,
        )

    keyed_docs = docs.withColumn("_text_key", F.xxhash64("text"))
    join_keys = ["doc_id", "_text_key"]
    with Staging(docs.sparkSession) as staging:
        other_matches = None
        for chunk in range(1, num_chunks):
            chunk_matches = with_struct_fields(keyed_docs, match_chunk(chunk)).filter(
                F.size("spans") > 0
            )
            staged_matches = staging.stage(
                chunk_matches.select(*join_keys, "item_ids", "spans")
            )
            other_matches = (
                staged_matches
                if other_matches is None
                else other_matches.union(staged_matches)
            )
        other_matches = stage_table(
            other_matches.groupBy(*join_keys).agg(
                *[
                    F.flatten(F.collect_set(name)).alias(f"_further_{name}")
                    for name in ("item_ids", "spans")
                ]
            )
        )

    def union_matches(name: str) -> Column:
        return F.array_sort(F.coalesce(F.array_union(name, f"_further_{name}"), name))

    joined_df = null_safe_join(
        with_struct_fields(keyed_docs, match_chunk(0)), other_matches, join_keys, "left"
    )
    merged_df = joined_df.withColumns(
        {
            "item_ids": union_matches("item_ids"),
            "spans": _merged(union_matches("spans")),
        }
    )
    return merged_df.drop("_text_key", "_further_item_ids", "_further_spans")


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField("end", F.greatest(last.end, span.end))
        extended_span = extended_span.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.first_word <= last.end_word, merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(SPANS_TYPE), merge_span)
