"""Rejects short or repetitive texts, and those whose n-grams are much likelier in the raw corpus than in trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial over the buckets is estimated for
the trusted documents and one for the whole corpus (Xie et al., 2023). A text's score is its mean log-likelihood ratio
per n-gram between the two. Only built-in Spark functions are used, and no text is shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import alias_columns
from comeback.llm.frames import let, with_struct_fields

NUM_BUCKETS = 2**16
PRIOR_COUNT = 5.0
MIN_LOG_RATIO = -0.25

# Log ratios are stored as fixed-point integers at this scale, so that their sums are exact.
UNITS_PER_NAT = 1_000

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# For n-grams, a run of ASCII punctuation is a separate token. The characters are listed individually so that Java's
# regex engine matches them with a single lookup instead of testing each range.
PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation)
TOKEN_PATTERN = f"[^{string.whitespace}{PUNCTUATION}]+|[{PUNCTUATION}]+"


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = NUM_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> list[int]:
    """Return each bucket's log ratio of relative n-gram frequency in `trusted` to `raw`, scaled by `UNITS_PER_NAT`.

    Every n-gram of every `text` is counted. Both multinomials get the same smoothing, equivalent to `prior_count`
    trusted n-grams per bucket, so rare buckets have a log ratio near 0. If either input has no words, all ratios are 0.
    """
    counts = (
        _ngram_buckets(raw, buckets)
        .withColumn("is_trusted", F.lit(False))
        .union(_ngram_buckets(trusted, buckets).withColumn("is_trusted", F.lit(True)))
        .groupBy("bucket")
        .agg(
            F.count_if(~F.col("is_trusted")).alias("raw"),
            F.count_if("is_trusted").alias("trusted"),
        )
    )
    global_window = Window.partitionBy(F.lit(0))
    expected = F.try_divide("raw", F.sum("raw").over(global_window)) * F.sum(
        "trusted"
    ).over(global_window)
    ratio = F.log((F.col("trusted") + prior_count) / (expected + prior_count))
    ratios_by_bucket = dict(
        counts.select("bucket", F.round(ratio * UNITS_PER_NAT).cast("int")).collect()
    )
    return [ratios_by_bucket.get(bucket) or 0 for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics and filter flags from each row's full `text`, adding or replacing these columns:

    - n_words, word_chars, n_symbols: counts of words (split on ASCII whitespace), their code points, and `#*$%&|<>`.
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: the number of words covered by duplicate five-word windows, including their first occurrence.
    - base_failed: whether the text has fewer than ten words, or more than 20% of them are repeated.
    - log_ratio: the mean of `log_ratios` over the text's n-grams, in nats.
    - kept: whether the text passes the base rules and its log ratio is at least `min_log_ratio`.

    Null text is treated as empty: all counts and the ratio are 0, and it fails. Rows are evaluated independently, so
    duplicate rows get equal results, and empty input returns an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        long_counts = {name: count.cast("long") for name, count in counts.items()}
        return F.struct(
            *alias_columns(
                long_counts | {"log_ratio": _mean_log_ratio(text, log_ratios)}
            )
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (
        with_struct_fields(
            docs,
            let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _token_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. The last token forms a bigram with the end of the text."""
    hashes = F.xxhash64(token), F.xxhash64(token, F.coalesce(next_token, F.lit("")))
    return tuple(F.pmod(value, buckets).cast("int") for value in hashes)


def _ngram_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    # With a non-outer explode, Spark would infer a filter on the tokens that tokenizes every text a second time.
    tokens = docs.select(_tokenize(F.col("text")).alias("tokens")).select(
        "tokens", F.posexplode_outer("tokens")
    )
    bucket_ids = _token_buckets(
        F.col("col"), F.get("tokens", F.col("pos") + 1), buckets
    )
    return tokens.filter(F.col("col").isNotNull()).select(
        F.explode(F.array(*bucket_ids)).alias("bucket")
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[int]) -> Column:
    # Pass the ratios as a single string literal, which Spark constant-folds into an array.
    lookup_table = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<int>"
    )

    def compute_mean(tokens: Column, ratios: Column) -> Column:
        def score_token(token: Column, position: Column) -> Column:
            unigram, bigram = _token_buckets(
                token, F.get(tokens, position + 1), len(log_ratios)
            )
            return ratios[unigram] + ratios[bigram]

        return _array_sum(F.transform(tokens, score_token)) / (
            2.0 * UNITS_PER_NAT * F.greatest(F.size(tokens), F.lit(1))
        )

    return let(
        lookup_table,
        lambda ratios: let(
            _tokenize(text), lambda tokens: compute_mean(tokens, ratios)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows, compared by 64-bit hash. Most texts have no duplicates and skip the sort."""
    width = REPEAT_WINDOW_WORDS

    def hash_windows(hashes: Column) -> Column:
        first_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0))
        )
        return F.transform(
            first_hashes,
            lambda first, i: F.xxhash64(
                first, *[hashes[i + k] for k in range(1, width)]
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    def count_repeats(windows: Column) -> Column:
        position_mask = F.pow(2, F.length(F.bin(F.size(windows)))).cast("long") - 1
        repeat_count = let(
            let(position_mask, lambda mask: _duplicate_window_starts(windows, mask)),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), repeat_count
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_repeats,
    )


def _duplicate_window_starts(windows: Column, position_mask: Column) -> Column:
    """Return the sorted start positions of duplicate windows. A position may appear twice.

    Primitives sort much faster than structs, so each position is packed into the low bits of its window's hash.
    """

    def pack_position(window: Column, position: Column) -> Column:
        return F.coalesce(
            window.bitwiseOR(position_mask) - position_mask + position, F.lit(0)
        )

    def find_duplicates(sorted_keys: Column) -> Column:
        def get_start(rank: Column) -> Column:
            return sorted_keys[rank].bitwiseAND(position_mask)

        ranks = F.sequence(F.lit(1), F.size(sorted_keys) - 1)
        duplicate_ranks = F.filter(
            ranks, lambda rank: windows[get_start(rank - 1)] == windows[get_start(rank)]
        )
        return F.sort_array(
            F.flatten(
                F.transform(
                    duplicate_ranks,
                    lambda rank: F.array(get_start(rank - 1), get_start(rank)),
                )
            )
        )

    return let(F.sort_array(F.transform(windows, pack_position)), find_duplicates)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
