"""Builders for small corpora. All texts, including the low-quality ones, are synthetic test data."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators.frames import create_small_dataframe

SYLLABLES = "ba ko mi ré tu sa lo ni ße da".split()
VOCABULARY = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ("", "n", "ta")
]

# Null, empty, whitespace-only, single word, non-ASCII scripts, control characters and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "客は来た。🙂 ÉÀ İ",
    "nul\x00 and\x1c unit\x1f marks",
    "no break here",
]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_words: int) -> str:
    """Return `text` with `num_words` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_words):
        words[position] = f"{rng.choice(VOCABULARY)}x"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns and with `output_columns`."""
    temp_columns = "row key lot rank number slots share bucket tokens line text_key drops found data tag _salt a.b".split()
    return df.withColumns(
        {name: F.lit("extra") for name in (*temp_columns, *output_columns)}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
