"""Tests that incremental token counts match a full re-encoding of the edited text."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comeback.errors import SettingsError
from comeback.llm.token_counts import (
    TokenCounter,
    apply_edits,
    count_tokens,
    with_edits,
)
from comeback.llm.tokenizer import encode, load_encoding
from comeback.operators.frames import create_small_dataframe
from comeback.session import stage_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

# Fragments that form different pre-tokens when concatenated.
PIECES = [
    "it",
    "'",
    "s",
    "'ll",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "7",
    ",",
    ".",
    "_",
    "客",
    "。",
    "é",
    "🙂",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)
EDITS = st.lists(st.tuples(st.integers(-2, 60), st.integers(0, 6), TEXTS), max_size=4)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


@pytest.fixture(scope="module")
def count_whole():
    """Return a reference token counter that uses the same vocabulary with a different library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(text=TEXTS, batches=st.lists(EDITS, max_size=4), leaf_chars=st.integers(1, 6))
def test_incremental_counts_match_full_encoding(
    encoding, count_whole, text, batches, leaf_chars
):
    counter = TokenCounter(encoding, leaf_chars)
    tree = counter.index(text)
    for edits in [[], *batches]:
        text, _ = counter.edit(
            text,
            tree,
            sorted(
                (start, start + length, replacement)
                for start, length, replacement in edits
            ),
        )
        assert (tree.total, tree.chars[1]) == (count_whole(text), len(text))


def test_long_whitespace_runs_match_ordinary_encoding(encoding):
    text = "word " * 30_000 + " \n" * 100 + "x" + " " * 65 + "y" + "\t" * 70
    assert encode(encoding, text) == encoding.encode_ordinary(text)


def test_stored_trees_apply_edge_case_edits_incrementally(spark, count_whole):
    long_text = prose(random.Random(8), 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, "0123456789"),
        (11, "0123456789"),
        (None, "<|endoftext|>"),
    ]
    counts_df = stage_table(
        count_tokens(
            with_conflicting_columns(
                create_documents_df(spark, [*rows, (12, None)]), "n_tokens", "edits"
            )
        )
    )
    assert all(row.n_tokens == count_whole(row.text) for row in counts_df.collect())

    edits = [
        *[(10, 300_000, 300_004, "new")] * 2,
        *[
            (11, None, 1, "?"),
            (11, -5, 1, "a"),
            (11, 2, 5, "b"),
            (11, 4, 6, None),
            (11, 7, None, "c"),
        ],
        (11, 99, 99, "d"),
        (12, 0, 0, "filled"),
    ]
    edits_df = create_small_dataframe(
        spark, edits, "doc_id long, start int, end int, replacement string"
    )
    edited_df = apply_edits(with_edits(counts_df, edits_df)).cache()
    assert [row.n_tokens == count_whole(row.text) for row in edited_df.collect()] == [
        True
    ] * (len(rows) + 1)
    rows_by_id = collect_by_id(edited_df)
    assert [rows_by_id[doc_id].text for doc_id in (0, 11, 12)] == [
        None,
        "a1b6c789d",
        "filled",
    ]
    assert rows_by_id[10].text == long_text[:300_000] + "new" + long_text[300_004:]
    assert (
        rows_by_id[3].n_chars_reencoded,
        0 < rows_by_id[10].n_chars_reencoded < 600,
    ) == (0, True)


def test_empty_table(spark):
    assert count_tokens(create_documents_df(spark, {})).collect() == []


def test_missing_vocabulary_raises_settings_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        load_encoding()
