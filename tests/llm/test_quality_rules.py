"""Tests that quality metrics match a Python reference and the likelihood ratio filters low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from comeback.llm import queries, tables
from comeback.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng, five_gram = random.Random(2), "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(rng, count) for count in (4, 5, 9, 10)],
        *[f"{five_gram} {prose(rng, count)} {five_gram}" for count in (39, 40)],
        *[" ".join(rng.choices("xy", k=count)) for count in (6, 12, 20, 36, 37, 68)],
        "same\nsame\n\n \n \nsame \nsame\r\n#*$%&|<>!",
        f"{five_gram} {prose(rng, 100_000)} {five_gram}",
        "echo " * 50_000,
    ]
    rows = [*enumerate(texts), (None, five_gram), (3, texts[3])]
    results = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "n_words"),
        [0],
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(row.text or "")
        assert (row.kept, row.log_ratio, row.tokens) == (
            not row.base_failed,
            0,
            "extra",
        )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw_df = create_documents_df(spark, enumerate(["good"] * 30 + ["bad"] * 10))
    trusted_df = create_documents_df(spark, enumerate(["good"] * 20))
    rows_by_id = collect_by_id(
        apply_quality_rules(
            create_documents_df(spark, {1: "good", 2: "bad", 3: "new"}),
            fit_log_ratios(raw_df, trusted_df),
        )
    )
    expected = [math.log((20 + 5) / (15 + 5)), math.log((0 + 5) / (5 + 5)), 0]
    assert [rows_by_id[doc_id].log_ratio for doc_id in (1, 2, 3)] == pytest.approx(
        expected, abs=1e-3
    )


def test_log_ratio_threshold_is_inclusive(spark):
    docs_df = create_documents_df(spark, {1: prose(random.Random(3), 20)})
    assert [
        apply_quality_rules(docs_df, [ratio]).first().kept for ratio in (-250, -251)
    ] == [True, False]


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, {})
    docs_df = create_documents_df(spark, {1: "some words"})
    assert not any(
        fit_log_ratios(docs_df, empty_df, buckets=16)
        + fit_log_ratios(empty_df, docs_df, buckets=16)
    )
    assert apply_quality_rules(empty_df, [0]).collect() == []


def test_log_ratio_rejects_only_low_quality_text_after_base_rules(
    spark, medium_dir, capsys
):
    result_df = queries.quality_rules(spark, medium_dir)
    labeled_df = result_df.where("NOT base_failed").join(
        tables.read(spark, medium_dir, "labels"), "doc_id"
    )
    assert set(labeled_df.select("quality", "kept").collect()) == {
        (0, False),
        (1, True),
    }
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
