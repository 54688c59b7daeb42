"""Tests that automaton-based contamination detection exactly matches a brute-force n-gram search."""

import hashlib
import random
import re

import pytest

from comeback.llm import queries, tables
from comeback.llm.decontamination import find_contamination
from comeback.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(
                str(item_id)
            )
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, (
            len(words),
            len(hits),
            sorted(matched_ids),
            bool(hits) and 20 * len(hits) >= len(words),
        )


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("max_automaton_bytes", [10**6, 400])
def test_hits_match_brute_force(spark, max_automaton_bytes):
    rng = random.Random(1)
    first = prose(rng, 30)
    second = prose(rng, 13)
    shared = prose(rng, 15)
    items = [
        (9, first),
        *[(10, second)] * 2,
        (2, f"{shared} {first}"),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
        (6, "ÉÀ"),
    ]
    texts = dict(
        enumerate(
            [
                f"{prose(rng, 40)} {first.replace(' ', ',  ').replace('a', 'A')}_{prose(rng, 5)}",
                " ".join(first.split()[:12]),
                " ".join(first.split()[12:24]),
                f"{second} {prose(rng, 247)}",
                f"{second} {prose(rng, 248)}",
                f"x{second}",
                f"{shared} {first} {second}",
                f"{prose(rng, 150_000)} {second}",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = create_documents_df(spark, texts, partitions=1)
    result_df = find_contamination(
        docs_df,
        create_benchmark_df(spark, items),
        max_automaton_bytes=max_automaton_bytes,
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in result_df.collect()
    }
    assert actual == dict(brute_force_contamination(texts, items))
    assert (actual[3][3], actual[4][3]) == (True, False)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = create_small_dataframe(
        spark,
        [(None, "What is 客?", "a guest")],
        "item_id string, question string, answer string",
    )
    text = "🙂 Süß: WHAT -- is 客! It is A Guest."
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "éé"), (1, text), (1, text)], 1),
        "spans",
        "N_HIT",
    )
    rows = (
        find_contamination(docs_df, benchmark_df, fields=("question", "answer"))
        .filter("contaminated")
        .collect()
    )
    assert [[text[span.start : span.end] for span in row.spans] for row in rows] == [
        ["WHAT -- is 客", "A Guest"]
    ] * 2
    assert (rows[0].item_ids, rows[0].n_hit, rows[0]["a.b"]) == ([""], 5, "extra")


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, {}), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, {1: "a b"}), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(
        tables.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = collect_by_id(queries.decontamination(spark, small_dir))
    for doc_id, (n_words, n_hit, item_ids, contaminated) in brute_force_contamination(
        texts, tables.read(spark, small_dir, "benchmark").collect()
    ):
        assert rows[doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
