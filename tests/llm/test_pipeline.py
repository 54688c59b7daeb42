"""Tests that each pipeline stage removes exactly the expected content. The corpus is synthetic test data."""

import random

import pytest

import corpus_pipeline
from comeback.operators.frames import create_small_dataframe
from comeback.session import stage_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, benchmark_items=()):
    rows = [
        (doc_id, text, None, ("web", "books", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
            "kept",
            "n_lines",
            "spans",
        ),
        "labels": create_small_dataframe(
            spark,
            [(doc_id, 1, None) for doc_id in range(20)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_small_dataframe(
            spark, enumerate(benchmark_items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(18)
    clean_texts = {doc_id: prose(rng, 150) for doc_id in range(30)}
    benchmark_item = prose(rng, 20)
    texts = [
        *[
            (doc_id, f"{text}\nPage {doc_id} of 30" if doc_id < 9 else text)
            for doc_id, text in clean_texts.items()
        ],
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(doc_id, prose(rng, 150).replace(" ", " ### ")) for doc_id in (200, 201)],
        (300, replace_random_words(rng, clean_texts[3], 1)),
        (301, clean_texts[4]),
        (400, f"{prose(rng, 100)} {benchmark_item}"),
        (None, prose(rng, 50)),
    ]
    data_dir = write_corpus(spark, tmp_path, texts, [benchmark_item])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [{*range(100, 107), 200, 201}, set(), {300, 301}, {400}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = stage_table(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set(collect_by_id(docs_df)) - set(collect_by_id(result_df)) == removed_ids
        )
        docs_df = result_df
    docs_by_id = collect_by_id(docs_df)
    for doc_id, text in (clean_texts | {0: f"{clean_texts[0]}\nPage 0 of 30"}).items():
        assert (
            docs_by_id[doc_id].text,
            docs_by_id[doc_id].n_chars,
            docs_by_id[doc_id].kept,
        ) == (text, len(text), "extra")

    stream = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sorted(row.position for row in stream) == list(range(32))
    assert all(row.text == docs_by_id[row.doc_id].text for row in stream)


@pytest.mark.parametrize(
    "texts", [[], [(1, None)]], ids=["no rows", "nothing worth keeping"]
)
def test_pipeline_handles_empty_or_fully_filtered_corpus(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, texts)
        ).collect()
        == []
    )
