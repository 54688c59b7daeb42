"""Tests classifier accuracy on held-out texts and compares distributed training with a single-shard fit."""

import random

import numpy as np
import pytest

from comeback.errors import ConvergenceError
from comeback.llm import quality_classifier, queries, tables
from comeback.llm.quality_classifier import fit_quality_model
from comeback.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def create_labels_df(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build synthetic documents (odd IDs are clean, even IDs low-quality) and labels for only the first 60."""
    rng = random.Random(4)
    noise_fns = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 6),
    )
    texts = {
        doc_id: " ".join(
            word if doc_id % 2 else noise_fns[doc_id % 3](word)
            for word in prose(rng, 40).split()
        )
        for doc_id in range(120)
    }
    return create_documents_df(spark, texts).cache(), create_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus, tolerance=1e-4)


def test_classifies_held_out_texts_correctly(corpus, model):
    assert all(
        row.predicted == row.doc_id % 2 == (row.score >= 0.5)
        for row in model.score(corpus[0]).collect()
    )


def test_sharded_fit_reaches_same_optimum(corpus, model):
    def compute_objective(fitted_model):
        rows = fitted_model.score(corpus[0].filter("doc_id < 60")).collect()
        hinge_loss = sum(
            max(0, 1 - row.margin * (2 * (row.doc_id % 2) - 1)) for row in rows
        )
        return (
            fitted_model.weights @ fitted_model.weights + fitted_model.bias**2
        ) / 2 + hinge_loss

    sharded_model = fit_quality_model(*corpus, indicators_per_shard=2_500)
    assert np.array_equal(sharded_model.ratios, model.ratios)
    assert compute_objective(sharded_model) == pytest.approx(
        compute_objective(model), abs=60 * 1e-3
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 10**6),
        (9, prose(random.Random(5), 200_000)),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    scored_df = model.score(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "margin")
    ).drop("text")
    assert [0 < row.score < 1 for row in scored_df.collect()] == [True] * len(rows)
    assert (
        collect_by_id(scored_df)[0].margin
        == collect_by_id(scored_df)[1].margin
        == model.bias
    )
    assert model.score(create_documents_df(spark, {})).collect() == []


def test_invalid_labels_produce_neutral_model(spark):
    docs_df = create_documents_df(spark, {1: "a", 2: "b", 3: "c"})
    labels_df = create_labels_df(
        spark, [(1, None), (2, 0), (2, 1), (3, 7), (4, 1), (None, 1)]
    )
    assert {
        row.score
        for row in fit_quality_model(docs_df, labels_df).score(docs_df).collect()
    } == {0.5}


def test_respects_max_training_rows(corpus, model):
    subsampled_model = fit_quality_model(*corpus, max_training_rows=6)
    assert (
        0
        < np.count_nonzero(subsampled_model.ratios)
        < np.count_nonzero(model.ratios) / 3
    )


def test_raises_when_fit_does_not_converge(corpus, monkeypatch):
    monkeypatch.setattr(quality_classifier, "MAX_ROUNDS", 1)
    with pytest.raises(ConvergenceError):
        fit_quality_model(*corpus)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    scored_df = queries.quality_classifier(spark, medium_dir)
    rows = (
        scored_df.filter("held_out")
        .join(tables.read(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.95
        )
