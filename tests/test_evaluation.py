"""Tests for evaluation metrics against manually verified values, and for their report files."""

from functools import reduce

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import StorageError
from comeback.operators import roc
from comeback.operators.evaluation import (
    build_classification_report,
    compute_confusion_counts,
    summary_metric_columns,
)
from comeback.operators.frames import create_small_dataframe
from comeback.plans import evaluation
from tests.builders import generate_edge_case_tables, write_tables
from tests.comparison import collect_sorted_rows


def create_confusion_counts_df(spark, *counts):
    """Generate the given numbers of TN, FP, FN and TP rows and compute their confusion counts."""
    dfs = [
        spark.range(count).select(
            F.lit(index // 2).alias("label"), F.lit(index % 2).alias("prediction")
        )
        for index, count in enumerate(counts)
    ]
    return compute_confusion_counts(reduce(DataFrame.union, dfs), [])


def create_scores_df(spark, *pairs):
    return create_small_dataframe(
        spark,
        [("run", *pair) for pair in pairs],
        "run_id string, label int, score double",
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((156_802, 33_116, 24_912, 30_105), (0.763088166, 0.843856288, 0.509227152)),
        ((8_158, 0, 7_734, 0), (0.513340045, 0.678419958, 0.0)),
    ],
)
def test_accuracy_and_f1(spark, cells, expected):
    row = (
        create_confusion_counts_df(spark, *cells)
        .withColumns(summary_metric_columns())
        .first()
    )
    assert (row.accuracy, row.f1_0, row.f1_1) == pytest.approx(expected)


def test_report_averages(spark):
    rows = build_classification_report(
        create_confusion_counts_df(spark, 156_802, 33_116, 24_912, 30_105), []
    ).collect()
    report = {row.report_line: [round(value, 2) for value in row[1:]] for row in rows}
    assert report["macro_avg"] == [0.67, 0.69, 0.68, 244_935]
    assert report["weighted_avg"] == [0.78, 0.76, 0.77, 244_935]


def test_auc_gives_tied_scores_half_credit(spark):
    scores_df = create_scores_df(spark, (0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9))
    assert roc.compute_roc_auc(scores_df, ["run_id"]).first().auc == 0.875
    points = collect_sorted_rows(
        roc.compute_roc_curve(scores_df, ["run_id"]).drop("run_id")
    )
    assert points == [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.5),
        (2, 0.5, 0.5, 1.0),
        (3, 0.1, 1.0, 1.0),
    ]


@pytest.mark.usefixtures("sliced")
def test_auc_matches_mllib(spark):
    scores_df = create_scores_df(
        spark, *[(int(n % 7 < 3), n * n % 101 / 101) for n in range(500)]
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scores_df)
    assert roc.compute_roc_auc(scores_df, ["run_id"]).first().auc == pytest.approx(
        expected
    )


def test_cost_ties_resolve_to_highest_threshold(spark):
    thresholds_df = roc.find_min_cost_thresholds(
        create_scores_df(spark, (0, 0.9), (1, 0.4)), ["run_id"], [(1, 1), (1, 5)]
    )
    assert collect_sorted_rows(thresholds_df.drop("run_id")) == [
        (1, 1, None, 0, 1, 1),
        (1, 5, 0.4, 1, 0, 1),
    ]


def test_writes_confusion_matrix_and_report_per_run(spark, small_dir, tmp_path):
    counts = {
        row[:3]: row.customers
        for row in evaluation.confusion_matrix(
            spark, small_dir, str(tmp_path)
        ).collect()
    }
    evaluation.classification_report(spark, small_dir, str(tmp_path))
    for run_id in {run_id for run_id, _, _ in counts}:
        (matrix_path,) = tmp_path.glob(f"confusion_matrices/0001/run_id={run_id}/*.csv")
        assert matrix_path.read_text() == "".join(
            f"{counts[run_id, label, 0]}\t{counts[run_id, label, 1]}\n"
            for label in (0, 1)
        )
        (report_path,) = tmp_path.glob(f"reports/0001/run_id={run_id}/*.csv")
        line_names = [
            line.split(",")[0] for line in report_path.read_text().splitlines()
        ]
        assert line_names == [
            "report_line",
            "class_0",
            "class_1",
            "accuracy",
            "macro_avg",
            "weighted_avg",
        ]


@pytest.mark.parametrize(
    "job", [evaluation.confusion_matrix, evaluation.classification_report]
)
def test_unwritable_directory_raises_storage_error(spark, small_dir, tmp_path, job):
    (tmp_path / "taken").write_text("a file where the folder should be")
    with pytest.raises(StorageError, match="Could not write"):
        job(spark, small_dir, str(tmp_path / "taken"))


def test_experiment_results_are_idempotent_and_drop_deleted_runs(
    spark, awkward_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    tables = generate_edge_case_tables()
    initial_rows = collect_sorted_rows(
        evaluation.experiment_results(spark, awkward_dir, work_dir)
    )
    assert (
        collect_sorted_rows(evaluation.experiment_results(spark, awkward_dir, work_dir))
        == initial_rows
    )
    tables["model_runs"][0]["is_deleted"] = True
    updated_df = evaluation.experiment_results(
        spark, write_tables(tmp_path / "later", **tables), work_dir
    )
    assert collect_sorted_rows(updated_df) == [
        row for row in initial_rows if row[0] != "spread"
    ]
