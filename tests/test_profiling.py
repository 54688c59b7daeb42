"""Tests for exact column profiling, including constant, sparse and all-null columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.operators import profiling
from comeback.operators.frames import create_small_dataframe
from comeback.operators.targets import rank_by_position
from comeback.plans import exploration_sql
from comeback.plans.exploration import exploration_report
from comeback.sources.stored_table import StoredTable
from tests.comparison import assert_matches_sql

COLUMNS = ("varied", "doubled", "constant", "single", "missing")


@pytest.fixture
def numbers(spark):
    rows = [
        (1, 2, 0.1, 5, None),
        (2, 4, 0.1, None, None),
        (3, 6, 0.1, None, None),
        (9, None, 0.1, None, None),
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in COLUMNS)
    )


def compute_value_counts(df):
    return profiling.value_counts(df, {name: F.col(name) for name in COLUMNS})


def test_quartiles_are_interpolated(numbers):
    summary = {
        row[0]: row[1:]
        for row in profiling.summarize(compute_value_counts(numbers), COLUMNS).collect()
    }
    assert summary["varied"] == pytest.approx(
        (4, 3.75, np.std([1, 2, 3, 9], ddof=1), 1, 1.75, 2.5, 4.5, 9)
    )
    assert summary["single"] == (1, 5, None, 5, 5, 5, 5, 5)
    assert summary["missing"] == (0, *[None] * 7)


def test_histogram_assigns_maximum_to_last_bin_and_constant_to_middle_bin(numbers):
    bins = (
        profiling.histograms(compute_value_counts(numbers), bins=4)
        .orderBy("bin_no")
        .collect()
    )
    bin_counts = {
        name: [row.value_count for row in bins if row.column_name == name]
        for name in COLUMNS
    }
    assert (bin_counts["varied"], bin_counts["single"], bin_counts["missing"]) == (
        [2, 1, 0, 1],
        [0, 0, 1, 0],
        [],
    )


def test_correlations_use_pairwise_complete_rows(numbers):
    matrix = {
        row[:2]: row[2:] for row in profiling.correlations(numbers, COLUMNS).collect()
    }
    assert (
        matrix["varied", "doubled"]
        == matrix["doubled", "varied"]
        == pytest.approx((3, 1.0))
    )
    assert matrix["varied", "constant"] == matrix["constant", "constant"] == (4, None)
    assert (matrix["varied", "single"], matrix["varied", "missing"]) == (
        (1, None),
        (0, None),
    )


def test_exploration_report_writes_all_profiles(spark, small_dir, tmp_path):
    exploration_report(spark, small_dir, str(tmp_path))
    profile_names = {path.name for path in (tmp_path / "profile").iterdir()} - {
        "column_check"
    }
    assert len(profile_names) == 6
    for name in profile_names:
        profile_df = StoredTable(spark, f"{tmp_path}/profile/{name}").read()
        assert_matches_sql(
            profile_df, getattr(exploration_sql, name.upper()), small_dir
        )


def test_profiling_handles_ranks_beyond_int32_range(spark):
    rank_col = "customer_order_rank"
    ranked_df = rank_by_position(
        create_small_dataframe(spark, [(1,), (2**31,)], "position long")
    )
    summary = profiling.summarize(
        profiling.value_counts(ranked_df, {rank_col: F.col(rank_col).cast("double")}),
        [rank_col],
    ).first()
    assert summary[-1] == 2**31
