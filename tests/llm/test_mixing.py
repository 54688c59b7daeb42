"""Tests that source mixing follows earliest-deadline-first scheduling and stays within one block of target weights."""

import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from comeback.llm import queries
from comeback.llm.mixing import MAX_PERIOD, mix_sources, compute_temperature_shares
from comeback.operators.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SHARES = {"a": 17, "b": 1, "c": 1, "d": 1, "e": 3, "f": 8}
SIZES = {"a": 40, "b": 300, "c": 1, "d": 9, "e": 50, "f": 100}


def create_source_documents_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_small_dataframe(
        spark, enumerate(sources), "doc_id long, source string"
    )


def create_shares_df(spark, shares):
    return create_small_dataframe(spark, shares, "source string, share int")


def earliest_deadline_first(weights, num_slots):
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            source
            for source in sorted(weights)
            if floor(block_counts[source] / weights[source]) <= slot
        ]
        next_source = min(
            released,
            key=lambda source: ceil((block_counts[source] + 1) / weights[source]),
        )
        block_counts[next_source] += 1
        yield next_source


@pytest.fixture(scope="module")
def mixed(spark):
    return mix_sources(
        create_source_documents_df(spark, SIZES),
        create_shares_df(spark, SHARES.items()),
        block_documents=3,
    ).cache()


def test_slots_follow_schedule_and_stay_within_one_block_of_target(mixed):
    weights = {
        source: Fraction(share, sum(SHARES.values()))
        for source, share in SHARES.items()
    }
    stream = mixed.where("selected").orderBy("position").collect()
    assert [row.position for row in stream] == list(range(501))
    assert [row.source for row in stream] == [
        source for source in earliest_deadline_first(weights, 167) for _ in "123"
    ]
    assert all(row.release <= row.slot < row.deadline for row in stream)
    block_counts = Counter()
    for row in stream[::3]:
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * (row.slot + 1)) < 1
            for source, weight in weights.items()
        )


def test_returns_all_documents_and_repeats_only_after_source_is_exhausted(mixed):
    rows = mixed.collect()
    assert len({row.doc_id for row in rows}) == sum(SIZES.values())
    for source, size in SIZES.items():
        source_rows = sorted(
            (row.position, row.epoch, row.doc_id)
            for row in rows
            if row.source == source and row.selected
        )
        assert [epoch for _, epoch, _ in source_rows] == [
            index // size for index in range(len(source_rows))
        ]
        assert len({entry[1:] for entry in source_rows}) == len(source_rows)


def test_result_is_independent_of_partitioning(spark, mixed, configure):
    configure("spark.sql.shuffle.partitions", 3)
    result_df = mix_sources(
        create_source_documents_df(spark, SIZES).repartition(5),
        create_shares_df(spark, SHARES.items()),
        block_documents=3,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(mixed)


def test_handles_edge_case_rows_and_shares(spark):
    input_rows = [(1, None), (None, ""), (2, ""), (2, ""), (3, "unwanted")]
    docs_df = create_small_dataframe(spark, input_rows, "doc_id long, source string")
    shares_df = create_shares_df(
        spark, [(None, 1), ("", 1), ("", 2), ("absent", 5), ("unwanted", None)]
    )
    rows = mix_sources(
        with_conflicting_columns(docs_df, "slot"),
        shares_df,
        block_documents=1,
        blocks=4,
    ).collect()
    assert Counter(
        (row.source, row.target_weight, row.selected, row.rank) for row in rows
    ) == {
        (None, 0.25, True, "extra"): 1,
        ("", 0.75, True, "extra"): 3,
        ("unwanted", 0, False, "extra"): 1,
    }
    assert {row.slot for row in rows} == {0, 1, 2, 3, None}
    assert (
        mix_sources(
            docs_df.limit(0), compute_temperature_shares(docs_df.limit(0))
        ).collect()
        == []
    )
    single_source_df = mix_sources(
        docs_df, create_shares_df(spark, [("", MAX_PERIOD + 1)])
    ).where("selected")
    assert sorted(single_source_df.select("position", "source").collect()) == [
        (position, "") for position in range(8)
    ]


def test_long_period_produces_same_stream(spark, mixed, monkeypatch):
    scaled_shares_df = create_shares_df(
        spark, [(source, share * MAX_PERIOD) for source, share in SHARES.items()]
    )
    assert collect_sorted_rows(
        mix_sources(
            create_source_documents_df(spark, SIZES),
            scaled_shares_df,
            block_documents=3,
        )
    ) == collect_sorted_rows(mixed)
    monkeypatch.setattr("comeback.llm.mixing.MAX_PERIOD", 0)
    result_df = mix_sources(
        create_source_documents_df(spark, SIZES),
        create_shares_df(spark, SHARES.items()),
        block_documents=3,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(mixed)


@pytest.mark.parametrize("count", [5_000, 21_000])
def test_preserves_square_root_weights_with_thousands_of_sources(spark, count):
    sizes = {"large": count - 1} | {f"small {index}": 2 for index in range(count - 1)}
    expected_weight = sizes["large"] ** 0.5 / sum(size**0.5 for size in sizes.values())
    docs_df = create_source_documents_df(spark, sizes)
    stream = (
        mix_sources(docs_df, compute_temperature_shares(docs_df), block_documents=1)
        .where("selected")
        .collect()
    )
    assert sorted(row.position for row in stream) == list(range(sum(sizes.values())))
    assert all(row.release <= row.slot < row.deadline for row in stream)
    large_source_rows = [row for row in stream if row.source == "large"]
    assert large_source_rows[0].target_weight == pytest.approx(
        expected_weight, rel=0.001
    )
    assert len(large_source_rows) == pytest.approx(expected_weight * len(stream), abs=1)


def test_temperature_shares_scale_with_square_root_of_source_size(spark):
    assert collect_sorted_rows(
        compute_temperature_shares(create_source_documents_df(spark, {"a": 81, "b": 1}))
    ) == [("a", 900), ("b", 100)]


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, capsys):
    queries.source_mixing(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )
