"""Tests that streaming output matches batch output regardless of arrival order, micro-batch size or failures."""

import os
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from comeback import catalog
from comeback.sources.inputs import BATCH_BYTES_SETTING
from comeback.streaming import final_tables_sql
from comeback.streaming.lapses import stream_lapsed_customers
from comeback.streaming.orders import stream_clean_orders
from comeback.streaming.runner import STATE_STORE_SETTING
from tests.builders import generate_edge_case_tables, delivered, order, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.faults import stop_at_write

# Maps each stream to its source table and the 1-based index of the last write in a micro-batch.
STREAMS = {
    "stream_clean_orders": ("order_feed", 1),
    "stream_order_targets": ("order_feed", 1),
    "stream_daily_orders": ("order_feed", 1),
    "stream_baseline_predictions": ("order_feed", 1),
    "stream_repeat_failures": ("order_feed", 1),
    "stream_lapsed_customers": ("order_log", 3),
    "stream_run_metrics": ("run_predictions", 1),
}


def run_with_failure_and_replay(run_stream, tmp_path, source, last_write):
    """Stream shuffled rows from three files, replaying one completed micro-batch and failing another mid-write."""
    tables = generate_edge_case_tables()
    rows = tables.pop(source)
    random.Random(1).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables, **{source: rows[::3]})
    work_dir = str(tmp_path / "work")
    run_stream(data_dir, work_dir)
    for commit_file in list(tmp_path.glob("work/*/progress/commits/*")):
        commit_file.unlink()
    run_stream(data_dir, work_dir)
    for start in (1, 2):
        write_tables(tmp_path / "data", **{source: rows[start::3]})
    with stop_at_write(last_write), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_stream(data_dir, work_dir)
    result_df = run_stream(data_dir, work_dir)
    assert len(list(tmp_path.glob("work/*/progress/commits/[0-9]"))) == 3
    return result_df


@pytest.fixture(autouse=True)
def one_file_per_batch(configure):
    configure(BATCH_BYTES_SETTING, 1)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_failure_and_replay(
    spark, awkward_dir, tmp_path, name
):
    result_df = run_with_failure_and_replay(
        lambda *dirs: catalog.get_jobs()[name](spark, *dirs), tmp_path, *STREAMS[name]
    )
    assert_matches_sql(
        result_df,
        getattr(final_tables_sql, name.removeprefix("stream_").upper()),
        awkward_dir,
    )


def test_lapse_is_emitted_as_event_time_advances_and_retracted_by_late_order(
    spark, tmp_path
):
    def ingest_and_collect_lapses(*orders):
        data_dir = write_tables(tmp_path / "data", order_log=orders)
        return collect_sorted_rows(
            stream_lapsed_customers(spark, data_dir, str(tmp_path / "work"))
        )

    assert (
        ingest_and_collect_lapses(
            order(1, "a", "2016-01-01", 0), order(2, "b", "2016-06-28", 23)
        )
        == []
    )
    assert ingest_and_collect_lapses(order(3, "b", "2016-06-29", 0)) == [
        ("a", datetime(2016, 1, 1), datetime(2016, 6, 29), None)
    ]
    assert ingest_and_collect_lapses(order(4, "a", "2016-03-01", 0)) == []


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", order_feed=[delivered(order(1, "a", "2016-01-01"))]
    )
    stream_clean_orders(spark, data_dir, str(tmp_path / "work"))
    existing_files = set(tmp_path.glob("data/*/*"))
    write_tables(tmp_path / "data", order_feed=[delivered(order(2, "b", "2016-01-01"))])
    (new_file,) = set(tmp_path.glob("data/*/*")) - existing_files
    os.utime(new_file, (1e9, 1e9))
    assert stream_clean_orders(spark, data_dir, str(tmp_path / "work")).count() == 2


def test_deduplication_treats_negative_zero_as_zero(spark, tmp_path):
    for order_id, amount in enumerate((0.0, -0.0)):
        write_tables(
            tmp_path,
            order_feed=[
                delivered(order(order_id, "a", "2016-01-01", amount_paid=amount))
            ],
        )
    assert stream_clean_orders(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_directory_produces_empty_table(spark, tmp_path, name):
    tables, (source, _) = generate_edge_case_tables(), STREAMS[name]
    del tables[source]
    data_dir = write_tables(tmp_path, **tables)
    (tmp_path / f"{source}.parquet").mkdir()
    assert catalog.get_jobs()[name](spark, data_dir).isEmpty()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
