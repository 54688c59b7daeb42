"""Tests that stored tables maintain key-value semantics, even when a write is interrupted."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from comeback.errors import StorageError
from comeback.operators.frames import create_small_dataframe
from comeback.session import Staging, stage_table
from comeback.sources import stored_table
from comeback.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.faults import Stop, stop_at_write


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ["key"])


def make_key_value_df(spark, mapping):
    return create_small_dataframe(spark, mapping.items(), "key string, value int")


@pytest.mark.parametrize(
    ("rewrite_share", "compacted"), [(0, "snapshot"), (10**6, "folded")]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, table, rewrite_share, compacted
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    monkeypatch.setattr(stored_table, "SNAPSHOT_REWRITE_SHARE", rewrite_share)
    rng, expected = random.Random(3), {}
    for step in range(8):
        changes = {
            key: rng.choice([step, step, None])
            for key in rng.sample(["a", "b", "c", "", None], 3)
        }
        table.upsert(make_key_value_df(spark, changes), remove=F.col("value").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(collect_sorted_rows(table.read()), list(expected.items()))
    assert len(list(tmp_path.glob(f"*-{compacted}-"))) > 1


def test_upsert_writes_only_changed_rows(spark, tmp_path, table):
    table.replace(make_key_value_df(spark, {str(i): i for i in range(100)}))
    table.upsert(make_key_value_df(spark, {"7": -7}))
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).count() == 1
    assert collect_sorted_rows(
        table.lookup(make_key_value_df(spark, {"7": 0, "8": 0, "absent": 0}))
    ) == [("7", -7), ("8", 8)]


def test_lookup_in_large_table_prunes_files(spark, table, configure, monkeypatch):
    configure(stored_table.BUCKET_BYTES_SETTING, 300)
    monkeypatch.setattr(stored_table, "FEW_CHANGES_BYTES", 0)
    expected = {str(i): i for i in range(1_000)}
    table.replace(stage_table(make_key_value_df(spark, expected).coalesce(1)))
    table.upsert(make_key_value_df(spark, {"7": -7, None: 0}).coalesce(1))
    matched_df = table.lookup(make_key_value_df(spark, {"7": 0, "8": 0}))
    assert collect_sorted_rows(matched_df) == [("7", -7), ("8", 8)]
    assert len(matched_df.inputFiles()) <= 4 < 30 < len(table.read().inputFiles())
    assert table.lookup(make_key_value_df(spark, {})).collect() == []
    assert_same_rows(
        collect_sorted_rows(table.read()), list((expected | {"7": -7, None: 0}).items())
    )


@pytest.mark.parametrize("rewrite_share", [0, 10**6])
def test_appended_versions_are_compacted(spark, tmp_path, monkeypatch, rewrite_share):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    monkeypatch.setattr(stored_table, "SNAPSHOT_REWRITE_SHARE", rewrite_share)
    append_table = StoredTable(spark, str(tmp_path))
    for batch_id in [*range(7), 0]:
        append_table.append(
            make_key_value_df(spark, {"line": batch_id}), f"batch_{batch_id}"
        )
    assert collect_sorted_rows(append_table.read()) == [
        ("line", batch_id) for batch_id in range(7)
    ]
    assert (
        len({path.rpartition("/")[0] for path in append_table.read().inputFiles()}) <= 2
    )


def test_staging_deletes_only_its_own_tables_on_exit(spark, tmp_path):
    with mock.patch(
        "comeback.session.shared_folder", return_value=str(tmp_path)
    ), Staging(spark) as staging:
        assert staging.stage(make_key_value_df(spark, {"a": 1})).count() == 1
        (tmp_path / "not staged").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["not staged"]


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, table):
    table.replace(make_key_value_df(spark, {"a": 1}))
    with stop_at_write(1), pytest.raises(Stop):
        table.upsert(make_key_value_df(spark, {"a": 2}), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(make_key_value_df(spark, {"a": 2}), "second")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_tagged_writes_are_idempotent(spark, tmp_path):
    append_table = StoredTable(spark, str(tmp_path))
    for tag in ("first", "second", "first"):
        append_table.append(make_key_value_df(spark, {tag: 1}), tag)
    assert collect_sorted_rows(append_table.read()) == [("first", 1), ("second", 1)]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(make_key_value_df(spark, {"a": 1}))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, {"b": 2}))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_invalid_operations_are_rejected(spark, tmp_path, table):
    with pytest.raises(StorageError, match="no complete table"):
        table.read()
    with pytest.raises(ValueError, match="only be searched"):
        table.near(make_key_value_df(spark, {}))
    with pytest.raises(ValueError, match="has a key"):
        table.append(make_key_value_df(spark, {}))
    with pytest.raises(ValueError, match="has no key"):
        StoredTable(spark, str(tmp_path)).upsert(make_key_value_df(spark, {}))


def test_large_change_set_is_not_broadcast_despite_small_files(spark, table, capsys):
    df = spark.range(40_000).select(
        F.md5(F.col("id").cast("string")).alias("key"), F.col("id").alias("value")
    )
    table.replace(df)
    table.upsert(df.filter("value < 30000").withColumn("value", F.lit(-1).cast("long")))
    table.read().explain()
    assert re.findall(r"(\w+Join) .*_right_key#", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
    assert collect_sorted_rows(table.read().groupBy(F.col("value") < 0).count()) == [
        (False, 10_000),
        (True, 30_000),
    ]
