"""Tests for CSV export ingestion. The malformed lines are synthetic."""

import gzip

import pytest

from comeback.errors import StorageError
from comeback.operators.frames import create_small_dataframe
from comeback.plans.ingestion import ingest_labels, ingest_orders
from comeback.schemas import ORDER_COLUMNS
from comeback.sources.exports import ORDER_EXPORT
from comeback.sources.stored_table import StoredTable
from tests.builders import (
    LABEL_HEADER,
    ORDER_HEADER,
    failed_order,
    order,
    order_line,
    write_export,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.faults import Stop, stop_at_write

VALID_ORDER = order(0, ' gäst "1" ', "2016-02-29", 0, payment_id=-(2**63))
ORDER_WITH_NULLS = failed_order(
    0, "b", "2012-01-01", 23, voucher_amount=None, transmission_id=None
)

INVALID_FIELD_VALUES = {
    "customer_id": [""],
    "order_date": [
        "",
        "2015-02-29",
        "2016-7-3",
        "07/03/2016",
        "2016-01-01 ",
        "2016-01-01T00",
        "0000-01-01",
    ],
    "order_hour": ["", "24", "-1", "+1", "1.0"],
    "customer_order_rank": ["2147483648", "first", " 1"],
    "is_failed": ["2", "yes"],
    "voucher_amount": ["1.", ".5", "1e3", "1.5 "],
    "amount_paid": ["", "NaN", "1.50 €", "1d", "9" * 400],
    "city_id": ["9223372036854775808", "４１０"],
}


def values(*orders):
    return [tuple(row[name] for name in ORDER_COLUMNS) for row in orders]


def read_quarantined_rows(spark, tmp_path):
    return collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/work/order_exports/quarantine").read()
    )


@pytest.fixture
def load(spark, tmp_path):
    return lambda: collect_sorted_rows(
        ingest_orders(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    )


def test_parse_reports_first_invalid_field(spark):
    expected = {
        order_line(VALID_ORDER | {name: text}): name
        for name, texts in INVALID_FIELD_VALUES.items()
        for text in texts
    } | {
        order_line(VALID_ORDER): None,
        order_line(
            VALID_ORDER | {"order_hour": "007", "order_date": "0001-01-01"}
        ): None,
        order_line(VALID_ORDER | {"order_date": "9999-12-31"}): None,
        order_line(VALID_ORDER | {"order_hour": 99, "city_id": ""}): "order_hour",
        order_line(VALID_ORDER) + ",": "wrong_field_count",
        " ": "wrong_field_count",
    }
    lines_df = create_small_dataframe(
        spark, [(line,) for line in [*expected, "", ORDER_HEADER]], "line_text string"
    )
    assert (
        dict(ORDER_EXPORT.parse(lines_df).select("line_text", "fault").collect())
        == expected
    )


def test_every_line_is_stored_skipped_or_quarantined(spark, tmp_path, load):
    write_export(
        tmp_path / "in/a [1]+%20é.csv.gz",
        ORDER_HEADER,
        order_line(VALID_ORDER),
        "",
        "cut,off",
        order_line(VALID_ORDER),
    )
    write_export(
        tmp_path / "in/large.csv.gz/part-00000.gz",
        order_line(ORDER_WITH_NULLS),
        ORDER_HEADER,
        "junk",
    )
    write_export(tmp_path / "in/part-7.csv.gz", "more junk")
    assert_same_rows(load(), values(VALID_ORDER, VALID_ORDER, ORDER_WITH_NULLS))
    assert read_quarantined_rows(spark, tmp_path) == [
        ("a [1]+%20é.csv.gz", "cut,off", "wrong_field_count"),
        ("large.csv.gz", "junk", "wrong_field_count"),
        ("part-7.csv.gz", "more junk", "wrong_field_count"),
    ]


def test_rerun_ingests_only_new_exports(spark, tmp_path, load):
    write_export(tmp_path / "in/1.csv.gz", order_line(VALID_ORDER), "junk")
    write_export(tmp_path / "in/2.csv.gz", "nothing but junk")
    assert load() == load() == values(VALID_ORDER)
    write_export(tmp_path / "in/3.csv.gz", order_line(ORDER_WITH_NULLS))
    assert_same_rows(load(), values(VALID_ORDER, ORDER_WITH_NULLS))
    assert len(read_quarantined_rows(spark, tmp_path)) == 2


def test_late_arriving_part_file_is_ingested(tmp_path, load):
    write_export(tmp_path / "in/large.csv.gz/part-0.gz", order_line(VALID_ORDER))
    load()
    write_export(tmp_path / "in/large.csv.gz/part-1.gz", order_line(ORDER_WITH_NULLS))
    (tmp_path / "in/large.csv.gz/_SUCCESS").touch()
    assert_same_rows(load(), values(VALID_ORDER, ORDER_WITH_NULLS))


def test_header_only_export_is_ingested_once(tmp_path, load):
    write_export(tmp_path / "in/1.csv.gz", ORDER_HEADER)
    load()
    existing_paths = set(tmp_path.rglob("*"))
    assert (load(), set(tmp_path.rglob("*"))) == ([], existing_paths)


@pytest.mark.parametrize("path", ["_late.csv.gz", "large.csv.gz/.part-1.gz"])
def test_export_ignored_by_spark_raises_storage_error(tmp_path, load, path):
    write_export(tmp_path / "in" / path, order_line(VALID_ORDER))
    with pytest.raises(StorageError, match=f"{path}.*rename it"):
        load()


def test_modified_export_raises_storage_error(tmp_path, load):
    write_export(tmp_path / "in/1.csv.gz", order_line(VALID_ORDER))
    load()
    write_export(
        tmp_path / "in/1.csv.gz", order_line(VALID_ORDER), order_line(ORDER_WITH_NULLS)
    )
    with pytest.raises(StorageError, match="1.csv.gz has changed"):
        load()


@pytest.mark.parametrize("write", [1, 2, 3])
def test_retry_after_interrupted_write_creates_no_duplicates(
    spark, tmp_path, load, write
):
    write_export(tmp_path / "in/1.csv.gz", order_line(VALID_ORDER), "junk")
    with stop_at_write(write), pytest.raises(Stop):
        load()
    assert load() == values(VALID_ORDER)
    assert len(read_quarantined_rows(spark, tmp_path)) == 1


def test_missing_exports_raise_storage_error(load):
    with pytest.raises(StorageError, match="no exports"):
        load()


def test_truncated_export_raises_storage_error(tmp_path, load):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv.gz").write_bytes(
        gzip.compress(order_line(VALID_ORDER).encode())[:30]
    )
    with pytest.raises(StorageError, match="Could not read the exports.*1.csv.gz"):
        load()


def test_label_conflicts_resolve_to_latest_export(spark, tmp_path):
    write_export(tmp_path / "in/1.csv.gz", LABEL_HEADER, "a,1", "b,0", "c,1", "c,1")
    write_export(
        tmp_path / "in/2.csv.gz", "a,0", "b,1", "b,0", "A,1", "c,01", "c, 0", ",1"
    )
    assert collect_sorted_rows(ingest_labels(spark, str(tmp_path / "in"))) == [
        ("A", 1, "2.csv.gz", 1, False),
        ("a", 0, "2.csv.gz", 2, True),
        ("b", 1, "2.csv.gz", 3, True),
        ("c", 1, "1.csv.gz", 2, False),
    ]
