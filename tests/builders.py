"""Builders for small input tables. All customers, orders and corrupted lines are synthetic test data."""

import gzip
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from comeback import schemas
from comeback.sources.inputs import TABLES

ORDER_HEADER = ",".join(schemas.ORDER_COLUMNS)
LABEL_HEADER = ",".join(schemas.RETURN_LABELS.names)

# Covers the start date boundary, a 180-day gap, both DST transitions, a leap day and the 31st of a month.
EDGE_CASE_DATES = "2015-02-28 2015-03-01 2016-01-01 2016-06-29 2016-03-27 2016-10-30 2016-02-29 2016-12-31".split()


def order(
    order_id: int,
    customer_id: str,
    day: str | date,
    hour: int = 12,
    rank: int | None = 1,
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": date.fromisoformat(str(day)),
        "order_hour": hour,
        "customer_order_rank": rank,
        "is_failed": 0,
        "voucher_amount": 0.0,
        "delivery_fee": 1.5,
        "amount_paid": 20.0,
        "restaurant_id": 100,
        "city_id": 10,
        "payment_id": 1,
        "platform_id": 2,
        "transmission_id": 3,
    } | overrides


def failed_order(
    order_id: int, customer_id: str, day: str | date, hour: int = 12, **overrides
) -> dict:
    return order(order_id, customer_id, day, hour, None, is_failed=1, **overrides)


def delivered(row: dict, hours_later: float = 0.5) -> dict:
    """Convert an order to a feed row by adding its `received_at` timestamp."""
    ordered_at = datetime.combine(row["order_date"], time(row["order_hour"]))
    return row | {"received_at": ordered_at + timedelta(hours=hours_later)}


def label(customer_id: str, value: int) -> dict:
    return {"customer_id": customer_id, "is_returning_customer": value}


def order_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in schemas.ORDER_COLUMNS
    )


def create_orders_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.ORDER_LOG))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file with the given rows to each named table in `data_dir`."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))
        pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def write_export(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with many edge cases: ties, duplicates, nulls, boundary values and one hot key."""
    rng = random.Random(seed)
    customers = [
        "shared",
        "Shared",
        "shared ",
        " ",
        "gäst-客",
        'q"uo\\te',
        "x" * 300,
        *[f"c{n}" for n in range(60)],
    ]
    log_rows = _generate_orders(
        rng, customers[:55], rng.sample(range(-50, 5_000), 420), []
    )
    feed_orders = _generate_orders(
        rng, customers, rng.sample(range(10_000, 15_000), 240), log_rows
    )
    feed_rows = [
        delivered(row, rng.choice([0.5, 24, 24.001, 9_000])) for row in feed_orders
    ]
    feed_rows += rng.choices(feed_rows, k=40)
    rng.shuffle(feed_rows)
    return {
        "order_log": log_rows,
        "order_feed": feed_rows,
        "return_labels": [
            label(customer, rng.randint(0, 1))
            for customer in [*customers[:45], *customers[52:], "C1"]
        ],
        "order_files": _generate_export_lines(
            rng, ORDER_HEADER, [order_line(row) for row in log_rows]
        ),
        "label_files": _generate_export_lines(
            rng,
            LABEL_HEADER,
            [
                f"{customer},{rng.randint(0, 1)}"
                for customer in rng.choices(customers, k=120)
            ],
        ),
        "run_predictions": _generate_predictions(rng, [*customers, "stranger"]),
        "model_runs": [
            {
                "run_id": run_id,
                "run_status": status,
                "is_deleted": is_deleted,
                "started_at": datetime(2017, 3, 1),
            }
            for run_id, status, is_deleted in [
                ("spread", "finished", False),
                ("tied", "finished", True),
                ("narrow", "Finished", False),
                ("hours", "finished", False),
                ("silent", "running", False),
            ]
        ],
        "run_requests": [],
    }


def _generate_orders(
    rng: random.Random, customers: list[str], ids: list[int], prior_orders: list[dict]
) -> list[dict]:
    rows: list[dict] = []
    for order_id in ids:
        if rows and rng.random() < 0.25:
            rows.append(
                rng.choice(rng.choice([rows, prior_orders or rows]))
                | {"order_id": order_id}
            )
            continue
        rows.append(
            order(
                order_id,
                customers[0] if rng.random() < 0.35 else rng.choice(customers),
                (
                    rng.choice(EDGE_CASE_DATES)
                    if rng.random() < 0.8
                    else date(2015, 1, 1) + timedelta(rng.randrange(700))
                ),
                rng.choice([0, 2, 3, 23]),
                rng.choice([None, 1, 1, 2, 2**31 - 1]),
                is_failed=int(rng.random() < 0.25),
                voucher_amount=rng.choice([None, 0.0, 2.5, -1.0]),
                delivery_fee=rng.choice([None, 0.1]),
                amount_paid=rng.choice([-4.2, 9.99, 9.99, 1e9]),
                restaurant_id=rng.choice([1, 2, 2**40]),
                city_id=rng.choice([1, 2, 3]),
                payment_id=rng.choice([None, -3, 7, 112]),
                platform_id=rng.choice([9, 10, 11 if prior_orders else None]),
                transmission_id=None,
            )
        )
    return rows


def _generate_export_lines(
    rng: random.Random, header: str, lines: list[str]
) -> list[dict]:
    bad_values = [
        "",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "２",
        "24",
        "-1",
        "007",
        "2147483648",
        "9" * 19,
        "2015-02-29",
    ]

    def corrupt_line(line: str) -> str:
        fields = line.split(",")
        fields[rng.randrange(len(fields))] = rng.choice(bad_values)
        return rng.choice(
            [",".join(fields)] * 6
            + ["", header, line * 2, line[:5], line.replace(",", ";")]
        )

    export_lines = [
        corrupt_line(line) if rng.random() < 0.3 else line for line in lines
    ]
    return [
        {
            "file_name": f"export {index % 3}+.csv.gz",
            "line_no": index // 3 + 1,
            "line_text": text,
        }
        for index, text in enumerate(export_lines)
    ]


def _generate_predictions(rng: random.Random, customers: list[str]) -> list[dict]:
    score_generators = {
        "spread": rng.random,
        "tied": lambda: rng.choice([0.0, 0.5, 1.0, None]),
        "narrow": lambda: 0.3 + rng.randrange(20) * 1e-15,
        "hours": lambda: None,
        "un/listed=": lambda: 0.5,
    }
    rows = [
        {
            "run_id": run_id,
            "customer_id": customer,
            "scored_at": datetime(2017, 3, 26, 1)
            + timedelta(minutes=rng.choice([0, 59.999, 60, 90, 120])),
            "prediction": None if run_id == "hours" else rng.choice([0, 0, 1, None]),
            "score": generate_score(),
            "predicted_hours": (
                rng.choice([None, -3.25, 0.5, 4_320.0, 20_000.125])
                if run_id == "hours"
                else None
            ),
        }
        for run_id, generate_score in score_generators.items()
        for customer in customers
    ]
    rows.append(rows[0] | {"run_id": "one_customer", "prediction": 0})
    return rows + rng.choices(rows, k=60)
