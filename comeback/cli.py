"""Command-line interface. Run `python -m comeback --help` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from comeback import catalog
from comeback.errors import ComebackError, SettingsError
from comeback.models.experiment import Experiment
from comeback.operators.customers import get_order_histories
from comeback.plans.training import experiment_on_exports, score_customers
from comeback.session import build_session
from comeback.settings import RunSettings
from comeback.sources import files
from comeback.sources.inputs import read_table

DATA_HELP = "folder of the input tables"
WORK_DIR_HELP = "folder for stored tables, models and reports; name the same one again to reuse or resume its work"
OUTPUT_HELP = "new folder to write the result to as Parquet; without it, the first rows are printed"


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ComebackError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "comeback", description="Predict which customers will order again."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", help="train, score and evaluate the model that a settings file describes"
    )
    run_parser.add_argument(
        "settings",
        type=Path,
        help="JSON settings file; its name becomes the run's name",
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=DATA_HELP)
    source_group.add_argument(
        "--exports",
        nargs=2,
        metavar=("ORDERS", "LABELS"),
        help="folders of CSV exports",
    )
    run_parser.add_argument("--work-dir", required=True, help=WORK_DIR_HELP)
    run_parser.set_defaults(command=_handle_run)

    score_parser = subparsers.add_parser(
        "score", help="score every customer with a saved model"
    )
    score_parser.add_argument("model", help="the model folder of a run")
    score_parser.add_argument("--data", required=True, help=DATA_HELP)
    score_parser.add_argument("--work-dir", required=True, help=WORK_DIR_HELP)
    score_parser.set_defaults(command=_handle_score)

    history_parser = subparsers.add_parser(
        "history", help="show the orders of some customers with their gaps and labels"
    )
    history_parser.add_argument("customer_ids", nargs="+", metavar="CUSTOMER")
    history_parser.add_argument("--data", required=True, help=DATA_HELP)
    history_parser.add_argument("--output", help=OUTPUT_HELP)
    history_parser.set_defaults(command=_handle_history)

    job_parser = subparsers.add_parser("job", help="run one job by name")
    job_parser.add_argument("name", choices=catalog.get_jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help=DATA_HELP)
    job_parser.add_argument("--work-dir", help=WORK_DIR_HELP)
    job_parser.add_argument("--output", help=OUTPUT_HELP)
    job_parser.set_defaults(command=_handle_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        command=_handle_list_jobs
    )
    return parser


def _handle_run(options: argparse.Namespace) -> None:
    try:
        settings = RunSettings.from_json(options.settings.read_text(encoding="utf-8"))
    except (OSError, UnicodeDecodeError) as error:
        raise SettingsError(f"Could not read the settings file: {error}") from error
    spark = build_session()
    if options.data:
        experiment = Experiment.for_tables(spark, options.data, options.work_dir)
    else:
        experiment = experiment_on_exports(spark, *options.exports, options.work_dir)
    results = experiment.compare({options.settings.stem: settings})
    results.drop("model_key", "run_key").show(truncate=False, vertical=True)


def _handle_score(options: argparse.Namespace) -> None:
    _write_or_show(
        score_customers(build_session(), options.data, options.model, options.work_dir),
        None,
    )


def _handle_history(options: argparse.Namespace) -> None:
    orders = get_order_histories(
        read_table(build_session(), options.data, "order_log"), options.customer_ids
    )
    _write_or_show(orders.orderBy("customer_id", "customer_order_rank"), options.output)


def _handle_job(options: argparse.Namespace) -> None:
    job = catalog.get_jobs()[options.name]
    job_kwargs = {"work_dir": options.work_dir} if catalog.accepts_work_dir(job) else {}
    _write_or_show(job(build_session(), options.data, **job_kwargs), options.output)


def _handle_list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.get_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=False)
        return
    with files.storage_errors(f"write the result to {output_path}"):
        df.write.parquet(output_path)
