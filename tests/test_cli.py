"""The command line, from a settings file and exports to scores."""

import pytest

from comeback.cli import main
from comeback.settings import RunSettings
from tests.builders import (
    LABEL_HEADER,
    ORDER_HEADER,
    generate_edge_case_tables,
    order_line,
    write_export,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_model_trained_on_exports_scores_another_order_log(small_dir, tmp_path, capsys):
    write_export(
        tmp_path / "orders/1.csv.gz",
        ORDER_HEADER,
        *map(order_line, generate_edge_case_tables()["order_log"]),
    )
    write_export(tmp_path / "labels/1.csv.gz", LABEL_HEADER, "shared,1", "c1,0")
    settings_path = tmp_path / "weekly.json"
    work_dir = str(tmp_path / "work")
    settings_path.write_text(RunSettings(early_stopping_rounds=1).to_json())

    export_dirs = [str(tmp_path / "orders"), str(tmp_path / "labels")]
    assert (
        main(
            [
                "run",
                str(settings_path),
                "--exports",
                *export_dirs,
                "--work-dir",
                work_dir,
            ]
        )
        == 0
    )
    assert f"{work_dir}/runs/weekly/0001" in capsys.readouterr().out
    assert (
        main(
            [
                "score",
                f"{work_dir}/runs/weekly/0001/model",
                "--data",
                small_dir,
                "--work-dir",
                work_dir,
            ]
        )
        == 0
    )
    assert "|score" in capsys.readouterr().out


def test_job_writes_output_and_fails_if_it_exists(spark, small_dir, tmp_path, capsys):
    command = [
        "job",
        "cleaning_report",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(command) == 0
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_history_command_prints_customer_history(awkward_dir, capsys):
    assert main(["history", "c1", "--data", awkward_dir]) == 0
    assert "time_to_next_order" in capsys.readouterr().out


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Account for every row that cleaning removes." in capsys.readouterr().out


def test_missing_settings_file_is_reported(tmp_path, capsys):
    assert (
        main(
            [
                "run",
                str(tmp_path / "absent.json"),
                "--data",
                "unused",
                "--work-dir",
                "unused",
            ]
        )
        == 1
    )
    assert "settings file" in capsys.readouterr().err
