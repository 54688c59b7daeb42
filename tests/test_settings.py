"""Tests for parsing and validating run settings."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest

from comeback.errors import SettingsError
from comeback.settings import RunSettings


def text(**overrides):
    return json.dumps(asdict(RunSettings()) | overrides)


def test_example_file_matches_default_settings():
    example_path = Path(__file__).parents[1] / "examples" / "default.json"
    assert RunSettings.from_json(example_path.read_text()) == RunSettings()


@pytest.mark.parametrize(
    "given",
    [
        None,
        "",
        "null",
        f"[{text()}]",
        text()[:-5],
        text() + " trailing",
        '{"model_name": "baseline"}',
        text(model_name=None),
        text(count_failed_orders=0),
        text(count_failed_orders="false"),
        text(early_stopping_rounds=True),
        text(random_state=4.5),
        text(inf_time_to_next_order=2**63),
        text(validation_data_size="0.2"),
        text(validation_data_size=float("nan"), model_name="baseline"),
        text(validation_data_size=1.0),
        text(validation_data_size=0, model_name="boosted_regressor"),
        text(split_data="by_date"),
        text(split_data="by_date", model_name="unheard_of"),
    ],
)
def test_malformed_settings_are_rejected(given):
    with pytest.raises(SettingsError):
        RunSettings.from_json(given)


@pytest.mark.parametrize("model_name", ["baseline", "logistic"])
def test_models_without_validation_split_ignore_split_settings_and_extra_keys(
    model_name,
):
    settings_json = text(
        model_name=model_name,
        split_data="by_date",
        validation_data_size=7,
        comment="weekly check",
    )
    assert RunSettings.from_json(settings_json).model_name == model_name


def test_unknown_model_warns_and_falls_back_to_default_preserving_other_settings(
    caplog,
):
    settings = RunSettings.from_json(
        text(model_name="Baseline ", balance_classes=False)
    )
    assert settings == RunSettings(balance_classes=False)
    assert "Unknown model 'Baseline '" in caplog.text
