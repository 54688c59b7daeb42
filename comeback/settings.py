"""The settings of a model run, and how they are read from a JSON settings file."""

import json
import logging
from dataclasses import asdict, dataclass, fields
from typing import Self

from comeback.errors import SettingsError
from comeback.operators.splits import CHRONOLOGICAL, SPLIT_METHODS
from comeback.rules import MISSING_GAP_HOURS, SEED, VALIDATION_SHARE

logger = logging.getLogger(__name__)

BASELINE = "baseline"
LOGISTIC = "logistic"
BOOSTED_CLASSIFIER = "boosted_classifier"
BOOSTED_REGRESSOR = "boosted_regressor"
BOOSTED_MODELS = (BOOSTED_CLASSIFIER, BOOSTED_REGRESSOR)
MODEL_NAMES = (BASELINE, LOGISTIC, *BOOSTED_MODELS)
DEFAULT_MODEL = BOOSTED_CLASSIFIER

COLUMN_TYPES = {str: "string", bool: "boolean", int: "long", float: "double"}


@dataclass(frozen=True)
class RunSettings:
    """Settings for a training run. The split, early stopping and class balancing apply only to boosted models."""

    model_name: str = DEFAULT_MODEL
    count_failed_orders: bool = False
    split_data: str = CHRONOLOGICAL
    validation_data_size: float = VALIDATION_SHARE
    early_stopping_rounds: int = 20
    balance_classes: bool = True
    inf_time_to_next_order: int = MISSING_GAP_HOURS
    random_state: int = SEED

    def __post_init__(self) -> None:
        if self.model_name not in MODEL_NAMES:
            raise SettingsError(
                f"model_name must be one of {MODEL_NAMES}, not {self.model_name!r}"
            )
        if abs(self.inf_time_to_next_order) >= 2**63:
            raise SettingsError("inf_time_to_next_order must fit 64 bits")
        if self.model_name not in BOOSTED_MODELS:
            return
        if self.split_data not in SPLIT_METHODS:
            raise SettingsError(
                f"split_data must be one of {SPLIT_METHODS}, not {self.split_data!r}"
            )
        if not 0 < self.validation_data_size < 1:
            raise SettingsError(
                f"validation_data_size must lie between 0 and 1, not {self.validation_data_size}"
            )

    @classmethod
    def from_json(cls, text: str | None) -> Self:
        """Parse a JSON object, requiring every setting with its declared type. Unknown models use the default."""
        try:
            raw_settings = json.loads(text or "", parse_constant=_refuse_constant)
        except (ValueError, RecursionError) as error:
            raise SettingsError(f"the settings are not valid JSON: {error}") from error
        if not isinstance(raw_settings, dict):
            raise SettingsError("the settings are not a JSON object")

        values = {}
        for setting in fields(cls):
            if setting.name not in raw_settings:
                raise SettingsError(f"{setting.name} is missing")
            value = values[setting.name] = raw_settings[setting.name]
            if type(value) not in (
                (int, float) if setting.type is float else (setting.type,)
            ):
                raise SettingsError(
                    f"{setting.name} must be of type {setting.type.__name__}, not {value!r}"
                )

        if values["model_name"] not in MODEL_NAMES:
            logger.warning(
                "Unknown model %r; running %s instead.",
                values["model_name"],
                DEFAULT_MODEL,
            )
            values["model_name"] = DEFAULT_MODEL
        return cls(**values)

    @classmethod
    def schema(cls) -> str:
        """Return a DDL schema string with one column per setting."""
        return ", ".join(
            f"{setting.name} {COLUMN_TYPES[setting.type]}" for setting in fields(cls)
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def _refuse_constant(word: str) -> None:
    raise ValueError(f"{word} is not a JSON value")
