"""Discovery of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from comeback.plans import (
    alternatives,
    analysis,
    diagnostics,
    estimates,
    evaluation,
    exploration,
    ingestion,
    maintenance,
    preparation,
    training,
)
from comeback.streaming import customers, lapses, monitoring, orders, scoring

DATA_MODULES = (ingestion, exploration, estimates, preparation, maintenance)
MODEL_MODULES = (training, alternatives, diagnostics, evaluation, analysis)
STREAM_MODULES = (orders, customers, lapses, monitoring, scoring)

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose required parameters are exactly `spark` and `data_dir`."""
    return {
        name: function
        for module in (*DATA_MODULES, *MODEL_MODULES, *STREAM_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def accepts_work_dir(job: Job) -> bool:
    return "work_dir" in inspect.signature(job).parameters


def _get_required_parameters(job: Job) -> list[str]:
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
