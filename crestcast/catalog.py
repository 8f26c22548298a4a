"""Registry of the jobs and reports that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crestcast.plans import (
    backtest,
    daily,
    demand,
    diagnostics,
    feature_build,
    fleet,
    forecasting,
    incremental,
    ingest,
    maintained,
    planners,
    timeline,
    waits,
)
from crestcast.streaming import readings, traces

_MODULES = (
    ingest,
    timeline,
    feature_build,
    backtest,
    diagnostics,
    demand,
    waits,
    incremental,
    maintained,
    daily,
    fleet,
    planners,
    forecasting,
    traces,
    readings,
)

# Every public function defined in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_output(name: str) -> bool:
    """Return whether a job writes its own files to an ``output_dir``."""
    return "output_dir" in inspect.signature(JOBS[name]).parameters
