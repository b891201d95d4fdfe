"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    dashboard,
    finance,
    ingest,
    live,
    marketing,
    predictions,
    retention,
    segments,
    staging,
    updates,
    warehouse,
)

WAREHOUSE_MODULES = (ingest, staging, warehouse, updates, dashboard)
JOB_MODULES = (
    *WAREHOUSE_MODULES,
    finance,
    marketing,
    retention,
    segments,
    predictions,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def job_options(job: Callable[..., DataFrame]) -> list[str]:
    """Return the names of the job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]
