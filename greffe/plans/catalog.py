"""Job discovery for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from greffe.plans import (
    accounts,
    analysis,
    dashboard,
    directors,
    filings,
    imports,
    models,
    network,
    quality,
    refresh,
    register,
    runs,
    statutes,
    streams,
    worklist,
)

MODULES = (
    imports,
    refresh,
    runs,
    register,
    worklist,
    filings,
    statutes,
    accounts,
    directors,
    dashboard,
    analysis,
    quality,
    network,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
