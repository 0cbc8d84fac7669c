"""Job discovery. A job is a public function in this package whose only required parameters are `spark` and `folder`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vaultloom import queries

type Job = Callable[[SparkSession, str], DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.startswith("_")
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return {job.__name__: job for job in discover_jobs(*modules)}


def discover_jobs(*modules: ModuleType) -> list[Job]:
    """Return the jobs defined in the given modules."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "folder"]
    ]


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
