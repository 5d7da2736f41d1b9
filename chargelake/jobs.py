"""Job discovery. A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from chargelake import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming job functions, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(function) and function.__module__ == module.__name__
    }


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
