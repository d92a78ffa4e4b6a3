"""Registry of all jobs in the library, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "streaming", "quality", "analytics", "graphs", "models")


def _discover_jobs(package: str) -> Iterator[tuple[str, Job]]:
    """Yield the functions in a package whose required parameters are exactly ``spark`` and ``data_dir``."""
    for module in pkgutil.iter_modules(import_module(package).__path__, f"{package}."):
        for name, member in vars(import_module(module.name)).items():
            if inspect.isfunction(member) and member.__module__ == module.name:
                parameters = inspect.signature(member).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    yield name, member


JOBS: dict[str, Job] = {
    name: job
    for package in _JOB_PACKAGES
    for name, job in _discover_jobs(f"playtrail.{package}")
}
