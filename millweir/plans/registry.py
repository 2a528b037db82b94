"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from millweir import plans

_SUPPORT_MODULES = {"inputs", "registry", "settings", "specifications"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in _SUPPORT_MODULES:
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs
