"""Job registry used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from ticketrail import models, plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job packages that take ``spark`` and ``source`` first."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (streaming, plans, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
